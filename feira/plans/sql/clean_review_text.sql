-- Review messages with links, dates, money, numbers and negations masked, symbols dropped, spaces squeezed.
SELECT review_id, order_id,
  rtrim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    review_comment_message,
    '[\n\r]', ' ', 'g'),
    'https?://[!$-_a-z]+', ' link ', 'g'),
    '(?:[0-2][0-9]|3[01])[/.](?:0[0-9]|1[0-2])[/.]\p{Nd}{2,4}', ' data ', 'g'),
    'R?\$ *\p{Nd}+[,.]\p{Nd}+', ' dinheiro ', 'g'),
    '[0-9]+', ' numero ', 'g'),
    '[nN][ãÃaA][oO]|[ñÑ]|[ ][nN][ ]', ' negação ', 'g'),
    '[^\p{L}\p{N}_]', ' ', 'g'),
    '\s+', ' ', 'g'), ' ') AS clean_text
FROM order_reviews WHERE review_comment_message IS NOT NULL
