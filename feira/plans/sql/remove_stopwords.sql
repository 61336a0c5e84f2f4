-- Lower-case tokens of each cleaned review with Portuguese stop words removed, order and repeats kept.
WITH c AS (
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
)
SELECT review_id, order_id,
       list_filter(string_split_regex(lower(clean_text), '\s+'),
                   lambda t: t <> '' AND NOT list_contains(['a', 'à', 'ao', 'aos', 'as', 'até', 'com', 'como', 'da', 'das', 'de',
                   'do', 'dos', 'e', 'é', 'ela', 'ele', 'em', 'entre', 'era', 'eu', 'foi', 'isso', 'já', 'lhe', 'mais', 'mas',
                   'me', 'meu', 'minha', 'na', 'nas', 'no', 'nos', 'o', 'os', 'ou', 'para', 'pela', 'pelo', 'por', 'que',
                   'se', 'sem', 'seu', 'sua', 'só', 'também', 'um', 'uma'], t)) AS tokens
FROM c
