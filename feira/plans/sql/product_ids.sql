-- The competitor's product number of each distinct listed product URL.
WITH l AS (
    SELECT regexp_extract_all(html, '<li\b[^>]*>\s*<div\b[^>]*>\s*<div\b[^>]*>\s*<a\b[^>]*?\bhref="([^"]*)"', 1) AS p,
           regexp_extract_all(html, '<li\b[^>]*>\s*<div\b[^>]*>\s*<div\b[^>]*>\s*<div\b[^>]*>\s*<a\b[^>]*?\bhref="([^"]*)"', 1) AS a
    FROM listing_pages
), u AS (SELECT DISTINCT unnest(CASE WHEN len(p) > 0 THEN p ELSE a END) AS url FROM l)
SELECT url, nullif(regexp_extract(url, '/MLB-?([0-9]{4,})', 1), '') AS product_id FROM u
