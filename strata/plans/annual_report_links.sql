-- Main document link of each filing index page, made absolute.
WITH latest AS (
  SELECT url, fetched_at, html, count(*) OVER (PARTITION BY url) AS n_fetches FROM filing_pages
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC NULLS LAST, length(html) DESC, html DESC) = 1
),
idx AS (
  SELECT url, regexp_matches(html, '(?is)<table\b') AS has_table,
         regexp_extract(html, '(?is)<table\b(.*?)(?:</table>|$)', 1) AS tbl FROM latest WHERE ends_with(url, '-index.htm')
), cells AS (
  SELECT url, has_table,
    regexp_extract(string_split_regex(string_split_regex(tbl, '(?i)<tr\b')[3], '(?i)<t[dh]\b')[4],
                   '(?is)<a\b[^>]*?\bhref\s*=\s*["'']?([^"''\s>]*)', 1) AS link
  FROM idx
)
SELECT url AS page_url,
  CASE WHEN NOT has_table OR link IS NULL OR link = '' THEN NULL
       WHEN starts_with(link, 'http') THEN link
       WHEN starts_with(link, '/') AND regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)', 1) <> ''
         THEN regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)', 1) || link END AS document_url
FROM cells
