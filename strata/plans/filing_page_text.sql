-- Plain text of each latest filing page.
WITH latest AS (
  SELECT url, fetched_at, html, count(*) OVER (PARTITION BY url) AS n_fetches FROM filing_pages
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC NULLS LAST, length(html) DESC, html DESC) = 1
),
texts AS (
  SELECT url, trim(regexp_replace(
    list_first(string_split(t, '&')) || array_to_string(list_transform(string_split(t, '&')[2:], lambda p:
      CASE
        WHEN starts_with(p, 'amp;') THEN '&' || substr(p, 5)
        WHEN starts_with(p, 'lt;') THEN '<' || substr(p, 4)
        WHEN starts_with(p, 'gt;') THEN '>' || substr(p, 4)
        WHEN starts_with(p, 'quot;') THEN '"' || substr(p, 6)
        WHEN starts_with(p, 'apos;') THEN '''' || substr(p, 6)
        WHEN starts_with(p, 'nbsp;') THEN ' ' || substr(p, 6)
        WHEN regexp_matches(p, '^#[0-9]{1,7};')
             AND regexp_extract(p, '^#([0-9]{1,7});', 1)::BIGINT BETWEEN 1 AND 1114111
             AND NOT regexp_extract(p, '^#([0-9]{1,7});', 1)::BIGINT BETWEEN 55296 AND 57343
          THEN chr(regexp_extract(p, '^#([0-9]{1,7});', 1)::INT) || regexp_replace(p, '^#[0-9]{1,7};', '')
        WHEN regexp_matches(p, '^#[xX][0-9a-fA-F]{1,6};')
             AND ('0x' || regexp_extract(p, '^#[xX]([0-9a-fA-F]{1,6});', 1))::BIGINT BETWEEN 1 AND 1114111
             AND NOT ('0x' || regexp_extract(p, '^#[xX]([0-9a-fA-F]{1,6});', 1))::BIGINT BETWEEN 55296 AND 57343
          THEN chr(('0x' || regexp_extract(p, '^#[xX]([0-9a-fA-F]{1,6});', 1))::INT) || regexp_replace(p, '^#[xX][0-9a-fA-F]{1,6};', '')
        ELSE '&' || p END), ''),
    '[\s\p{Z}]+', ' ', 'g')) AS text
  FROM (SELECT url, regexp_replace(regexp_replace(html,
          '(?is)<script\b[^>]*>.*?</script>|<style\b[^>]*>.*?</style>|<!--.*?-->', '', 'g'), '<[^>]*>', ' ', 'g') AS t
        FROM latest)
)
SELECT url, text, length(text)::BIGINT AS n_chars FROM texts
