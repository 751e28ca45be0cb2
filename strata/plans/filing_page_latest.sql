-- Latest stored fetch of each filing page with its fetch count.
WITH latest AS (
  SELECT url, fetched_at, html, count(*) OVER (PARTITION BY url) AS n_fetches FROM filing_pages
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC NULLS LAST, length(html) DESC, html DESC) = 1
)
SELECT url, fetched_at, html, n_fetches FROM latest
