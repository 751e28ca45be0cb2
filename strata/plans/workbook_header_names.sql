-- Column names of each used sheet from its two header rows.
WITH sheets AS (
  SELECT file, sheet, max(site_id) AS site_id, max(visible::INT) AS vis,
         max(value) FILTER (WHERE "row" = 0 AND col = 1) AS b1,
         max(value) FILTER (WHERE "row" = 0 AND col = 4) AS e1,
         max(value) FILTER (WHERE "row" = 1 AND col = 9) AS j2
  FROM attendance_cells GROUP BY file, sheet
), used AS (
  SELECT site_id, file, sheet,
         CASE WHEN e1 IN ('PrePay', 'Pre-Pay') THEN 'early' WHEN j2 IN ('PrePay', 'Pre-Pay') THEN 'late' ELSE 'plain' END AS layout
  FROM sheets WHERE vis = 1 AND b1 = 'Day'
), placed AS (
  SELECT u.file, u.sheet, u.layout, c."row", c.value,
    CASE WHEN u.layout = 'plain' THEN CASE WHEN c.col <= 15 THEN c.col END
         WHEN u.layout = 'early' THEN CASE WHEN c.col < 4 THEN c.col WHEN c.col > 4 AND c.col <= 16 THEN c.col - 1 END
         ELSE CASE WHEN c.col < 9 THEN c.col WHEN c.col > 9 AND c.col <= 16 THEN c.col - 1 END END AS p
  FROM attendance_cells c JOIN used u ON c.file = u.file AND c.sheet = u.sheet WHERE c."row" <= 1
), per AS (
  SELECT file, sheet, layout, p, max(value) FILTER (WHERE "row" = 0) AS top, max(value) FILTER (WHERE "row" = 1) AS sub
  FROM placed WHERE p IS NOT NULL GROUP BY ALL
), pos AS (
  SELECT u.file, u.sheet, u.layout, unnest(range(16)) AS p FROM used u
), full_ AS (
  SELECT pos.file, pos.sheet, pos.layout, pos.p, per.top, per.sub FROM pos LEFT JOIN per USING (file, sheet, layout, p)
), filled AS (
  SELECT *, last_value(CASE WHEN top <> '' THEN top END IGNORE NULLS) OVER (PARTITION BY file, sheet ORDER BY p
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t FROM full_
)
SELECT file, sheet, (p + 1)::INT AS position, layout, trim(coalesce(t, '') || ' ' || coalesce(sub, '')) AS name FROM filled
