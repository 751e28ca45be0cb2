-- Clean daily attendance rows from workbook cells.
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
  SELECT u.site_id, c.file, c.sheet, c."row" AS sheet_row, c.value,
    CASE WHEN u.layout = 'plain' THEN CASE WHEN c.col <= 15 THEN c.col END
         WHEN u.layout = 'early' THEN CASE WHEN c.col < 4 THEN c.col WHEN c.col > 4 AND c.col <= 16 THEN c.col - 1 END
         ELSE CASE WHEN c.col < 9 THEN c.col WHEN c.col > 9 AND c.col <= 16 THEN c.col - 1 END END AS p
  FROM attendance_cells c JOIN used u ON c.file = u.file AND c.sheet = u.sheet
  WHERE c."row" BETWEEN 2 AND 34
), wide AS (
  SELECT site_id, file, sheet, sheet_row,
    max(value) FILTER (WHERE p = 0) AS f_date, max(value) FILTER (WHERE p = 1) AS f_day,
    max(value) FILTER (WHERE p = 2) AS c1, max(value) FILTER (WHERE p = 3) AS c2, max(value) FILTER (WHERE p = 4) AS c3,
    max(value) FILTER (WHERE p = 5) AS c4, max(value) FILTER (WHERE p = 6) AS c5, max(value) FILTER (WHERE p = 7) AS c6,
    max(value) FILTER (WHERE p = 8) AS c7, max(value) FILTER (WHERE p = 9) AS c8, max(value) FILTER (WHERE p = 10) AS c9,
    max(value) FILTER (WHERE p = 11) AS c10, max(value) FILTER (WHERE p = 12) AS c11, max(value) FILTER (WHERE p = 13) AS c12,
    max(value) FILTER (WHERE p = 14) AS f_total, max(value) FILTER (WHERE p = 15) AS happenings
  FROM placed WHERE p IS NOT NULL GROUP BY ALL
), kept AS (SELECT * FROM wide WHERE f_day IS NOT NULL AND c1 IS NOT NULL),
parsed AS (
  SELECT *,
    coalesce(CASE WHEN regexp_full_match(f_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN CAST(try_strptime(f_date, '%Y-%m-%d %H:%M:%S') AS DATE) END,
             CASE WHEN regexp_full_match(f_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  THEN CAST(try_strptime(f_date, '%m/%d/%Y') AS DATE) END) AS visit_date,
    list_transform([c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12],
      lambda v: CASE WHEN try_cast(v AS DOUBLE) = floor(try_cast(v AS DOUBLE)) THEN try_cast(v AS DOUBLE)::BIGINT END) AS n,
    [c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12] AS raw,
    CASE WHEN try_cast(f_total AS DOUBLE) = floor(try_cast(f_total AS DOUBLE)) THEN try_cast(f_total AS DOUBLE)::BIGINT END AS stored
  FROM kept
), good AS (
  SELECT * FROM parsed
  WHERE visit_date IS NOT NULL
    AND len(list_filter(list_zip(raw, n), lambda z: z[1] IS NOT NULL AND z[2] IS NULL)) = 0
), counted AS (
  SELECT *, list_transform(n, lambda v: coalesce(v, 0)) AS c FROM good
)
SELECT site_id, file, sheet, sheet_row::INT AS sheet_row, visit_date, f_day AS day_name,
  list_sum(c)::BIGINT AS total_visitors,
  (stored IS NULL OR stored <> list_sum(c)) AS total_mismatch,
  (list_sum(c) - c[9] - c[10] - c[11] - c[12])::BIGINT AS attendance,
  (c[9] + c[10])::BIGINT AS education_attendance,
  (c[11] + c[12])::BIGINT AS special_event_attendance,
  happenings
FROM counted
