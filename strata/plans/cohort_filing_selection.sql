-- Annual report filings of cohort firms in their statement year's indexes, one per quarter.
WITH parsed AS (
  SELECT DISTINCT * REPLACE (CAST(try_strptime(datadate, '%Y%m%d') AS DATE) AS datadate)
  FROM firm_years WHERE cik IS NOT NULL AND regexp_full_match(datadate, '[0-9]{8}')
), one AS (
  SELECT * FROM parsed WHERE datadate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gvkey, datadate
     ORDER BY sale DESC NULLS LAST, "at" DESC NULLS LAST, ni DESC NULLS LAST,
       cik, conm, fyear, sic2, ap, rec, bv, mv, cogs, xopr, emp, ibe, ocf, ppe, ebit, lt, seq, ch, invt,
       act, lct, revt, mkvalt, prcc_c) = 1

),
filings_ AS (
  SELECT DISTINCT cik, file_date FROM bankruptcies WHERE cik IS NOT NULL AND file_date IS NOT NULL
), matched AS (
  SELECT f.cik, f.file_date, s.gvkey, s.datadate FROM filings_ f JOIN one s ON s.cik = f.cik AND s.datadate < f.file_date
  QUALIFY row_number() OVER (PARTITION BY f.cik, f.file_date ORDER BY s.datadate DESC, s.gvkey ASC) = 1
), labels AS (
  SELECT cik, file_date, gvkey, datadate FROM matched QUALIFY row_number() OVER (PARTITION BY cik ORDER BY file_date) = 1
),
ch AS (
  SELECT gvkey, datadate, cik, ni AS value_ni, ni - lag(ni) OVER w AS change_ni, "at" AS value_at,
         "at" - lag("at") OVER w AS change_at, mkvalt AS value_mkvalt, mkvalt - lag(mkvalt) OVER w AS change_mkvalt
  FROM one WINDOW w AS (PARTITION BY gvkey ORDER BY datadate)
), feats AS (
  SELECT * FROM ch WHERE value_ni IS NOT NULL AND change_ni IS NOT NULL AND value_at IS NOT NULL
    AND change_at IS NOT NULL AND value_mkvalt IS NOT NULL AND change_mkvalt IS NOT NULL
), cases AS (SELECT * FROM feats WHERE (gvkey, datadate) IN (SELECT (gvkey, datadate) FROM labels)),
controls AS (SELECT * FROM feats WHERE gvkey NOT IN (SELECT gvkey FROM labels)),
st AS (
  SELECT avg(value_ni) m1, CASE WHEN stddev_pop(value_ni) = 0 THEN 1 ELSE stddev_pop(value_ni) END s1,
         avg(change_ni) m2, CASE WHEN stddev_pop(change_ni) = 0 THEN 1 ELSE stddev_pop(change_ni) END s2,
         avg(value_at) m3, CASE WHEN stddev_pop(value_at) = 0 THEN 1 ELSE stddev_pop(value_at) END s3,
         avg(change_at) m4, CASE WHEN stddev_pop(change_at) = 0 THEN 1 ELSE stddev_pop(change_at) END s4,
         avg(value_mkvalt) m5, CASE WHEN stddev_pop(value_mkvalt) = 0 THEN 1 ELSE stddev_pop(value_mkvalt) END s5,
         avg(change_mkvalt) m6, CASE WHEN stddev_pop(change_mkvalt) = 0 THEN 1 ELSE stddev_pop(change_mkvalt) END s6
  FROM cases
), zc AS (
  SELECT gvkey, datadate, cik, (value_ni - m1) / s1 z1, (change_ni - m2) / s2 z2, (value_at - m3) / s3 z3,
         (change_at - m4) / s4 z4, (value_mkvalt - m5) / s5 z5, (change_mkvalt - m6) / s6 z6 FROM cases, st
), zk AS (
  SELECT gvkey, datadate, cik, (value_ni - m1) / s1 z1, (change_ni - m2) / s2 z2, (value_at - m3) / s3 z3,
         (change_at - m4) / s4 z4, (value_mkvalt - m5) / s5 z5, (change_mkvalt - m6) / s6 z6 FROM controls, st
), nn AS (
  SELECT c.gvkey AS cg, c.datadate AS cd, k.gvkey, k.datadate, k.cik,
    sqrt(pow(c.z1 - k.z1, 2) + pow(c.z2 - k.z2, 2) + pow(c.z3 - k.z3, 2) + pow(c.z4 - k.z4, 2)
         + pow(c.z5 - k.z5, 2) + pow(c.z6 - k.z6, 2)) AS dist
  FROM zc c CROSS JOIN zk k
  QUALIFY row_number() OVER (PARTITION BY c.gvkey, c.datadate ORDER BY dist, k.gvkey, k.datadate) <= 4
), cohort AS (
  SELECT gvkey, datadate, cik, 1 AS bankrupt, 0::BIGINT AS times_chosen FROM zc
  UNION ALL
  SELECT gvkey, datadate, cik, 0, count(*) FROM nn GROUP BY gvkey, datadate, cik
),
rule AS (
  SELECT index_file, min(line_no) AS r FROM filing_index WHERE regexp_full_match(line, '-{10,}') GROUP BY index_file
), body AS (
  SELECT f.index_file, f.line_no, f.line FROM filing_index f JOIN rule USING (index_file)
  WHERE f.line_no > rule.r AND NOT regexp_full_match(f.line, '\s*')
), rec AS (
  SELECT index_file, line_no,
    regexp_replace(substr(line, 1, 60), '^\s+|\s+$', '', 'g') AS company_name,
    regexp_replace(substr(line, 61, 12), '^\s+|\s+$', '', 'g') AS form_type,
    regexp_replace(substr(line, 73, 12), '^\s+|\s+$', '', 'g') AS cik_text,
    regexp_replace(substr(line, 85, 12), '^\s+|\s+$', '', 'g') AS date_text,
    regexp_replace(substr(line, 97, 104), '^\s+|\s+$', '', 'g') AS url
  FROM body
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(cik_text, '[0-9]+') THEN try_cast(cik_text AS BIGINT) END AS cik,
         CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS date_filed
  FROM rec
),
records AS (
SELECT index_file, line_no::INT AS line_no,
  try_cast(regexp_extract(index_file, '^([0-9]{4})/QTR([1-4])/', 1) AS INT) AS year,
  try_cast(regexp_extract(index_file, '^([0-9]{4})/QTR([1-4])/', 2) AS INT) AS quarter,
  company_name, form_type, cik, date_filed, url
FROM typed WHERE cik IS NOT NULL AND date_filed IS NOT NULL AND regexp_matches(index_file, '^[0-9]{4}/QTR[1-4]/')
),
keys AS (SELECT DISTINCT cik, year(datadate) AS year FROM cohort)
SELECT cik, year, quarter, index_file, line_no, date_filed, url FROM records
WHERE form_type = '10-K' AND (cik, year) IN (SELECT (cik, year) FROM keys)
QUALIFY row_number() OVER (PARTITION BY cik, year, quarter ORDER BY index_file DESC, line_no DESC) = 1
