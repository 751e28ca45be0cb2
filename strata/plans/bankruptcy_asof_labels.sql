-- Earliest bankruptcy filing per filer matched to its latest statement strictly before it.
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
)
SELECT * FROM labels
