-- Prior value and change of every statement measure per firm in date order.
WITH parsed AS (
  SELECT DISTINCT * REPLACE (CAST(try_strptime(datadate, '%Y%m%d') AS DATE) AS datadate)
  FROM firm_years WHERE cik IS NOT NULL AND regexp_full_match(datadate, '[0-9]{8}')
), one AS (
  SELECT * FROM parsed WHERE datadate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gvkey, datadate
     ORDER BY sale DESC NULLS LAST, "at" DESC NULLS LAST, ni DESC NULLS LAST,
       cik, conm, fyear, sic2, ap, rec, bv, mv, cogs, xopr, emp, ibe, ocf, ppe, ebit, lt, seq, ch, invt,
       act, lct, revt, mkvalt, prcc_c) = 1
), narrow AS (
  SELECT gvkey, datadate, cik, sale, "at", ap, rec, bv, mv, cogs, xopr, emp, ibe, ocf, ppe, ni,
         ebit, lt, seq, ch, invt, act, lct, revt, mkvalt, prcc_c FROM one
), long AS (
  SELECT * FROM narrow UNPIVOT INCLUDE NULLS (value FOR measure IN (
    sale, "at", ap, rec, bv, mv, cogs, xopr, emp, ibe, ocf, ppe, ni, ebit, lt, seq, ch, invt, act, lct,
    revt, mkvalt, prcc_c))
)
SELECT gvkey, datadate, cik, measure, value,
       lag(value) OVER (PARTITION BY gvkey, measure ORDER BY datadate) AS prior_value,
       value - lag(value) OVER (PARTITION BY gvkey, measure ORDER BY datadate) AS change_value
FROM long
