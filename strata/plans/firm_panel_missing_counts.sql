-- Missing values per column of firm_years (NaN counts as missing for doubles).
WITH t AS (SELECT * FROM firm_years)
SELECT column_name, n_null, n_rows FROM (
  SELECT 'gvkey' AS column_name, count(*) FILTER (WHERE gvkey IS NULL) AS n_null, count(*) AS n_rows FROM t
  UNION ALL SELECT 'cik', count(*) FILTER (WHERE cik IS NULL), count(*) FROM t
  UNION ALL SELECT 'conm', count(*) FILTER (WHERE conm IS NULL), count(*) FROM t
  UNION ALL SELECT 'fyear', count(*) FILTER (WHERE fyear IS NULL), count(*) FROM t
  UNION ALL SELECT 'datadate', count(*) FILTER (WHERE datadate IS NULL), count(*) FROM t
  UNION ALL SELECT 'sic2', count(*) FILTER (WHERE sic2 IS NULL), count(*) FROM t
  UNION ALL SELECT 'sale', count(*) FILTER (WHERE sale IS NULL OR isnan(sale)), count(*) FROM t
  UNION ALL SELECT 'at', count(*) FILTER (WHERE "at" IS NULL OR isnan("at")), count(*) FROM t
  UNION ALL SELECT 'ap', count(*) FILTER (WHERE ap IS NULL OR isnan(ap)), count(*) FROM t
  UNION ALL SELECT 'rec', count(*) FILTER (WHERE rec IS NULL OR isnan(rec)), count(*) FROM t
  UNION ALL SELECT 'bv', count(*) FILTER (WHERE bv IS NULL OR isnan(bv)), count(*) FROM t
  UNION ALL SELECT 'mv', count(*) FILTER (WHERE mv IS NULL OR isnan(mv)), count(*) FROM t
  UNION ALL SELECT 'cogs', count(*) FILTER (WHERE cogs IS NULL OR isnan(cogs)), count(*) FROM t
  UNION ALL SELECT 'xopr', count(*) FILTER (WHERE xopr IS NULL OR isnan(xopr)), count(*) FROM t
  UNION ALL SELECT 'emp', count(*) FILTER (WHERE emp IS NULL OR isnan(emp)), count(*) FROM t
  UNION ALL SELECT 'ibe', count(*) FILTER (WHERE ibe IS NULL OR isnan(ibe)), count(*) FROM t
  UNION ALL SELECT 'ocf', count(*) FILTER (WHERE ocf IS NULL OR isnan(ocf)), count(*) FROM t
  UNION ALL SELECT 'ppe', count(*) FILTER (WHERE ppe IS NULL OR isnan(ppe)), count(*) FROM t
  UNION ALL SELECT 'ni', count(*) FILTER (WHERE ni IS NULL OR isnan(ni)), count(*) FROM t
  UNION ALL SELECT 'ebit', count(*) FILTER (WHERE ebit IS NULL OR isnan(ebit)), count(*) FROM t
  UNION ALL SELECT 'lt', count(*) FILTER (WHERE lt IS NULL OR isnan(lt)), count(*) FROM t
  UNION ALL SELECT 'seq', count(*) FILTER (WHERE seq IS NULL OR isnan(seq)), count(*) FROM t
  UNION ALL SELECT 'ch', count(*) FILTER (WHERE ch IS NULL OR isnan(ch)), count(*) FROM t
  UNION ALL SELECT 'invt', count(*) FILTER (WHERE invt IS NULL OR isnan(invt)), count(*) FROM t
  UNION ALL SELECT 'act', count(*) FILTER (WHERE act IS NULL OR isnan(act)), count(*) FROM t
  UNION ALL SELECT 'lct', count(*) FILTER (WHERE lct IS NULL OR isnan(lct)), count(*) FROM t
  UNION ALL SELECT 'revt', count(*) FILTER (WHERE revt IS NULL OR isnan(revt)), count(*) FROM t
  UNION ALL SELECT 'mkvalt', count(*) FILTER (WHERE mkvalt IS NULL OR isnan(mkvalt)), count(*) FROM t
  UNION ALL SELECT 'prcc_c', count(*) FILTER (WHERE prcc_c IS NULL OR isnan(prcc_c)), count(*) FROM t
)
