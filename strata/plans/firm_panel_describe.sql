-- Count, mean, sample std, min, exact quartiles and max per statement measure.
WITH long AS (
  UNPIVOT (SELECT sale, "at", ap, rec, bv, mv, cogs, xopr, emp, ibe, ocf, ppe, ni, ebit, lt, seq,
                  ch, invt, act, lct, revt, mkvalt, prcc_c FROM firm_years)
  ON COLUMNS(*) INTO NAME column_name VALUE value
), names AS (
  SELECT unnest(['sale','at','ap','rec','bv','mv','cogs','xopr','emp','ibe','ocf','ppe','ni','ebit',
                 'lt','seq','ch','invt','act','lct','revt','mkvalt','prcc_c']) AS column_name
), stats AS (
  SELECT column_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
         min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3, max(value) AS max
  FROM long WHERE NOT isnan(value) GROUP BY column_name
)
SELECT n.column_name, coalesce(s.n_values, 0)::BIGINT AS n_values, s.mean, s.std, s.min, s.q1, s.median, s.q3, s.max
FROM names n LEFT JOIN stats s USING (column_name)
