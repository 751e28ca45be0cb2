-- Consecutive firm-years of the cleaned panel with levels and changes scaled by total assets.
WITH parsed AS (
  SELECT gvkey, CAST(try_strptime(datadate, '%Y%m%d') AS DATE) AS datadate, sic2,
         sale, "at", ap, rec, bv, mv, cogs, xopr, emp
  FROM firm_years WHERE regexp_full_match(datadate, '[0-9]{8}')
), kept AS (
  SELECT * FROM parsed
  WHERE datadate IS NOT NULL AND sale IS NOT NULL
    AND (sale IS NOT NULL)::INT + ("at" IS NOT NULL)::INT + (ap IS NOT NULL)::INT + (rec IS NOT NULL)::INT
      + (bv IS NOT NULL)::INT + (mv IS NOT NULL)::INT + (cogs IS NOT NULL)::INT + (xopr IS NOT NULL)::INT
      + (emp IS NOT NULL)::INT >= 7
), means AS (SELECT avg(ap) AS m_ap, avg(rec) AS m_rec, avg(bv) AS m_bv FROM kept),
ind AS (SELECT sic2, avg(mv) AS m_mv FROM kept GROUP BY sic2),
imputed AS (
  SELECT k.gvkey, k.datadate, k.sic2, k.sale, k."at", coalesce(k.ap, m.m_ap) AS ap,
         coalesce(k.rec, m.m_rec) AS rec, coalesce(k.bv, m.m_bv) AS bv,
         coalesce(k.mv, i.m_mv) AS mv, k.cogs, k.xopr, k.emp
  FROM kept k CROSS JOIN means m LEFT JOIN ind i ON k.sic2 = i.sic2
)
, clean AS (SELECT * FROM imputed WHERE cogs >= 0 AND sale > 0 AND xopr >= 0 AND mv > 0 AND emp > 0)
, d AS (SELECT DISTINCT * FROM clean),
one AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY gvkey, datadate
     ORDER BY sale DESC NULLS LAST, "at" DESC NULLS LAST, emp DESC NULLS LAST,
              sic2, ap, rec, bv, mv, cogs, xopr) = 1
), lagged AS (
  SELECT *, lag(datadate) OVER w AS prev_datadate, lag(sale) OVER w AS prev_sale, lag("at") OVER w AS prev_at,
         lag(emp) OVER w AS prev_emp, lag(cogs) OVER w AS prev_cogs, lag(rec) OVER w AS prev_rec,
         lag(xopr) OVER w AS prev_xopr, lag(ap) OVER w AS prev_ap
  FROM one WINDOW w AS (PARTITION BY gvkey ORDER BY datadate)
)
SELECT gvkey, datadate, year(datadate)::INT AS year, sic2, sale,
  CASE WHEN "at" <> 0 THEN sale / "at" END AS scaled_sales,
  CASE WHEN prev_at <> 0 THEN prev_sale / prev_at END AS scaled_prev_sales,
  CASE WHEN "at" <> 0 THEN emp / "at" END AS scaled_emp,
  CASE WHEN "at" <> 0 THEN (emp - prev_emp) / "at" END AS scaled_emp_change,
  CASE WHEN "at" <> 0 THEN cogs / "at" END AS scaled_cogs,
  CASE WHEN "at" <> 0 THEN (cogs - prev_cogs) / "at" END AS scaled_cogs_change,
  CASE WHEN "at" <> 0 THEN rec / "at" END AS scaled_rec,
  CASE WHEN "at" <> 0 THEN (rec - prev_rec) / "at" END AS scaled_rec_change,
  CASE WHEN "at" <> 0 THEN xopr / "at" END AS scaled_xopr,
  CASE WHEN "at" <> 0 THEN (xopr - prev_xopr) / "at" END AS scaled_xopr_change,
  CASE WHEN "at" <> 0 THEN ap / "at" END AS scaled_ap,
  CASE WHEN "at" <> 0 THEN (ap - prev_ap) / "at" END AS scaled_ap_change,
  CASE WHEN mv <> 0 THEN bv / mv END AS book_to_market
FROM lagged WHERE year(prev_datadate) = year(datadate) - 1
