-- Cleaned expected-sales panel.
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
SELECT * FROM imputed WHERE cogs >= 0 AND sale > 0 AND xopr >= 0 AND mv > 0 AND emp > 0
