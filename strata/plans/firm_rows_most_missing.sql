-- The twenty firm-year rows with the most missing values.
WITH scored AS (
  SELECT gvkey, datadate,
    (gvkey IS NULL)::INT + (cik IS NULL)::INT + (conm IS NULL)::INT + (fyear IS NULL)::INT
    + (datadate IS NULL)::INT + (sic2 IS NULL)::INT
    + (sale IS NULL)::INT + ("at" IS NULL)::INT + (ap IS NULL)::INT + (rec IS NULL)::INT
    + (bv IS NULL)::INT + (mv IS NULL)::INT + (cogs IS NULL)::INT + (xopr IS NULL)::INT
    + (emp IS NULL)::INT + (ibe IS NULL)::INT + (ocf IS NULL)::INT + (ppe IS NULL)::INT
    + (ni IS NULL)::INT + (ebit IS NULL)::INT + (lt IS NULL)::INT + (seq IS NULL)::INT
    + (ch IS NULL)::INT + (invt IS NULL)::INT + (act IS NULL)::INT + (lct IS NULL)::INT
    + (revt IS NULL)::INT + (mkvalt IS NULL)::INT + (prcc_c IS NULL)::INT AS n_missing
  FROM firm_years
), ranked AS (
  SELECT row_number() OVER (ORDER BY n_missing DESC, gvkey ASC, datadate ASC NULLS LAST)::INT AS rank,
         gvkey, datadate, n_missing::INT AS n_missing
  FROM scored
)
SELECT * FROM ranked WHERE rank <= 20
