-- Freedman-Diaconis density histogram of price per square foot with the fitted normal density.
WITH sales AS (
  SELECT *, CAST(try_strptime(document_date, '%m/%d/%Y') AS DATE) AS sale_date
  FROM property_sales WHERE regexp_full_match(document_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
), s AS (
  SELECT * FROM sales
  WHERE year(sale_date) >= 2012 AND sale_price > 100000 AND sale_instrument = 3 AND property_class = 8
    AND property_type = 11 AND principal_use = 6 AND sale_warning = ' '
), b AS (
  SELECT *, substr(zip_code, 1, 5) AS zip5 FROM residential_buildings
  WHERE nbr_living_units = 1 AND sq_ft_tot_living IS NOT NULL AND zip_code IS NOT NULL
    AND NOT regexp_full_match(zip_code, '\s*')
), j AS (
  SELECT s.excise_tax_nbr, s.major, s.minor, b.bldg_nbr, s.sale_date, s.sale_price, b.zip5,
         b.sq_ft_tot_living, b.yr_built, b.yr_renovated
  FROM s JOIN b ON s.major = b.major AND s.minor = b.minor
  QUALIFY row_number() OVER (PARTITION BY s.major, s.minor, s.sale_date ORDER BY s.excise_tax_nbr, b.bldg_nbr) = 1
), d AS (
  SELECT *, year(sale_date)::INT AS transaction_year,
         CASE WHEN yr_renovated = 0 THEN yr_built ELSE yr_renovated END AS reno_year FROM j
)
, prep AS (SELECT excise_tax_nbr, major, minor, bldg_nbr, sale_date, transaction_year, sale_price, zip5, sq_ft_tot_living,
  (CASE WHEN transaction_year > reno_year OR (transaction_year = reno_year AND month(sale_date) < 7)
        THEN transaction_year - reno_year END)::INT AS renovation_age,
  (CASE WHEN transaction_year - yr_built >= 0 THEN transaction_year - yr_built END)::INT AS age,
  CASE WHEN sq_ft_tot_living <> 0 THEN sale_price::DOUBLE / sq_ft_tot_living END AS price_per_sq_ft
FROM d)
, v AS (SELECT price_per_sq_ft AS x FROM prep WHERE price_per_sq_ft IS NOT NULL),
st AS (
  SELECT count(*) AS n, min(x) AS mn, max(x) AS mx, avg(x) AS mean, stddev_pop(x) AS sd,
         2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) * pow(count(*), -1.0/3) AS h
  FROM v HAVING count(*) > 0
), nbins AS (
  SELECT *, greatest(1, CASE WHEN mx = mn THEN 1
                             WHEN h > 0 THEN least(50, ceil((mx - mn) / h))
                             ELSE least(50, floor(sqrt(n))) END)::INT AS nb FROM st
), w AS (SELECT *, (mx - mn) / nb AS width FROM nbins),
bins AS (SELECT i::INT AS bin, w.* FROM w, range(w.nb) r(i)),
counts AS (
  SELECT CASE WHEN w.width = 0 THEN 0 ELSE least(w.nb - 1, floor((v.x - w.mn) / w.width))::INT END AS bin,
         count(*) AS c
  FROM v, w GROUP BY 1
)
SELECT bins.bin, mn + bins.bin * width AS bin_low,
       CASE WHEN bins.bin = nb - 1 THEN mx ELSE mn + (bins.bin + 1) * width END AS bin_high,
       coalesce(c, 0)::BIGINT AS n_values,
       CASE WHEN width > 0 THEN coalesce(c, 0) / (n * width) END AS density,
       CASE WHEN width > 0 AND sd > 0 THEN
         exp(-0.5 * pow(((mn + bins.bin * width + CASE WHEN bins.bin = nb - 1 THEN mx ELSE mn + (bins.bin + 1) * width END) / 2 - mean) / sd, 2))
         / (sd * sqrt(2 * pi())) END AS normal_density
FROM bins LEFT JOIN counts USING (bin)
