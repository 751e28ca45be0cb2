-- Dummy coding of building condition without the smallest level.
WITH levels AS (
  SELECT DISTINCT condition AS level FROM residential_buildings WHERE condition IS NOT NULL
), non_base AS (
  SELECT level FROM levels WHERE level > (SELECT min(level) FROM levels)
)
SELECT b.major, b.minor, b.bldg_nbr, l.level::INT AS level, (coalesce(b.condition = l.level, false))::INT AS indicator
FROM residential_buildings b CROSS JOIN non_base l
