-- 0/1 presence flags of building features (above zero; missing gives 0).
SELECT major, minor, bldg_nbr, feature, (coalesce(value, 0) > 0)::INT AS flag FROM (
  SELECT major, minor, bldg_nbr, sq_ft_half_floor, sq_ft_2nd_floor, sq_ft_upper_floor, sq_ft_tot_basement,
         sq_ft_fin_basement, fin_basement_grade, sq_ft_garage_attached, sq_ft_deck, heat_system, heat_source,
         brick_stone, bedrooms, bath_half_count, bath_3qtr_count, bath_full_count
  FROM residential_buildings
) UNPIVOT INCLUDE NULLS (value FOR feature IN (sq_ft_half_floor, sq_ft_2nd_floor, sq_ft_upper_floor,
  sq_ft_tot_basement, sq_ft_fin_basement, fin_basement_grade, sq_ft_garage_attached, sq_ft_deck, heat_system,
  heat_source, brick_stone, bedrooms, bath_half_count, bath_3qtr_count, bath_full_count))
