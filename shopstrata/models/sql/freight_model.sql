-- Distance is regressed on weight, and freight on what weight leaves unexplained of it.
WITH lines AS (
    SELECT freight_value AS fee, product_weight_g / 1000 AS kg, km
    FROM sale_distances
    JOIN dim_products USING (product_id)
    WHERE freight_value > 0 AND freight_value <= 500 AND product_weight_g > 0 AND km IS NOT NULL
), by_distance AS (
    SELECT if(isfinite(min(rest)) AND max(rest) - min(rest) > 1e-6,
              covar_pop(fee, rest) / covar_pop(rest, rest), NULL) AS per_km
    FROM (SELECT fee, km - kg * regr_slope(km, kg) OVER () AS rest FROM lines)
), tariff AS (
    SELECT count(*) AS line_count, regr_intercept(fee - per_km * km, kg) AS base_fee,
           regr_slope(fee - per_km * km, kg) AS per_kg, min(per_km) AS per_km
    FROM lines, by_distance
)
SELECT tariff.*, (
    SELECT 1 - avg((fee - base_fee - per_kg * kg - per_km * km) ** 2) / nullif(var_pop(fee), 0)
    FROM lines
) AS r_squared
FROM tariff
