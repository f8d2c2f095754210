"""Estimate the freight tariff from historical freight charges."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.sql import ratio
from shopstrata.operators.frames import derive, project, summarize
from shopstrata.plans.layers import open_layers
from shopstrata.plans.marts import sales_with_attributes
from shopstrata.plans.places import with_distance


def fit_tariff(order_lines: DataFrame) -> DataFrame:
    """Regress ``freight`` on ``kg`` and ``km`` by least squares, using moments computed in one pass.

    The coefficients are null unless the solution is unique, which requires weight and distance to
    be neither constant nor collinear.
    """
    moments = summarize(
        order_lines,
        [],
        line_count="count(*)",
        **{f"mean_{name}": f"avg({name})" for name in ("freight", "kg", "km")},
        **{
            f"var_{name}": f"IF(min({name}) < max({name}), var_pop({name}), 0)"
            for name in ("freight", "kg", "km")
        },
        kg_km="covar_pop(kg, km)",
        kg_freight="covar_pop(kg, freight)",
        km_freight="covar_pop(km, freight)",
    )
    is_full_rank = "kg_km * kg_km < (1 - 1e-12) * var_kg * var_km"
    determinant = f"IF({is_full_rank}, var_kg * var_km - kg_km * kg_km, NULL)"
    slopes = derive(
        moments,
        per_kg=ratio("kg_freight * var_km - km_freight * kg_km", determinant),
        per_km=ratio("km_freight * var_kg - kg_freight * kg_km", determinant),
    )
    return project(
        slopes,
        "line_count",
        base_fee="mean_freight - per_kg * mean_kg - per_km * mean_km",
        per_kg="per_kg",
        per_km="per_km",
        r_squared=ratio("per_kg * kg_freight + per_km * km_freight", "var_freight"),
    )


def freight_model(
    spark: SparkSession, data_dir: str, max_freight: float = 500
) -> DataFrame:
    """Fit freight as a base fee plus charges per kilogram and per kilometre.

    Excludes free shipping, which does not reflect the tariff, and charges above ``max_freight``,
    which are treated as data errors.
    """
    layers = open_layers(spark, data_dir)
    sales = sales_with_attributes(
        layers, "product_weight_g", "seller_zip", "customer_zip"
    ).filter(
        f"freight_value > 0 AND freight_value <= {max_freight} AND product_weight_g > 0"
    )
    geocoded_sales = with_distance(sales, layers).filter("km IS NOT NULL")
    return fit_tariff(
        project(
            geocoded_sales, "km", freight="freight_value", kg="product_weight_g / 1000"
        )
    )
