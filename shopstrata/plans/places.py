"""Numeric coordinates for zip prefixes, used by all distance calculations."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.geo import great_circle_km
from shopstrata.functions.parsing import parse_double
from shopstrata.operators.frames import derive, project, summarize
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.quantiles import exact_quantiles
from shopstrata.plans.layers import Layers, open_layers


def compute_zip_centres(layers: Layers) -> DataFrame:
    """Return the median ``lat`` and ``lng`` per ``zip_code``, ignoring out-of-range points."""
    points = project(
        layers.silver("geolocation"),
        zip_code="geolocation_zip_code_prefix",
        lat=parse_double("geolocation_lat"),
        lng=parse_double("geolocation_lng"),
    ).filter("abs(lat) <= 90 AND abs(lng) <= 180")
    coordinates = points.selectExpr(
        "zip_code", "stack(2, 'lat', lat, 'lng', lng) AS (axis, degrees)"
    )
    return summarize(
        exact_quantiles(coordinates, ["zip_code", "axis"], "degrees", median=0.5),
        ["zip_code"],
        lat="max(IF(axis = 'lat', median, NULL))",
        lng="max(IF(axis = 'lng', median, NULL))",
        point_count="max(value_count)",
    )


def with_distance(df: DataFrame, layers: Layers) -> DataFrame:
    """Add ``km`` from ``seller_zip`` to ``customer_zip``; null unless both have a centre."""
    centres = compute_zip_centres(layers)
    for role in ("seller", "customer"):
        centre_lookup = project(
            centres, **{f"{role}_zip": "zip_code", role: "struct(lat, lng)"}
        )
        df = lookup_join(df, centre_lookup, f"{role}_zip")
    distance_expr = great_circle_km(
        "seller.lat", "seller.lng", "customer.lat", "customer.lng"
    )
    return derive(df, km=distance_expr).drop("seller", "customer")


def zip_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre of each zip prefix, using median coordinates for robustness to outliers."""
    return compute_zip_centres(open_layers(spark, data_dir))
