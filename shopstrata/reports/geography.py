"""Distances between sellers and customers."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.dates import elapsed_days
from shopstrata.functions.money import sum_as_double
from shopstrata.operators.frames import derive, project, summarize
from shopstrata.operators.proximity import find_nearest_and_radius_weight
from shopstrata.plans.layers import open_layers
from shopstrata.plans.marts import ORDER_STAGES, sales_with_attributes
from shopstrata.plans.places import compute_zip_centres, with_distance
from shopstrata.runtime import materialize


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distance, freight and transit time per shipping lane (seller state to customer state).

    Distance is measured between zip prefix centres, and ``located_count`` is the number of sales
    where both are known. Transit time is measured from carrier handover to delivery.
    """
    layers = open_layers(spark, data_dir)
    lane_columns = ["seller_state", "customer_state"]
    return summarize(
        with_distance(
            sales_with_attributes(layers, *lane_columns, "seller_zip", "customer_zip"),
            layers,
        ),
        lane_columns,
        item_count="count(*)",
        freight=sum_as_double("freight_value"),
        located_count="count(km)",
        mean_km="avg(km)",
        mean_transit_days=f"avg({elapsed_days(ORDER_STAGES['shipped'], ORDER_STAGES['delivered'])})",
    )


def seller_coverage(
    spark: SparkSession, data_dir: str, radius_km: int = 50
) -> DataFrame:
    """Report the nearest seller and nearby seller count per customer zip to find under-served areas.

    Customers and sellers are located at the centre of their zip prefix, and are excluded if it has
    no coordinates. The nearest seller search is not limited by ``radius_km``.
    """
    layers = open_layers(spark, data_dir)
    zip_centres = materialize(compute_zip_centres(layers))
    buyers_by_zip = summarize(
        derive(layers.silver("customers"), zip_code="customer_zip_code_prefix"),
        ["zip_code"],
        buyer_count="count(DISTINCT customer_unique_id)",
    ).join(zip_centres, "zip_code")
    sellers_by_zip = summarize(
        derive(layers.silver("sellers"), zip_code="seller_zip_code_prefix"),
        ["zip_code"],
        site="min(seller_id)",
        weight="count(*)",
    ).join(zip_centres, "zip_code")

    points = project(buyers_by_zip, "lat", "lng", point="struct(zip_code, buyer_count)")
    return find_nearest_and_radius_weight(points, sellers_by_zip, radius_km).selectExpr(
        "point.*",
        "nearest_site AS nearest_seller_id",
        "nearest_km",
        f"weight_within AS sellers_within_{radius_km}km",
    )
