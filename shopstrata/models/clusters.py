"""K-means clustering for customer segmentation and depot placement."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession

from shopstrata.models.features import Scaler
from shopstrata.operators.clustering import (
    Cluster,
    assign_clusters,
    reseed_empty_clusters,
    update_centroids,
)
from shopstrata.operators.frames import derive, project, summarize, summary_frame
from shopstrata.plans.layers import open_layers
from shopstrata.plans.marts import order_headers, with_attributes
from shopstrata.plans.places import compute_zip_centres
from shopstrata.reports.customers import compute_rfm_metrics
from shopstrata.runtime import ScratchSpace


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Segment buyers by k-means on log-transformed, standardised recency, frequency and spend.

    Returns one row per buyer, with the same RFM metrics as ``customer_rfm``. Segment numbers
    start at 1 and imply no ranking.
    """
    buyers = derive(
        compute_rfm_metrics(open_layers(spark, data_dir)), monetary="double(monetary)"
    )
    scaler = Scaler(
        buyers, ["log1p(recency_days)", "log1p(frequency)", "log1p(monetary)"]
    )
    if not scaler.row_count:
        return derive(buyers, segment="1")

    model = KMeans(k=segments, maxIter=15, tol=0.02, seed=1).fit(
        scaler.with_features(buyers)
    )
    features = dict(zip("rfm", scaler.expressions, strict=True))
    points = derive(buyers, **features)
    # With many duplicate points, k-means can return fewer clusters than requested.
    centroids = reseed_empty_clusters(
        points, list(features), model.clusterCenters(), segments
    )
    return project(
        assign_clusters(points, list(features), centroids),
        *buyers.columns,
        segment="cluster"
    )


def depot_placement(
    spark: SparkSession, data_dir: str, depots: int = 8, iterations: int = 10
) -> DataFrame:
    """Propose depot sites by k-means over zip centres, weighted by order count.

    Centroids are initialised at the zip prefixes with the most orders, so results are deterministic.
    """
    layers = open_layers(spark, data_dir)
    orders = with_attributes(order_headers(layers), layers, "customer_zip")
    demand = summarize(
        project(orders, zip_code="customer_zip"), ["zip_code"], orders="count(*)"
    )
    with ScratchSpace(spark) as scratch:
        points = scratch.keep(demand.join(compute_zip_centres(layers), "zip_code"))
        top_zips = points.orderBy(-points.orders, "zip_code").limit(depots).collect()
        clusters = [Cluster((point.lat, point.lng), 0, 0) for point in top_zips]
        for _ in range(iterations if clusters else 0):
            centroids = [cluster.centre for cluster in clusters]
            clusters = update_centroids(points, ["lat", "lng"], "orders", centroids)
            if [cluster.centre for cluster in clusters] == centroids:
                break
    return summary_frame(
        spark,
        [
            (depot, *centroid, zip_count, weight)
            for depot, (centroid, zip_count, weight) in enumerate(clusters, 1)
        ],
        "depot int, lat double, lng double, zip_count bigint, order_count bigint",
    )
