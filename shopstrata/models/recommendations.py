"""Recommend products from co-purchase history.

The model is a set of association rules, computed from exact counts over all purchases. The strength
of a rule A -> B measures how much more often buyers of A purchase B than buyers overall. A product's
score for a buyer is its popularity plus the strengths of the rules from the buyer's past purchases.
The top N results are exact and require no cross join of buyers and products.
"""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.sql import all_not_null
from shopstrata.operators.cooccurrence import frequent_pairs
from shopstrata.operators.frames import derive, project, summarize, union_all
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.running import add_running_totals, top_n_per_group
from shopstrata.plans.layers import open_layers
from shopstrata.plans.marts import sales_with_attributes
from shopstrata.runtime import TABLE_CODEC, materialize

# Added to a product's buyer count to shrink the strength of low-support rules.
SHRINKAGE = 20


def association_rules(
    pairs: DataFrame, n_buyers: int, min_buyers: int, min_strength: float
) -> DataFrame:
    """Return ``product`` -> ``other`` rules with support of at least ``min_buyers``, and their ``strength``.

    Strength is the rule's confidence minus the overall purchase rate of ``other``, shrunk towards 0.
    """
    directed_pairs = frequent_pairs(
        project(pairs, basket="buyer", item="product"), min_buyers
    ).selectExpr(
        "pair_baskets",
        """stack(2, item_a, a_baskets, item_b, b_baskets, item_b, b_baskets, item_a, a_baskets)
           AS (product, buyers, other, other_buyers)""",
    )
    strength = f"(pair_baskets - buyers * (other_buyers / {n_buyers})) / (buyers + {SHRINKAGE})"
    return project(
        directed_pairs.filter(f"{strength} >= {min_strength}"),
        "product",
        "other",
        strength=_to_fixed_point(strength),
    )


def _to_fixed_point(score: str) -> str:
    """Convert a score to fixed point (units of 1e-9) so that sums do not depend on addition order."""
    return f"bigint(1e9 * {score})"


def _popular_candidates(history: DataFrame, buyers: DataFrame, count: int) -> DataFrame:
    """Generate a superset of each buyer's ``count`` most popular unpurchased products.

    Here ``product`` is the popularity rank. Each required product is either in the overall top ``count``
    or at most ``count`` ranks below a purchased one, and its rank never exceeds ``owned + count``.
    """
    start_ranks = union_all(
        [
            project(buyers, "buyer", product="0L"),
            project(history.filter(f"product < owned + {count}"), "buyer", "product"),
        ]
    )
    return project(
        start_ranks,
        "buyer",
        product=f"explode(sequence(product + 1, product + {count}))",
        strength="0L",
    )


def recommend(
    purchases: DataFrame, count: int, min_buyers: int = 2, min_strength: float = 0.01
) -> DataFrame:
    """Return the top ``count`` unpurchased products for each ``buyer``, ranked by ``position``.

    ``purchases`` must have non-null ``buyer`` and ``product`` and may contain duplicates. The rule
    thresholds (see ``association_rules``) apply regardless of purchase history length.
    """
    pairs = materialize(
        project(purchases, buyer_id="buyer", product_id="product").distinct(),
        TABLE_CODEC,
    )
    # Rules and candidates far outnumber purchases, so they use integer surrogate keys instead of IDs.
    buyers = summarize(pairs, ["buyer_id"], owned="count(*)")
    buyers = materialize(derive(buyers, buyer="monotonically_increasing_id()"))
    n_buyers = max(1, buyers.count())
    buyer_counts = summarize(pairs, ["product_id"], buyers="count(*)")
    ranked_products = add_running_totals(
        buyer_counts, [], ["-buyers", "product_id"], product="1"
    )
    products = materialize(
        project(
            ranked_products,
            "product_id",
            "product",
            popularity=_to_fixed_point(f"buyers / {n_buyers}"),
        )
    )
    indexed_pairs = lookup_join(
        lookup_join(pairs, buyers, "buyer_id", "inner"), products, "product_id", "inner"
    )
    history = materialize(project(indexed_pairs, "buyer", "product", "owned"))

    popularity = project(products, "product", "popularity")
    rules = association_rules(history, n_buyers, min_buyers, min_strength)
    rules = lookup_join(
        rules, popularity.withColumnRenamed("product", "other"), "other", "inner"
    )
    score_inputs = union_all(
        [
            project(
                lookup_join(history, rules, "product", "inner"),
                "buyer",
                "strength",
                "popularity",
                product="other",
            ),
            lookup_join(
                _popular_candidates(history, buyers, count),
                popularity,
                "product",
                "inner",
            ),
            project(history, "buyer", "product", is_owned="true"),
        ]
    )
    candidates = summarize(
        score_inputs,
        ["buyer", "product"],
        score="sum(strength) + max(popularity)",
        owners="count(is_owned)",
    ).filter("owners = 0")
    top_n = top_n_per_group(candidates, ["buyer"], "score DESC, product", count)
    top_n_with_ids = lookup_join(
        lookup_join(top_n, buyers, "buyer", "inner"), products, "product", "inner"
    )
    return project(
        top_n_with_ids, buyer="buyer_id", position="position", product="product_id"
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2023-07-01",
    count: int = 10,
    min_buyers: int = 2,
    min_strength: float = 0.01,
) -> DataFrame:
    """Recommend products each buyer has not yet purchased, based on sales before ``cutoff``."""
    sales = sales_with_attributes(
        open_layers(spark, data_dir), "customer_unique_id"
    ).filter(
        f"{all_not_null('customer_unique_id', 'product_id')} AND order_date < DATE '{cutoff}'"
    )
    purchases = project(sales, buyer="customer_unique_id", product="product_id")
    return recommend(purchases, count, min_buyers, min_strength).toDF(
        "customer_unique_id", "position", "product_id"
    )
