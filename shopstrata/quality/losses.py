"""Report the sales, categories and locations silently lost in the joins between silver and gold."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.money import exact_sum
from shopstrata.functions.sql import all_not_null
from shopstrata.functions.text import normalize_text
from shopstrata.operators.frames import derive, project, summarize, union_all
from shopstrata.operators.joins import lookup_join
from shopstrata.plans.layers import Layers, open_layers
from shopstrata.plans.marts import order_line_totals
from shopstrata.plans.silver import parse_columns
from shopstrata.sources.manifest import ORDER_ITEMS


def _reconcile_orders_and_lines(layers: Layers) -> DataFrame:
    """Return the header count, line count and revenue for each order id in silver orders or lines."""
    header_counts = summarize(
        layers.silver("orders"), ["order_id"], order_rows="count(*)"
    )
    return project(
        order_line_totals(layers).join(header_counts, "order_id", "full"),
        "order_id",
        **{
            name: f"coalesce({name}, 0)"
            for name in ("order_rows", "item_count", "revenue")
        },
    )


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that are missing from or duplicated in the sales fact.

    ``problem`` is 'no_order' for lines with no matching order, 'no_lines' for an order without a
    valid line, and 'several_customers' for an order whose lines are duplicated for each customer.
    """
    orders = _reconcile_orders_and_lines(open_layers(spark, data_dir)).filter(
        "order_rows <> 1 OR item_count = 0"
    )
    problem_expr = """CASE WHEN order_rows = 0 THEN 'no_order' WHEN item_count = 0 THEN 'no_lines'
                      ELSE 'several_customers' END"""
    return derive(orders, revenue="double(revenue)", problem=problem_expr)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts and revenue, exact to the cent, from raw order lines to the sales fact.

    The steps 'bronze', 'silver' and 'gold' are control totals. Each step between two of them is a
    signed adjustment, and the adjustments sum to the difference.
    """
    layers = open_layers(spark, data_dir)
    is_valid = ORDER_ITEMS.check
    stage_filters = {
        "bronze": "true",
        "valid": is_valid,
        "keyed": f"{is_valid} AND {all_not_null(*ORDER_ITEMS.key)}",
    }
    bronze_totals = summarize(
        derive(
            parse_columns(layers.bronze("order_items"), ORDER_ITEMS), **stage_filters
        ),
        list(stage_filters),
        item_count="count(*)",
        revenue=exact_sum("price"),
    )
    # Each row aggregates a group of lines, with a weight for how many times they count at each stage.
    line_totals = union_all(
        [
            derive(
                bronze_totals, **{stage: f"int({stage})" for stage in stage_filters}
            ),
            derive(
                _reconcile_orders_and_lines(layers),
                silver="1",
                matched="int(order_rows > 0)",
                gold="order_rows",
            ),
        ]
    ).fillna(0)
    step_weights = {
        "bronze": "bronze",
        "invalid_price": "valid - bronze",
        "null_key": "keyed - valid",
        "duplicate": "silver - keyed",
        "silver": "silver",
        "no_order": "matched - silver",
        "several_customers": "gold - matched",
        "gold": "gold",
    }
    step_structs = ", ".join(
        f"""struct({position} AS position, '{step}' AS step,
                   coalesce(sum(({weight}) * item_count), 0) AS item_count,
                   double(coalesce(sum(({weight}) * revenue), 0)) AS revenue)"""
        for position, (step, weight) in enumerate(step_weights.items(), 1)
    )
    return summarize(line_totals, [], steps=f"array({step_structs})").selectExpr(
        "inline(steps)"
    )


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the category names missing from the translation lookup that leave products uncategorised.

    A product counts only if none of its rows gave it a category. ``suggested_category`` is the
    translation of a name that differs only in case, accents or leading and trailing spaces; null if
    there is none.
    """
    layers = open_layers(spark, data_dir)
    category_column = "product_category_name"
    uncategorised_df = layers.silver("products").filter("category IS NULL")
    category_counts = summarize(
        layers.bronze("products")
        .filter(all_not_null(category_column))
        .join(uncategorised_df, "product_id", "left_semi"),
        [category_column],
        product_count="count(DISTINCT product_id)",
    )
    translations = derive(
        layers.silver("category_name_translate"),
        spelling=normalize_text(category_column),
    )
    unmatched_df = derive(
        category_counts.join(translations, category_column, "left_anti"),
        spelling=normalize_text(category_column),
    )
    suggestions = summarize(
        translations,
        ["spelling"],
        suggested_category="min(product_category_name_english)",
    )
    return lookup_join(unmatched_df, suggestions, "spelling").drop("spelling")


def unlocated_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zip prefixes that leave customers and sellers without a location in their dimension.

    ``suggested_zip`` is the prefix after stripping any suffix and restoring leading zeros; null if
    that has no match in geolocation either.
    """
    layers = open_layers(spark, data_dir)
    addresses = union_all(
        [
            project(
                layers.silver("customers"),
                "customer_id",
                zip_code="customer_zip_code_prefix",
            ),
            project(
                layers.silver("sellers"), "seller_id", zip_code="seller_zip_code_prefix"
            ),
        ]
    )
    zip_counts = summarize(
        addresses.filter("zip_code IS NOT NULL"),
        ["zip_code"],
        customer_count="count(customer_id)",
        seller_count="count(seller_id)",
    )
    known_zips = project(
        layers.silver("geolocation"), zip_code="geolocation_zip_code_prefix"
    ).distinct()
    repair_expr = (
        r"lpad(nullif(regexp_extract(zip_code, r'\A *(\d{1,5})', 1), ''), 5, '0')"
    )
    unmatched_df = derive(
        zip_counts.join(known_zips, "zip_code", "left_anti"), repaired=repair_expr
    )
    suggestions = project(known_zips, repaired="zip_code", suggested_zip="zip_code")
    return lookup_join(unmatched_df, suggestions, "repaired").drop("repaired")
