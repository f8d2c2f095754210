"""Silver layer: parse, validate and deduplicate every source according to the manifest.

Rows are parsed first, then validated, then deduplicated, so an invalid row never replaces a valid
one. Deduplication keeps the smallest row per key intact. Duplicate keys are rare, so writing a
keyed table counts key hashes first and shuffles only the rows with duplicate hashes.
"""

import logging
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.parsing import parse
from shopstrata.functions.sql import all_not_null, quoted
from shopstrata.functions.text import normalize_text
from shopstrata.operators.dedup import (
    drop_incomplete,
    deduplicate_by_key,
    split_duplicate_candidates,
)
from shopstrata.operators.frames import (
    derive,
    observe_metrics,
    project,
    summarize,
    summary_frame,
    union_all,
)
from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import ScratchSpace, for_each_table
from shopstrata.sources.extract import Extract
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.manifest import (
    CATEGORY_NAMES,
    PRODUCT_MEASURES,
    PRODUCTS,
    SOURCES,
    Source,
)
from shopstrata.sources.tables import Table

log = logging.getLogger(__name__)

# Reads a bronze table by name.
BronzeReader = Callable[[str], DataFrame]


class RowCountAudit(NamedTuple):
    """Row counts for a table at each cleaning step."""

    rows_read: int
    rows_before_dedup: int
    rows_written: int

    @property
    def rows_dropped(self) -> int:
        """The number of valid rows dropped because of a null or duplicate key."""
        return self.rows_before_dedup - self.rows_written


def get_silver_table(lake: Lakehouse, name: str) -> Table:
    """Return a silver table, bucketed by key hash if it receives incremental changes."""
    bucket_column = SOURCES[name].bucketed_by
    return (
        lake.bucketed("silver", name, bucket_column)
        if bucket_column
        else lake.table("silver", name)
    )


def parse_columns(raw_df: DataFrame, source: Source) -> DataFrame:
    """Parse the typed columns and normalise the city. Undeclared columns pass through."""
    source.require_columns(raw_df.columns)
    column_exprs = {
        column: parse(column, data_type)
        for column, data_type in source.typed_columns.items()
    }
    if source.city:
        column_exprs[source.city] = normalize_text(source.city)
    return derive(raw_df, **column_exprs) if column_exprs else raw_df


def get_valid_rows(raw_df: DataFrame, source: Source) -> DataFrame:
    """Return parsed rows that pass validation and have no null key columns. Duplicates are kept."""
    return drop_incomplete(
        parse_columns(raw_df, source).filter(source.check), source.key
    )


def translate_categories(
    products: DataFrame, translations: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the silver product columns, with the English ``category``, plus ``extra_columns``.

    The lookup is first reduced to the smallest translation of each name, which is the one that
    deduplication would pick, so the join adds no rows. The ``translations`` column counts the
    candidates.
    """
    category_lookup = summarize(
        translations,
        ["product_category_name"],
        category="min(product_category_name_english)",
        translations="count(*)",
    )
    translated_df = lookup_join(
        products.drop("category", "translations"),
        category_lookup,
        "product_category_name",
    )
    return project(
        translated_df, "product_id", "category", *PRODUCT_MEASURES, *extra_columns
    )


def get_dedup_candidates(read_bronze: BronzeReader, name: str) -> DataFrame:
    """Return the valid rows of a silver table before deduplication."""
    valid_df = get_valid_rows(read_bronze(name), SOURCES[name])
    return (
        translate_categories(valid_df, read_bronze(CATEGORY_NAMES.name))
        if name == PRODUCTS.name
        else valid_df
    )


def clean_table(read_bronze: BronzeReader, name: str) -> DataFrame:
    """Return the cleaned, deduplicated rows of a silver table without writing them."""
    candidates_df = get_dedup_candidates(read_bronze, name)
    return deduplicate_by_key(candidates_df, SOURCES[name].key or candidates_df.columns)


def write_silver_table(
    lake: Lakehouse, read_bronze: BronzeReader, name: str
) -> RowCountAudit:
    """Overwrite one silver table with the same rows as ``clean_table``, and return audit counts.

    Rejected rows are given a null key instead of being filtered out. They collapse into a single
    row before the shuffle, and carry their counts to the final stage, where retries cannot
    inflate them.
    """
    source = SOURCES[name]
    df = parse_columns(read_bronze(name), source)
    row_weight = "1"
    columns = df.columns
    if source is PRODUCTS:
        df = translate_categories(df, read_bronze(CATEGORY_NAMES.name), "translations")
        columns, row_weight = df.columns[:-1], "coalesce(translations, 1)"

    key = source.key or columns
    is_accepted = f"({source.check}) AND {all_not_null(*key)}"
    flagged_df = project(
        df,
        **{
            c: f"IF({is_accepted}, {quoted(c)}, NULL)" if c in key else quoted(c)
            for c in columns
        },
        _valid=f"IF({source.check}, {row_weight}, 0)",
        _read="1",
    )
    with ScratchSpace(lake.spark) as scratch:
        candidates_df, unique_df = (
            split_duplicate_candidates(flagged_df, key, scratch.keep)
            if source.key
            else (flagged_df, flagged_df.limit(0))
        )
        deduped_df, metrics = observe_metrics(
            union_all(
                [
                    deduplicate_by_key(candidates_df, key, summed=["_read", "_valid"]),
                    unique_df,
                ]
            ),
            rows_read="coalesce(sum(_read), 0)",
            rows_before_dedup="coalesce(sum(_valid), 0)",
        )
        output_df = project(deduped_df.filter(all_not_null(*key)), *columns)
        audit = RowCountAudit(
            rows_written=get_silver_table(lake, name).overwrite(output_df),
            **metrics.get,
        )
    log.info(
        "silver %s: %d read, %d valid, %d written, %d dropped",
        name,
        *audit,
        audit.rows_dropped,
    )
    return audit


def build_silver(
    lake: Lakehouse, read_bronze: BronzeReader, names: Iterable[str] = SOURCES
) -> dict[str, RowCountAudit]:
    """Overwrite the silver tables, stopping at the first failure."""
    return for_each_table(
        lake.spark,
        "silver",
        names,
        lambda name: write_silver_table(lake, read_bronze, name),
    )


def audit_report(spark: SparkSession, audits: dict[str, RowCountAudit]) -> DataFrame:
    """Return one row of audit counts per cleaned table."""
    return summary_frame(
        spark,
        [(name, *audit, audit.rows_dropped) for name, audit in audits.items()],
        "table_name string, rows_read bigint, rows_before_dedup bigint, rows_written bigint,"
        " rows_dropped bigint",
    )


def silver_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean all nine sources into silver, and report how many rows are dropped from each."""
    audits = build_silver(Lakehouse(spark, out_dir), Extract(spark, data_dir).delivered)
    return audit_report(spark, audits)


def _build_and_read_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    lake = Lakehouse(spark, out_dir)
    write_silver_table(lake, Extract(spark, data_dir).delivered, name)
    return lake.read("silver", name)


def silver_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per order and customer, with the five lifecycle timestamps parsed."""
    return _build_and_read_table(spark, data_dir, out_dir, "orders")


def silver_order_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one typed row per order line, dropping lines whose price is null or negative."""
    return _build_and_read_table(spark, data_dir, out_dir, "order_items")


def silver_order_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one typed row per order and payment number, dropping null and negative amounts."""
    return _build_and_read_table(spark, data_dir, out_dir, "order_payments")


def silver_order_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one typed row per review, dropping record fragments and other rows with malformed ids."""
    return _build_and_read_table(spark, data_dir, out_dir, "order_reviews")


def silver_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per product, with its English category and seven integer measures."""
    return _build_and_read_table(spark, data_dir, out_dir, "products")


def silver_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per pair of customer ids, with the city name normalised."""
    return _build_and_read_table(spark, data_dir, out_dir, "customers")


def silver_sellers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per seller, with the city name normalised."""
    return _build_and_read_table(spark, data_dir, out_dir, "sellers")


def silver_geolocation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the distinct geolocation rows that contain no nulls, with city names normalised."""
    return _build_and_read_table(spark, data_dir, out_dir, "geolocation")


def silver_category_translation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the distinct, non-null pairs of a category name and its English translation."""
    return _build_and_read_table(spark, data_dir, out_dir, "category_name_translate")
