"""Declarative data quality rules and the rule set for the star schema.

Null values violate only the not-null rule. All row-level rules of a table share one scan.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.sql import literal
from shopstrata.operators.frames import project, summarize, union_all
from shopstrata.plans.layers import open_layers
from shopstrata.runtime import for_each_table
from shopstrata.sources.lakehouse import Lakehouse


@dataclass(frozen=True)
class Rule:
    """A data quality rule for one column. Create instances with the factory functions below."""

    table: str
    column: str
    kind: str
    offends: str = "false"
    unique_within: tuple[str, ...] = ()
    refers_to: str | None = None


def not_null(table: str, column: str) -> Rule:
    """Require a non-null value in every row."""
    return Rule(table, column, "not_null", f"{column} IS NULL")


def in_range(table: str, column: str, low: float, high: float | None = None) -> Rule:
    """Require finite values within the inclusive bounds."""
    upper_check = "< double('Infinity')" if high is None else f"<= {high}"
    return Rule(
        table, column, "range", f"NOT ({column} >= {low} AND {column} {upper_check})"
    )


def matches(table: str, column: str, pattern: str) -> Rule:
    """Require values to fully match the regular expression."""
    anchored = literal(rf"\A(?:{pattern})\z")
    return Rule(table, column, "pattern", f"{column} NOT RLIKE {anchored}")


def unique(table: str, column: str, within: tuple[str, ...] = ()) -> Rule:
    """Require unique values per ``within`` group. Each occurrence after the first is a violation."""
    return Rule(table, column, "unique", unique_within=within)


def foreign_key(table: str, column: str, referenced_table: str) -> Rule:
    """Require values to exist in the column of the same name in the referenced table."""
    return Rule(table, column, "foreign_key", refers_to=referenced_table)


STAR_SCHEMA_RULES = (
    not_null("fact_sales", "order_date"),
    not_null("fact_reviews", "review_score"),
    not_null("dim_products", "category"),
    not_null("dim_customers", "city"),
    not_null("dim_sellers", "city"),
    unique("dim_customers", "customer_id"),
    unique("fact_sales", "order_item_id", within=("order_id",)),
    in_range("fact_reviews", "review_score", 1, 5),
    in_range("fact_payments", "payment_installments", 1),
    in_range("fact_sales", "price", 0),
    in_range("fact_sales", "freight_value", 0),
    matches("dim_customers", "zip_code", "[0-9]{5}"),
    matches("dim_sellers", "zip_code", "[0-9]{5}"),
    foreign_key("fact_sales", "product_id", "dim_products"),
    foreign_key("fact_sales", "seller_id", "dim_sellers"),
    foreign_key("fact_sales", "customer_id", "dim_customers"),
    foreign_key("fact_payments", "order_id", "fact_sales"),
    foreign_key("fact_reviews", "order_id", "fact_sales"),
)


def _rule_metadata_expr(index: int, rule: Rule) -> str:
    return (
        f"struct({index} AS number, {literal(rule.table)} AS table_name,"
        f" {literal(rule.column)} AS column_name, {literal(rule.kind)} AS rule)"
    )


def _count_row_violations(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Return the total row count and row-level violation count for each rule of one table."""
    count_exprs = ", ".join(
        f"struct({label} AS label, count(*) AS checked, count_if({rule.offends}) AS offending)"
        for label, rule in rules.items()
    )
    return summarize(df, [], counts=f"array({count_exprs})").selectExpr(
        "inline(counts)"
    )


def _extract_key_values(
    table_name: str, df: DataFrame, rules: Mapping[str, Rule]
) -> DataFrame:
    """Unpivot a table's key values in one scan. ``is_own`` separates checked values from referenced ones."""
    entries = [
        f"{label}, array({', '.join(f'string({c})' for c in (rule.column, *rule.unique_within))}), {is_own}"
        for label, rule in rules.items()
        for table, is_own in ((rule.table, True), (rule.refers_to, False))
        if table == table_name
    ]
    return df.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) AS (label, value, is_own)"
    )


def _count_key_violations(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Rule]
) -> DataFrame:
    """Count uniqueness and foreign key violations in one aggregation, which avoids skew from hot keys."""
    names = {
        name for rule in rules.values() for name in (rule.table, rule.refers_to) if name
    }
    values = union_all(
        _extract_key_values(name, tables[name], rules) for name in sorted(names)
    )
    counts = summarize(
        values.filter("value[0] IS NOT NULL"),
        ["label", "value"],
        copies="count_if(is_own)",
        known="bool_or(NOT is_own)",
    )
    return project(
        counts,
        "label",
        offending="IF(label.rule = 'unique', copies - 1, IF(known, 0, copies))",
    )


def check(tables: Mapping[str, DataFrame], rules: Iterable[Rule]) -> DataFrame:
    """Return one row per rule with its table's row count and the number of violations."""
    rules_by_label = {
        _rule_metadata_expr(index, rule): rule for index, rule in enumerate(rules)
    }
    results = [
        _count_row_violations(
            tables[name],
            {label: r for label, r in rules_by_label.items() if r.table == name},
        )
        for name in dict.fromkeys(rule.table for rule in rules_by_label.values())
    ]
    if key_rules := {
        label: rule
        for label, rule in rules_by_label.items()
        if rule.kind in ("unique", "foreign_key")
    }:
        results.append(_count_key_violations(tables, key_rules))
    totals = summarize(
        union_all(results),
        ["label"],
        checked_rows="sum(checked)",
        violations="sum(offending)",
    )
    return totals.selectExpr("label.*", "checked_rows", "violations").drop("number")


def _get_required_columns(rules: Iterable[Rule]) -> dict[str, list[str]]:
    required_columns = defaultdict(set)
    for rule in rules:
        required_columns[rule.table] |= {rule.column, *rule.unique_within}
        if rule.refers_to:
            required_columns[rule.refers_to].add(rule.column)
    return {table: sorted(columns) for table, columns in required_columns.items()}


def quality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Sequence[Rule] = STAR_SCHEMA_RULES,
) -> DataFrame:
    """Validate the star schema against not-null, unique, range, pattern and foreign key rules."""
    layers = open_layers(spark, data_dir)
    columns = _get_required_columns(rules)
    tables = for_each_table(
        spark,
        "quality",
        columns,
        lambda name: layers.gold_to_reread(name, columns[name]),
    )
    return Lakehouse(spark, out_dir).publish("quality", "report", check(tables, rules))
