"""Validate incoming files and rows against the schemas in the manifest."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.parsing import parse
from shopstrata.functions.sql import literal, concat_matching_names
from shopstrata.operators.frames import derive, project, union_all
from shopstrata.plans.silver import parse_columns
from shopstrata.runtime import for_each_table
from shopstrata.sources.extract import Extract
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.manifest import FILE_DROP_SOURCES, SOURCES, Source


def split_by_schema_validity(
    raw_df: DataFrame, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Split the input into accepted rows with parsed types and rejected rows with their raw strings.

    A row is rejected if parsing would silently turn one of its values into null. The affected
    columns are listed in ``failed_columns``.
    """
    source.require_columns(raw_df.columns)
    failure_exprs = {
        column: f"{column} IS NOT NULL AND {parse(column, data_type)} IS NULL"
        for column, data_type in source.typed_columns.items()
    }
    checked_df = derive(
        raw_df,
        failed_columns=concat_matching_names(failure_exprs) if failure_exprs else "''",
    )
    accepted_df = checked_df.filter("failed_columns = ''").drop("failed_columns")
    return parse_columns(accepted_df, source), checked_df.filter("failed_columns <> ''")


def enforce_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the accepted and rejected rows of each source with typed columns, and list the rejections.

    The tables are written to ``accepted/<source>`` and ``rejected/<source>``, and together contain
    every input row.
    """
    extract = Extract(spark, data_dir)
    lake = Lakehouse(spark, out_dir)

    def validate_and_write(name: str) -> DataFrame:
        accepted_df, rejected_df = split_by_schema_validity(
            extract.delivered(name), SOURCES[name]
        )
        lake.table("accepted", name).overwrite(accepted_df)
        return project(
            lake.publish("rejected", name, rejected_df),
            table_name=literal(name),
            record_id=SOURCES[name].key[0],
            failed_columns="failed_columns",
        )

    names = [name for name, source in SOURCES.items() if source.typed_columns]
    return union_all(
        for_each_table(spark, "schema enforcement", names, validate_and_write).values()
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Add ``missing_columns``, ``extra_columns``, ``repeated_columns`` and ``accepted`` to files.

    ``files`` contains each file's ``source_name`` and full ``csv_text``. A file is accepted if its
    header lists each column of its source exactly once, in any order.
    """
    schema_entries = ", ".join(
        f"{literal(source.name)}, array({', '.join(map(literal, source.columns))})"
        for source in FILE_DROP_SOURCES
    )
    header_line = r"regexp_extract(csv_text, r'\A\x{FEFF}?([^\n]*?)(?:\r?\n|\z)', 1)"
    unquoted_name = r"""regexp_replace(name, r'(?s)\A"(.*)"\z', '$1')"""
    headers = derive(
        files,
        expected=f"try_element_at(map({schema_entries}), source_name)",
        found=f"array_remove(transform(split({header_line}, ','), name -> {unquoted_name}), '')",
    ).filter("expected IS NOT NULL")

    def format_names(array_expr: str) -> str:
        return f"array_join(sort_array({array_expr}), ',')"

    header_diffs = derive(
        headers,
        missing_columns=format_names("array_except(expected, found)"),
        extra_columns=format_names("array_except(found, expected)"),
        repeated_columns=format_names(
            "filter(expected, name -> size(found) - size(array_remove(found, name)) > 1)"
        ),
    ).drop("expected", "found")
    return derive(
        header_diffs, accepted="missing_columns = '' AND repeated_columns = ''"
    )


def file_schema_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each incoming file's header against its source schema and quarantine invalid files."""
    files = check_headers(Extract(spark, data_dir).feed("csv_drops"))
    reason = """concat_ws('; ', 'missing: ' || nullif(missing_columns, ''),
                                'repeated: ' || nullif(repeated_columns, ''))"""
    rejected_files = project(
        files.filter("NOT accepted"),
        "file_id",
        "source_name",
        "arrived_at",
        "csv_text",
        reason=reason,
    )
    Lakehouse(spark, out_dir).table("quarantine", "files").overwrite(rejected_files)
    return project(
        files, "file_id", "source_name", "missing_columns", "extra_columns", "accepted"
    )
