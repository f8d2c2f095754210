"""Load and normalise document tables into the input format shared by all operators."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.sql import column_list, literal, quoted
from shopstrata.operators.frames import derive, project, summarize

WHITESPACE = " \t\n\v\f\r"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def documents(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per ``doc_id``, with non-null ``text`` and any passthrough columns in ``carried``.

    The uniqueness check shuffles only the ids. Text is shuffled only if there are duplicate ids.
    """
    content_exprs = {"text": "coalesce(string(text), '')"}
    if carry:
        content_exprs["carried"] = f"struct({column_list(carry)})"
    normalized = project(
        docs.filter("doc_id IS NOT NULL"), doc_id="bigint(doc_id)", **content_exprs
    )
    if (
        summarize(normalized, [], unique="count(*) = count(DISTINCT doc_id)")
        .first()
        .unique
    ):
        return normalized
    deduplicated = summarize(
        normalized, ["doc_id"], chosen=f"max(struct({column_list(content_exprs)}))"
    )
    return deduplicated.select("doc_id", "chosen.*")


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str, on: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Join documents to annotations that have at most one small row per join key.

    Annotations grow with the corpus, so they are never broadcast. A shuffle hash join with the
    annotations as the build side avoids sorting the documents.
    """
    return docs.join(annotations.hint("shuffle_hash"), list(on), how)


def block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier that prevents filter pushdown, leaving the rows unchanged.

    Pushdown inlines each column's full expression into the filter. An array that is computed
    once per document would then be recomputed for each of its elements.
    """
    return df.selectExpr("inline(array(struct(*)))")


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents labeled 0 or 1, excluding those with both labels."""
    doc_labels = project(
        labels, doc_id="bigint(doc_id)", label=f"int({quoted(column)})"
    )
    doc_labels = doc_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    consensus = summarize(
        doc_labels, ["doc_id"], label="IF(min(label) = max(label), min(label), NULL)"
    )
    return consensus.filter("label IS NOT NULL")


def collapse_whitespace(docs: DataFrame) -> DataFrame:
    """Collapse each run of whitespace in ``text`` to a single space.

    Literal replacements are faster than a regex, so the regex runs only on text that still
    contains consecutive spaces afterwards.
    """
    replace_expr = "text"
    for character in WHITESPACE[1:]:
        replace_expr = f"replace({replace_expr}, {literal(character)}, ' ')"
    collapse_expr = "IF(contains(text, '  '), regexp_replace(text, '  +', ' '), text)"
    return derive(derive(docs, text=replace_expr), text=collapse_expr)


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing whitespace from a string expression."""
    return f"btrim({text}, {literal(WHITESPACE)})"
