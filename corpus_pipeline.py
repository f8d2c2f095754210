"""Turn a raw corpus into packed training sequences.

The pipeline filters toxic documents, removes duplicate lines and near-duplicate documents, redacts
PII, then tokenizes and packs the text. Each stage writes Parquet that the next stage reads.

All stages handle edge cases the same way. Null text is treated as empty, null languages and sources
pass through, and text is never truncated. Rows with a null id are dropped, and duplicate ids are
resolved by keeping the row with the lexicographically greatest text. Other columns are dropped, and
empty input produces an empty result.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopstrata.files import Folder
from shopstrata.llm.corpus import (
    documents,
    join_annotations,
    read_table,
    trim_whitespace,
)
from shopstrata.llm.line_dedup import drop_repeated_lines
from shopstrata.llm.near_dedup import near_duplicates
from shopstrata.llm.pii import find_personal_data, redact
from shopstrata.llm.progress import CheckpointStore
from shopstrata.llm.queries import corpus_toxicity_model, training_pieces
from shopstrata.llm.toxicity import score_toxicity
from shopstrata.runtime import materialize, session_builder

PASSTHROUGH_COLUMNS = ("lang", "source")


def _to_documents(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "doc_id", "text", "carried.*", "bigint(length(text)) AS n_chars"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels."""
    scored = score_toxicity(
        docs, corpus_toxicity_model(spark, sf_dir), carry=PASSTHROUGH_COLUMNS
    )
    return _to_documents(scored.filter("predicted = 0"))


def drop_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank as a result."""
    deduplicated = drop_repeated_lines(docs, carry=PASSTHROUGH_COLUMNS)
    return _to_documents(
        deduplicated.filter(f"n_removed = 0 OR {trim_whitespace('text')} <> ''")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% overlap of five-word shingles)."""
    duplicates = near_duplicates(docs).filter("NOT kept")
    return _to_documents(
        join_annotations(documents(docs, PASSTHROUGH_COLUMNS), duplicates, "left_anti")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data and credentials by the name of their kind."""
    return _to_documents(redact(docs, find_personal_data(docs), PASSTHROUGH_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of the packed training sequences, with their token ids."""
    return training_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_copied_lines),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in the corpus directory ``sf_dir``.

    If ``work_dir`` is set, each stage is checkpointed there under its name, and a rerun on the same
    corpus resumes after the last completed stage. Otherwise, outputs last until the application exits.
    """
    rows = read_table(spark, sf_dir, "documents")
    checkpoints = CheckpointStore(spark, work_dir, sf_dir) if work_dir else None
    for name, stage in STAGES:
        run_stage = partial(stage, spark, rows, sf_dir)
        rows = (
            checkpoints.completed(name, run_stage)
            if checkpoints
            else materialize(run_stage())
        )
    return rows


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work-dir",
        help="a folder that keeps each stage's result, so that a stopped run can go on",
    )
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    if Folder(spark, args.out_dir).exists():
        parser.error(f"{args.out_dir} exists already")
    run(spark, args.corpus_dir, args.work_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
