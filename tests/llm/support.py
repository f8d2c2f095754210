"""Helpers to build small corpora and read results. All texts here are synthetic test data."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators.frames import summary_frame
from shopstrata.statements import load_statements

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n \v\f",
    "one",
    "One  two",
    " one two ",
    "no break space\u0085and\x1cseparators\x00inside",
    "Ünïcödé ΣΟΦΟΣ 漢字 🙂🙂 é ́alone ▁low",
    "x" * 5000,
]


def words_of(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def prose(rng: random.Random, n_words: int, vocabulary: int = 100_000) -> str:
    """Generate text by sampling words uniformly, with replacement, from a vocabulary of the given size."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return summary_frame(spark, enumerate(texts), "doc_id bigint, text string")


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict sorted by ID, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return dict(sorted(rows_by_id.items()))


def read_stored_column(data_dir: Path, table_name: str, column: str) -> dict:
    """Read one column of a Parquet table into a dict keyed by the table's first column."""
    table = pq.read_table(data_dir / f"{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


def run_reference_sql(query_name: str, data_dir: Path) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the documents in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        return conn.sql(load_statements()[query_name]).to_arrow_table()


def write_corpus(data_dir: Path, texts: Iterable[str | None]) -> Path:
    texts = pa.array(texts, pa.string())
    ids = pa.array(range(len(texts)), pa.int64())
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
    )
    return data_dir
