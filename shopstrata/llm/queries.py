"""Corpus jobs that run each operator over a full table with its production settings.

The corpus directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and
``labels.parquet`` (doc_id, quality, toxic).
"""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.llm.corpus import (
    documents,
    read_table,
    collapse_whitespace,
    resolve_tokenizer_path,
)
from shopstrata.llm.exact_dedup import exact_duplicates
from shopstrata.llm.line_dedup import drop_repeated_lines
from shopstrata.llm.minmax_hashing import Similarity
from shopstrata.llm.near_dedup import near_duplicates
from shopstrata.llm.packing import pack_documents
from shopstrata.llm.pii import find_personal_data
from shopstrata.llm.pii_labelers import PII_KINDS
from shopstrata.llm.quality_rules import evaluate_quality
from shopstrata.llm.segmentation import encode_n_best
from shopstrata.llm.substring_dedup import remove_duplicate_substrings
from shopstrata.llm.toxicity import score_toxicity, train_toxicity
from shopstrata.llm.toxicity_model import ToxicityModel
from shopstrata.operators.frames import derive, project, summarize

EOS_TOKEN_ID = 2
# Deterministic 25% holdout split. Its labels are excluded from training and used to measure accuracy.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 = 2"


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence of each."""
    return drop_repeated_lines(read_table(spark, corpus_dir, "documents"))


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to its canonical copy and add a hash of its normalized text."""
    docs = read_table(spark, corpus_dir, "documents")
    digests = project(
        collapse_whitespace(documents(docs)), "doc_id", text_sha256="sha2(text, 256)"
    )
    return exact_duplicates(docs).join(digests, "doc_id")


def near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 85% similarity on three-word shingles."""
    docs = read_table(spark, corpus_dir, "documents")
    return near_duplicates(docs, Similarity(shingle_words=3, threshold=0.85))


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk with its token ids and their checksum."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks = derive(
        pack_documents(docs, tokenizer_path, EOS_TOKEN_ID, by_word=True),
        ids_crc32="crc32(ids)",
    )
    metadata_cols = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return chunks.select(*metadata_cols, "ids")


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return training_pieces(
        read_table(spark, corpus_dir, "documents"), tokenizer_dir
    ).drop("ids")


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the quality rules calibrated for its language."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    diagnostic_cols = ("failed_rules", "stratum", "cutoffs")
    return evaluate_quality(docs, labels).select(
        "doc_id", *metric_cols, "base_failed", "kept", *diagnostic_cols
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's personal data as ``kind:start:end``, with counts and a digest of the base spans."""
    docs = read_table(spark, corpus_dir, "documents")
    spans = derive(
        find_personal_data(docs),
        span="struct(start, kind_order, concat_ws(':', kind, start, end) AS name)",
    )
    count_exprs = {
        f"n_{kind.name}": f"count_if(kind = '{kind.name}')"
        for kind in PII_KINDS
        if kind.base
    }
    pii_by_doc = summarize(
        spans,
        ["doc_id"],
        **count_exprs,
        base_spans="sort_array(collect_list(IF(base, span, NULL))).name",
        spans="sort_array(collect_list(span)).name",
    )
    return project(
        documents(docs).join(pii_by_doc, "doc_id", "left"),
        "doc_id",
        **{name: f"coalesce({name}, 0)" for name in count_exprs},
        base_sha256="sha2(concat_ws(',', base_spans), 256)",
        spans="concat_ws(',', spans)",
    )


def _compute_word_digests(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its word count and a hash of the whitespace-normalized text."""
    normalized = derive(collapse_whitespace(df), text="trim(text)")
    word_count_expr = (
        "IF(text = '', 0L, octet_length(text) - octet_length(replace(text, ' ')) + 1)"
    )
    return derive(normalized, n_words=word_count_expr, sha256="sha2(text, 256)").drop(
        "text"
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages seen in an earlier document, and hash the remaining text."""
    docs = read_table(spark, corpus_dir, "documents")
    deduped = project(
        _compute_word_digests(remove_duplicate_substrings(docs)),
        "doc_id",
        "n_removed",
        remaining="sha256",
    )
    return project(
        _compute_word_digests(documents(docs)).join(deduped, "doc_id", "left"),
        "doc_id",
        "n_words",
        n_removed="coalesce(n_removed, 0)",
        kept_sha256="coalesce(remaining, sha256)",
    )


def best_segmentations(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether its text round-trips."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return encode_n_best(read_table(spark, corpus_dir, "documents"), model_path)


def corpus_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the corpus labels, excluding the holdout set."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity(docs, labels.filter(f"NOT ({HOLDOUT_CONDITION})"))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the holdout set."""
    scored = score_toxicity(
        read_table(spark, corpus_dir, "documents"),
        corpus_toxicity_model(spark, corpus_dir),
    )
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )
