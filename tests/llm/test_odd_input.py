"""Test every operator and pipeline stage on null IDs, duplicate rows, column name collisions and empty tables."""

import random

import pytest

import corpus_pipeline
from shopstrata.llm.corpus import resolve_tokenizer_path
from shopstrata.llm.exact_dedup import exact_duplicates
from shopstrata.llm.line_dedup import drop_repeated_lines
from shopstrata.llm.near_dedup import near_duplicates
from shopstrata.llm.pii import find_personal_data, redact
from shopstrata.llm.quality_rules import evaluate_quality
from shopstrata.llm.queries import training_pieces
from shopstrata.llm.segmentation import encode_n_best
from shopstrata.llm.substring_dedup import remove_repeated_passages
from shopstrata.llm.toxicity import score_toxicity, train_toxicity
from shopstrata.operators.frames import derive, summary_frame
from tests.llm.support import prose
from tests.support import computed_ahead, executed_plans

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
INTERNAL_COLUMN_NAMES = (
    "name",
    "kept",
    "score",
    "carried",
    "lines",
    "words",
    "runs",
    "position",
    "start",
    "end",
    "kind",
    "label",
    "origin",
    "bucket",
    "digest",
    "stratum",
    "ids",
    "length",
    "key",
    "_route",
)
# The email address is synthetic test data.
TEXT = f"first line\nwrite to jo@mail.example\n{prose(random.Random(1), 60)}"
CLEAN_ROWS = [
    (-3, TEXT, "en", "a", None),
    (2, "", None, None, None),
    (5, TEXT, None, "b", 7),
    (2**62, prose(random.Random(2), 150_000), "en", None, 0),
]
DIRTY_ROWS = [
    *[CLEAN_ROWS[0]] * 3,
    (2, None, None, None, None),
    (5, "a smaller text under the same id", "fr", "c", 1),
    (None, TEXT, "en", "a", 1),
    (None, None, None, None, None),
    *CLEAN_ROWS[2:],
]


def labels(docs):
    rows = [(-3, 1, 0), (-3, 1, 0), (5, None, None), (None, 0, 1)]
    return summary_frame(
        docs.sparkSession, rows, "doc_id bigint, quality int, toxic int"
    )


OPERATORS = {
    "lines": drop_repeated_lines,
    "personal data": lambda docs: redact(docs, find_personal_data(docs)),
    "exact copies": exact_duplicates,
    "near copies": near_duplicates,
    "pieces": training_pieces,
    "passages": remove_repeated_passages,
    "quality": lambda docs: evaluate_quality(docs, labels(docs)),
    "segmentations": lambda docs: encode_n_best(
        docs, resolve_tokenizer_path("piece_bpe_32k.model")
    ),
    "toxicity scores": lambda docs: score_toxicity(
        docs, train_toxicity(docs, labels(docs))
    ),
}
STAGES = dict(corpus_pipeline.STAGES)
JVM_ONLY_CASES = ("lines", "personal data", "quality", "line_dedup", "pii")


@pytest.fixture(scope="module")
def results(request, spark, data_root):
    corpus_dir = str(data_root / "sf0.001")

    def run_case(name):
        def apply_transform(docs):
            result = (
                OPERATORS[name](docs)
                if name in OPERATORS
                else STAGES[name](spark, docs, corpus_dir)
            )
            return result.orderBy(*result.columns[:2]).toArrow()

        dirty_df = derive(
            summary_frame(spark, DIRTY_ROWS, DOCUMENT_SCHEMA),
            **dict.fromkeys(INTERNAL_COLUMN_NAMES, "map(1, 2)"),
        )
        with executed_plans(spark, name) as plans:
            tables = [
                apply_transform(docs)
                for docs in (
                    summary_frame(spark, CLEAN_ROWS, DOCUMENT_SCHEMA),
                    dirty_df,
                    dirty_df.limit(0),
                )
            ]
        return *tables, "\n".join(plans)

    with computed_ahead(request, run_case) as get_result:
        yield get_result


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_dirty_input_produces_same_result_as_clean_input(results, name):
    clean, dirty, empty, plans = results(name=name)
    assert (
        clean.column_names == dirty.column_names == empty.column_names
        and len(empty) == 0
    )
    # Exclude the sequence packing columns because their values depend on the partitioning.
    compared_columns = [
        column
        for column in clean.column_names
        if column not in ("sequence_id", "offset")
    ]
    assert (
        dirty.select(compared_columns).to_pylist()
        == clean.select(compared_columns).to_pylist()
    )
    dropped_ids = {5} if name in ("line_dedup", "near_dedup") else set()
    assert (
        set(clean["doc_id"].to_pylist())
        == {doc_id for doc_id, *_ in CLEAN_ROWS} - dropped_ids
    )

    forbidden_operators = [
        "CartesianProduct",
        "NestedLoopJoin",
        *(["Python", "Pandas", "InArrow"] * (name in JVM_ONLY_CASES)),
    ]
    assert plans and not [
        operator for operator in forbidden_operators if operator in plans
    ]
