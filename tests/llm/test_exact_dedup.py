import random
import re
from collections import defaultdict

from shopstrata.llm.exact_dedup import exact_duplicates
from shopstrata.llm.queries import exact_copies
from tests.llm.support import (
    MANY_PARTITIONS_CONF,
    EDGE_CASE_TEXTS,
    make_corpus,
    run_reference_sql,
    write_corpus,
)
from tests.support import assert_same_rows, settings, sorted_rows


def reference_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    )


def test_query_matches_reference_sql(spark, sample_texts, tmp_path):
    data_dir = write_corpus(
        tmp_path, [*sample_texts.values(), *EDGE_CASE_TEXTS, "One\ttwo", "One \n two"]
    )
    assert_same_rows(
        exact_copies(spark, str(data_dir)), run_reference_sql("exact_copies", data_dir)
    )


def test_frequent_block_has_same_id_across_tasks_and_batches(spark):
    rng = random.Random(1)
    # A two-letter alphabet makes most blocks and pairs equal, and many texts prefixes of one another.
    texts = ["".join(rng.choices("aé", k=rng.randrange(9))) for _ in range(400)] + [
        "aéaaéaé"
    ] * 300
    rng.shuffle(texts)
    with settings(
        spark,
        MANY_PARTITIONS_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"},
    ):
        assert sorted_rows(
            exact_duplicates(make_corpus(spark, texts), block_bytes=3)
        ) == reference_exact_dedup(texts)


def test_distinguishes_long_texts_differing_by_one_character(spark):
    text = "ab" * 500_000
    texts = [text, text[:-1] + "a", text, text + "a", "b" + text[1:]]
    result = exact_duplicates(make_corpus(spark, texts), block_bytes=250_000)
    assert sorted_rows(result) == reference_exact_dedup(texts)
