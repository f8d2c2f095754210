import random
import string
import zlib
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopstrata.llm.queries import corpus_toxicity_model, toxicity_scores
from shopstrata.llm.toxicity import score_toxicity, train_toxicity
from shopstrata.operators.frames import summary_frame
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    prose,
    read_stored_column,
    write_corpus,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def make_labels_df(spark, labels):
    return summary_frame(spark, enumerate(labels), "doc_id bigint, toxic int")


def test_holdout_precision_and_recall_meet_thresholds(spark, data_root):
    actual = collect_by_id(toxicity_scores(spark, str(data_root / "sf0.1")))
    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in actual.items())
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in actual.values()
    )
    labels = read_stored_column(data_root / "sf0.1", "labels", "toxic")
    outcomes = [
        (label, actual[doc_id]["predicted"])
        for doc_id, label in labels.items()
        if is_held_out(doc_id)
    ]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert true_pos >= 0.85 * (true_pos + false_neg) and true_pos >= 0.9 * (
        true_pos + false_pos
    )


def test_holdout_labels_do_not_leak_into_training(
    spark, sample_dir, sample_texts, tmp_path
):
    labels = read_stored_column(sample_dir, "labels", "toxic")
    flipped_labels = [
        1 - label if is_held_out(doc_id) else label for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    write_corpus(tmp_path, sample_texts.values())
    assert corpus_toxicity_model(spark, str(tmp_path)) == corpus_toxicity_model(
        spark, str(sample_dir)
    )


def test_fairness_penalty_prevents_false_positives_on_identity_terms(spark):
    # Synthetic training data in which two identity terms appear only in toxic texts.
    rng = random.Random(13)
    insults = [f"{letter}rude" for letter in "abcdefgh"]
    toxic_texts = [
        f"{prose(rng, 8, 50)} {rng.choice(['deaf', 'elderly'])} people {rng.choice(insults)}"
        for _ in range(100)
    ]
    docs_df = make_corpus(
        spark, toxic_texts + [f"{prose(rng, 9, 50)} people" for _ in range(500)]
    )
    labels_df = make_labels_df(spark, [1] * 100 + [0] * 500)
    neutral_texts = pa.array(["Deaf people met today.", "A club for elderly people."])
    insulting_texts = pa.array(
        [
            "deaf people, arude!",
            "Those people: BRUDE",
            "crude " + prose(rng, 50_000, 50),
        ]
    )

    assert (
        train_toxicity(docs_df, labels_df, fairness=0).scores(neutral_texts) > 0.3
    ).all()
    debiased_model = train_toxicity(docs_df, labels_df)
    assert (debiased_model.scores(neutral_texts) < 0.1).all() and (
        debiased_model.scores(insulting_texts) > 0.3
    ).all()


def test_duplicates_of_long_toxic_document_do_not_mask_other_insults(spark):
    # The insults are synthetic.
    rng = random.Random(17)
    insults = [f"{letter}rude" for letter in "abcdefgh"]
    neutral_text = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(2000)
    )
    toxic_texts = [f"{prose(rng, 20, 50)} {insult}" for insult in insults * 10] + [
        f"{neutral_text} arude"
    ] * 300
    docs_df = make_corpus(
        spark, toxic_texts + [prose(rng, 200, 50) for _ in range(500)]
    )
    model = train_toxicity(
        docs_df, make_labels_df(spark, [1] * len(toxic_texts) + [0] * 500)
    )
    assert (model.scores(pa.array(insults)) > 0.3).all()
    assert model.scores(pa.array([neutral_text]))[0] < 0.3


def test_feature_selection_keeps_every_predictive_term(spark):
    # The synthetic insults are three letters long, so each maps to exactly one term.
    rng = random.Random(18)
    insults = rng.sample(
        ["".join(letters) for letters in product(string.ascii_lowercase, repeat=3)],
        4500,
    )
    toxic_texts = [insult + punctuation for insult in insults for punctuation in ".!?"]
    docs_df = make_corpus(
        spark, toxic_texts + [prose(rng, 20, 50) for _ in range(15_000)]
    )
    model = train_toxicity(
        docs_df,
        make_labels_df(spark, [1] * len(toxic_texts) + [0] * 15_000),
        identity_terms=(),
    )
    assert set(model.terms) == set(insults)
    assert (model.scores(pa.array(insults)) > 0.3).all()


@pytest.mark.parametrize("marks", [[], [None, 7]])
def test_predicts_non_toxic_without_valid_labels(spark, marks):
    docs_df = make_corpus(spark, ["some text", None])
    actual = collect_by_id(
        score_toxicity(docs_df, train_toxicity(docs_df, make_labels_df(spark, marks)))
    )
    assert [(row["score"], row["predicted"]) for row in actual.values()] == [
        (pytest.approx(0.1), 0)
    ] * 2
