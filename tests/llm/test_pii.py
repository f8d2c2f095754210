"""All names, numbers, addresses and credentials in this file are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from shopstrata.llm.label_model import estimate_reliabilities, fit_classifier
from shopstrata.llm.pii import find_personal_data, redact
from shopstrata.llm.queries import personal_data
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_corpus, write_corpus


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def base_spans(text):
    spans = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(spans)]


def redact_texts(spark, texts):
    docs_df = make_corpus(spark, texts)
    return [
        row["text"]
        for row in collect_by_id(redact(docs_df, find_personal_data(docs_df))).values()
    ]


def test_base_spans_match_reference_detectors(spark, sample_texts, tmp_path):
    rng = random.Random(14)
    fragments = [
        *"..@@+-  (a_\n🙂é",
        "b.c",
        "1",
        "0255",
        "256",
        "1.2.3",
        "+49 30",
        "4111",
        "1111",
        "4111 1111 1111 1111",
    ]
    texts = [
        *sample_texts.values(),
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.1.1.00000000000000000001 1.1.1.99999999999",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    actual = collect_by_id(personal_data(spark, str(write_corpus(tmp_path, texts))))
    assert len(actual) == len(texts)
    for text, row in zip(texts, actual.values()):
        expected = base_spans(text)
        assert [
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in REFERENCE_DETECTORS
        ] == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            sum(s.startswith(kind) for s in expected) for kind in REFERENCE_DETECTORS
        ]
    pii_free_ids = [
        n
        for n, text in enumerate(sample_texts.values())
        if not re.search("[0-9@]|AKIA", text)
    ]
    assert pii_free_ids and not any(actual[doc_id]["spans"] for doc_id in pii_free_ids)


def test_labeler_votes_add_spans_and_context_filters_false_positives(spark):
    cases = {
        "é🙂 jo@mail.example, +1 (202) 555-0143.": "é🙂 [EMAIL], [PHONE].",
        "4111 1111 1111 1111@bank.example!": "[CARD]!",
        "Call me: 202-555-0143": "Call me: [LOCAL_PHONE]",
        "write to jo [at] mail [dot] example now": "write to [MASKED_EMAIL] now",
        "SSN 078-05-1120": "SSN [NATIONAL_ID]",
        "pay GB82 WEST 1234 5698 7654 32 today": "pay [IBAN] today",
        "from 2001:db8::8a2e:370:7334": "from [LONG_IP]",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
        "password: hunter-two!": "password: [SECRET]",
        "Ask Dr. Quillfeather or Mary Quillfeather.": "Ask Dr. [NAME] or [NAME].",
        "She lives at 12 Quill Lane.": "She lives at [ADDRESS].",
    }
    pii_free_texts = [
        "Your order 202-555-0143",
        "commit 0123456789abcdef0123456789abcdef",
        "pay GB83 WEST 1234 5698 7654 32 on 2023-05-07 at 14:03:09",
        "the John Quill Museum, version 4.0",
    ]
    assert redact_texts(spark, [*cases, *pii_free_texts]) == [
        *cases.values(),
        *pii_free_texts,
    ]


def test_redacts_obfuscated_email_variants(spark):
    cases = {
        "john AT gmail DOT com": "[MASKED_EMAIL]",
        "john at gmail [dot] com": "[MASKED_EMAIL]",
        "john(At)gmail(Dot)com": "[MASKED_EMAIL]",
        "write to jo at mail.example": "write to [MASKED_EMAIL]",
    }
    pii_free_texts = ["we met at noon", "have a look at shop.example"]
    assert redact_texts(spark, [*cases, *pii_free_texts]) == [
        *cases.values(),
        *pii_free_texts,
    ]


def test_labeler_is_not_penalized_for_low_overlap(spark):
    keys = [f"abcdef{n:04}abcdef" for n in range(500)]
    texts = [*(f"token: {key}" for key in keys), f"see {keys[0]}"]
    assert redact_texts(spark, texts) == ["token: [SECRET]"] * 500 + texts[-1:]


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "x@" + "b." * 100_000 + "c",
        "é a@b.cd" * 30_000,
    ]
    assert redact_texts(spark, texts) == [*texts[:3], "[EMAIL]", "é [EMAIL]" * 30_000]


def test_label_model_recovers_reliabilities_and_classifier_learns_informative_feature():
    rng = np.random.default_rng(15)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random(40_000) < 0.3, 1, -1)[:, None]
    votes = np.where(
        rng.random((40_000, 4)) < true_reliabilities, true_labels, -true_labels
    ) * (rng.random((40_000, 4)) < 0.6)
    counts = np.ones(len(votes))
    reliabilities = estimate_reliabilities(votes, counts, np.full(len(votes), np.nan))
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)

    features = np.column_stack(
        [(true_labels[:, 0] > 0) ^ (rng.random(40_000) < 0.1), rng.random(40_000) < 0.5]
    )
    *_, signal_weight, noise_weight = fit_classifier(
        votes, features.astype(float), counts, reliabilities
    )
    assert signal_weight > 0.3 and abs(noise_weight) < 0.1
