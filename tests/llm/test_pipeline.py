"""The whole pipeline on planted documents. The insult and the personal data are made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from shopstrata.llm.corpus import resolve_tokenizer_path
from shopstrata.llm.packing import ID_TYPE
from tests.llm.support import replace_random_words, prose


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(16)
    clean_texts = [prose(rng, 200) for _ in range(120)]
    footer = "all rights reserved\nback to the top"
    unique_text = prose(rng, 30)
    expected_by_input = {
        **{text: text for text in clean_texts},
        f"{prose(rng, 30)} grumbleguts": None,
        f"first\n{footer}": f"first\n{footer}",
        f"{unique_text}\n{footer}": unique_text,
        footer: None,
        replace_random_words(rng, clean_texts[0], 1): None,
        clean_texts[1].upper(): None,
        "mail jo@mail.example or call +1 202 555 0143": "mail [EMAIL] or call [PHONE]",
    }
    toxic_texts = [f"{prose(rng, 20)} grumbleguts" for _ in range(20)]
    texts = [*toxic_texts, *expected_by_input]
    columns = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["a"] * len(texts),
    }
    pq.write_table(
        pa.table(columns | {"n_chars": list(map(len, texts))}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": range(120), "toxic": [1] * 20 + [0] * 100}),
        tmp_path / "labels.parquet",
    )

    tokens_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    ):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, ID_TYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in enumerate(expected_by_input.values(), len(toxic_texts))
        if text
    }
