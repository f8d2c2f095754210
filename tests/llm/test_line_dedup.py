import random
from os.path import commonprefix

import pytest

from corpus_pipeline import drop_copied_lines
from shopstrata.llm.corpus import WHITESPACE
from shopstrata.llm.line_dedup import drop_repeated_lines
from shopstrata.llm.queries import deduplicated_lines
from shopstrata.llm.suffix_array import build_suffix_array
from shopstrata.operators.frames import derive, summary_frame
from shopstrata.runtime import ScratchSpace
from tests.llm.support import (
    MANY_PARTITIONS_CONF,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    write_corpus,
)
from tests.support import physical_plan, settings, sorted_rows


def reference_line_dedup(texts, min_lines):
    """Slide a window of ``min_lines`` non-blank lines over the texts and remove windows seen earlier."""
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        non_blank = [
            line_no for line_no, line in enumerate(lines) if line.strip(WHITESPACE)
        ]
        duplicates = set()
        for i in range(len(non_blank) - min_lines + 1):
            window = tuple(
                lines[line_no].strip(WHITESPACE)
                for line_no in non_blank[i : i + min_lines]
            )
            duplicates.update(range(i, i + min_lines) if window in seen else ())
            seen.add(window)
        removed = {
            n
            for i in duplicates
            for n in range(non_blank[i], non_blank[i + (i + 1 in duplicates)] + 1)
        }
        results.append(
            "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in removed
            )
        )
    return results


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(2)
    sequences = {
        (doc, start): rng.choices(range(2), k=rng.randint(1, 20))
        for doc in range(25)
        for start in (0, 30)
    }
    sequences |= {
        (30, 0): [0] * 19,
        (31, 0): [0] * 13,
        (32, 4): sequences[3, 0],
        (33, 0): sequences[3, 0],
    }
    suffixes = sorted(
        (symbols[i:], doc, start + i)
        for (doc, start), symbols in sequences.items()
        for i in range(len(symbols))
    )
    expected = [
        (
            rank + 1,
            doc,
            position,
            len(commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, doc, position) in enumerate(suffixes)
    ]
    rows = [(doc, position, suffix[0]) for suffix, doc, position in suffixes]
    symbols = summary_frame(spark, rows, "doc_id bigint, position int, symbol bigint")
    with settings(spark, MANY_PARTITIONS_CONF), ScratchSpace(spark) as scratch:
        assert sorted_rows(build_suffix_array(symbols, scratch)) == expected


def test_removes_duplicate_runs_but_keeps_repeats_below_min_lines(spark):
    texts = ["a\nb\nc\nd", "x\nb\r\n\n c\ny\nd", "a\nb\nc\nd", "k\nk\nk\nk"]
    actual = collect_by_id(drop_repeated_lines(make_corpus(spark, texts), min_lines=2))
    assert [row["text"] for row in actual.values()] == [
        "a\nb\nc\nd",
        "x\ny\nd",
        "",
        "k",
    ]
    assert actual[1]["removed"] == [{"first_line": 1, "last_line": 3, "source_id": 0}]
    assert (actual[1]["n_lines"], actual[1]["n_removed"], actual[0]["removed"]) == (
        6,
        3,
        [],
    )


def test_query_and_stage_remove_single_duplicate_lines(spark, tmp_path):
    texts = [
        "a long paragraph\nfooter",
        "own\na long paragraph\nmore\nfooter",
        "a long paragraph",
    ]
    query_rows = collect_by_id(
        deduplicated_lines(spark, str(write_corpus(tmp_path, texts)))
    )
    assert [row["text"] for row in query_rows.values()] == [texts[0], "own\nmore", ""]
    assert query_rows[2]["removed"] == [
        {"first_line": 0, "last_line": 0, "source_id": 0}
    ]
    stage_rows = collect_by_id(
        drop_copied_lines(
            spark,
            derive(make_corpus(spark, texts), lang="'en'", source="'a'"),
            str(tmp_path),
        )
    )
    assert [row["text"] for row in stage_rows.values()] == [texts[0], "own\nmore"]


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_random_texts_match_sliding_window_reference(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", " a\r", "", " \t", "é"]
    texts = [
        "\n".join(rng.choices([*lines, f"own {n}"], k=rng.randrange(16)))
        for n in range(80)
    ] + EDGE_CASE_TEXTS * 2
    actual = collect_by_id(drop_repeated_lines(make_corpus(spark, texts), min_lines))
    assert [row["text"] for row in actual.values()] == reference_line_dedup(
        texts, min_lines
    )


def test_query_matches_sliding_window_reference(spark, sample_dir, sample_texts):
    actual = collect_by_id(deduplicated_lines(spark, str(sample_dir)))
    assert [row["text"] for row in actual.values()] == reference_line_dedup(
        sample_texts.values(), 1
    )
    assert sum(row["n_removed"] for row in actual.values()) > 0


def test_filtering_result_does_not_recompute_split(spark):
    lines = "\n".join(map(str, range(100_000)))
    filtered_df = drop_repeated_lines(make_corpus(spark, ["7\n8", lines])).filter(
        "n_removed > 0 AND text <> ''"
    )
    assert physical_plan(filtered_df).count("split(") == 1
    assert [(row.doc_id, row.n_removed) for row in filtered_df.collect()] == [(1, 2)]
