import re
from random import Random

import pytest
from pyspark.sql.functions import col

from subtally.llm.queries import repeated_passages
from subtally.llm.repeats import remove_repeats
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_tables


def brute_force_deduplicate(
    texts: dict[int, str], min_newlines: int, min_words: int, ngram_size: int | None
) -> dict:
    """Return deduplicated texts by ID, tracking the first occurrence of every span in memory."""
    first_seen, deduplicated = {}, {}
    for doc_id, text in sorted(texts.items()):
        matches = list(re.finditer(r"\S+", text, re.ASCII))
        gaps = [
            text[left.end() : right.start()]
            for left, right in zip(matches, matches[1:])
        ]
        boundaries = [
            0,
            *(n for n, gap in enumerate(gaps, 1) if gap.count("\n") >= min_newlines),
            len(matches),
        ]
        spans = [
            (a, b) for a, b in zip(boundaries, boundaries[1:]) if b - a >= min_words
        ]
        spans += (
            [(a, a + ngram_size) for a in range(len(matches) - ngram_size + 1)]
            if ngram_size
            else []
        )
        tokens, removed_offsets = [match[0].lower() for match in matches], set()
        for a, b in sorted(spans):
            start = matches[a].start()
            end = matches[b - 1].end()
            first_doc_id, first_end = first_seen.setdefault(
                tuple(tokens[a:b]), (doc_id, end)
            )
            if first_doc_id != doc_id or start >= first_end:
                removed_offsets.update(range(start, end))
        deduplicated[doc_id] = "".join(
            char for i, char in enumerate(text) if i not in removed_offsets
        )
    return deduplicated


def assert_spans_match_removals(original: str, row: dict) -> None:
    boundaries = [
        0,
        *(span[field] for span in row["removed"] for field in ("start", "end")),
        len(original),
    ]
    assert boundaries == sorted(boundaries)
    assert row["text"] == "".join(
        original[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
    )
    assert row["n_removed_chars"] == len(original) - len(row["text"])


@pytest.mark.parametrize(
    ("unit", "breaks", "min_words", "passage"),
    [("line", 1, 1, None), ("paragraph", 2, 3, 9), ("line", 1, 5, 4)],
)
def test_matches_brute_force(spark, as_if_huge, unit, breaks, min_words, passage):
    rng = Random(min_words)
    fragments = [generate_text(rng, rng.randint(1, 14), "fr") for _ in range(150)] + [
        "ha " * 30
    ]

    def sample_fragment() -> str:
        text = (
            rng.choice(fragments) if rng.random() < 0.6 else generate_text(rng, 5, "es")
        )
        text = rng.choice([text, text.upper(), text.replace(" ", " \t")])
        return text + rng.choice([" ", "\n", "\r\n", "\n \n"])

    texts = {
        doc_id: "".join(sample_fragment() for _ in range(rng.randint(0, 9)))
        for doc_id in range(120)
    }
    result = collect_by_id(
        remove_repeats(documents(spark, texts.items()), unit, min_words, passage)
    )
    expected = brute_force_deduplicate(texts, breaks, min_words, passage)
    assert {doc_id: row["text"] for doc_id, row in result.items()} == expected != texts
    for doc_id, row in result.items():
        assert_spans_match_removals(texts[doc_id], row)


def test_matches_brute_force_on_sample_corpus(spark, small):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_tables(small, "documents")["documents"]
    }
    result = collect_by_id(repeated_passages(spark, small))
    assert {
        doc_id: row["text"] for doc_id, row in result.items()
    } == brute_force_deduplicate(texts, 1, 20, 50)


def test_removes_entire_duplicate_passage_within_line(spark):
    rng = Random(1)
    passage = generate_text(rng, 50, "de")
    too_short = generate_text(rng, 49, "de")
    rows = [
        (doc_id, f"{doc_id}😀 {passage} {doc_id} {too_short} {doc_id}")
        for doc_id in (1, 2)
    ]
    result = collect_by_id(remove_repeats(documents(spark, rows)))
    assert result[1]["removed"] == []
    assert result[2]["removed"] == [
        {"start": 3, "end": 3 + len(passage), "first_doc_id": 1}
    ]


def test_keeps_line_with_lowest_rank_and_breaks_ties_by_smallest_id(spark):
    line = generate_text(Random(2), 20)
    rows = [
        (doc_id, line, None, None, rank) for doc_id, rank in enumerate([None, 7, 3, 3])
    ]
    result = collect_by_id(remove_repeats(documents(spark, rows), rank=col("n_chars")))
    assert [result[doc_id]["text"] for doc_id in range(4)] == ["", "", line, ""]


def test_handles_edge_case_rows(spark):
    rng = Random(3)
    line = generate_text(rng, 60)
    long_text = generate_text(rng, 300_000)
    rows = [
        (None, line),
        (1, None),
        (2, ""),
        (3, line),
        (3, line),
        (4, f"{long_text} {line}"),
        (5, " \n"),
    ]
    result = collect_by_id(
        remove_repeats(
            with_conflicting_columns(documents(spark, rows), "rank anchors spans start")
        )
    )
    texts = {doc_id: row["text"] for doc_id, row in result.items()}
    assert texts == {1: "", 2: "", 3: line, 4: f"{long_text} ", 5: " \n"}


def test_handles_empty_input(spark):
    assert collect_by_id(remove_repeats(documents(spark, []))) == {}
