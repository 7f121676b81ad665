from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col

from subtally.llm import near_lines
from subtally.llm.edit_distance import banded_distance
from subtally.llm.near_lines import EditTolerance, dedup_lines, find_similar_line_pairs
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import collect_rows


def levenshtein_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *"abé😀"]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("most", [0, 1, 2, 5, 30])
def test_banded_distance_matches_levenshtein_up_to_threshold(spark, most):
    rng = Random(most)
    texts = ["".join(rng.choices("abé😀", k=rng.randint(0, 45))) for _ in range(1500)]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, 2 * most + 2)))
        for text in texts
    ]
    df = spark.createDataFrame([*pairs, ("a", None)], "one string, other string")
    result = collect_rows(
        df.select(banded_distance(col("one"), col("other"), most).alias("found"))
    )
    assert result == [
        *((min(levenshtein_distance(*pair), most + 1),) for pair in pairs),
        (None,),
    ]


@pytest.mark.parametrize(
    "tolerance", [EditTolerance(), EditTolerance(max_edits=3, chars_per_edit=4)]
)
def test_matches_brute_force(spark, as_if_huge, tolerance):
    rng = Random(1)
    base_lines = [generate_text(rng, rng.randint(1, 9), "fr") for _ in range(30)]
    base_lines += [
        f"posted by a reader on day {day} of the month" for day in (1, 12, 123, 9999)
    ]
    texts = {
        doc_id: [
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
            for _ in range(doc_id % 6 + 1)
        ]
        for doc_id in range(70)
    }
    first_seen = {}
    for doc_id, lines in texts.items():
        for line_number, line in enumerate(lines):
            first_seen.setdefault(line.strip(), (doc_id, line_number))
    first_seen.pop("", None)

    def is_near_duplicate(left: str, right: str) -> bool:
        max_edits = min(
            min(len(left), len(right)) // tolerance.chars_per_edit, tolerance.max_edits
        )
        return (
            abs(len(left) - len(right)) <= max_edits
            and levenshtein_distance(left, right) <= max_edits
        )

    edges = [pair for pair in combinations(first_seen, 2) if is_near_duplicate(*pair)]
    components = find_connected_components(
        first_seen.values(), [(first_seen[a], first_seen[b]) for a, b in edges]
    )
    degrees = Counter(line for pair in edges for line in pair)
    assert len(edges) > 50

    docs = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in texts.items()]
    )
    result = collect_by_id(dedup_lines(docs, tolerance))
    for doc_id, lines in texts.items():
        canonical_positions = [
            components.get(first_seen.get(line.strip()), (doc_id, n))
            for n, line in enumerate(lines)
        ]
        removed = {
            n: pos for n, pos in enumerate(canonical_positions) if pos != (doc_id, n)
        }
        assert result[doc_id]["text"] == "\n".join(
            x for n, x in enumerate(lines) if n not in removed
        )
        assert [tuple(row.values()) for row in result[doc_id]["removed"]] == [
            (n, *pos) for n, pos in removed.items()
        ]
        assert result[doc_id]["n_links"] == sum(degrees[line.strip()] for line in lines)
        assert (result[doc_id]["n_lines"], result[doc_id]["n_removed"]) == (
            len(lines),
            len(removed),
        )


def make_lines_df(spark, lines: list[str]):
    """Build a DataFrame with one document per line, using the list index as the digest."""
    docs = documents(spark, enumerate(lines))
    return docs.selectExpr("doc_id", "text AS content", "doc_id AS digest")


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in the probe-index join for each search."""
    counts, original_fn = [], near_lines._uncrowded

    def count_candidates(*args):
        probes, index = original_fn(*args)
        counts.append(probes.join(index, "key").count())
        return probes, index

    monkeypatch.setattr(near_lines, "_uncrowded", count_candidates)
    return counts


def test_finds_all_similar_pairs_in_skewed_buckets(spark, as_if_huge, monkeypatch):
    """Lines are 38 to 42 characters long, so the edit threshold is 1 for some and 2 for others."""
    monkeypatch.setattr(near_lines, "SMALL_BUCKET", 2)
    rng = Random(3)
    infixes = sorted(
        {"".join(rng.choices("0 5é😀", k=rng.randint(0, 4))) for _ in range(900)}
    )
    lines = [f"the parcel 0{infix}0 has left our store today" for infix in infixes]
    expected = Counter(
        (i, j, distance)
        for i, j in combinations(range(len(infixes)), 2)
        if (distance := levenshtein_distance(infixes[i], infixes[j]))
        <= min(len(lines[i]), len(lines[j])) // 20
    )
    result = collect_rows(
        find_similar_line_pairs(make_lines_df(spark, lines), EditTolerance())
    )
    assert Counter((*sorted(pair), distance) for *pair, distance in result) == expected


def test_avoids_all_pairs_comparison_for_templated_lines(spark, comparisons):
    numbers = Random(4).sample(range(10**7, 10**8), 6000)
    lines = [
        f"Your order has been shipped under the number {number}." for number in numbers
    ]
    assert not find_similar_line_pairs(
        make_lines_df(spark, lines), EditTolerance()
    ).isEmpty()
    assert comparisons[0] < 300 * len(lines)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(Random(2), 20_000, "de")
    rows = [
        (None, "x"),
        (1, None),
        (2, ""),
        *[(3, "x\n\n \n\nx\r\ny")] * 2,
        (4, long_text),
    ]
    docs = documents(spark, [*rows, (5, f"!{long_text}!"), (6, f"???{long_text}")])
    result = collect_by_id(
        dedup_lines(
            with_conflicting_columns(docs, "line lines content digest key removed")
        )
    )
    texts = {doc_id: row["text"] for doc_id, row in result.items()}
    assert texts == {
        1: "",
        2: "",
        3: "x\n\n \n\ny",
        4: long_text,
        5: "",
        6: f"???{long_text}",
    }


def test_handles_empty_input(spark):
    assert collect_by_id(dedup_lines(documents(spark, []))) == {}
