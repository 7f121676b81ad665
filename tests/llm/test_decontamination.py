from itertools import combinations
from random import Random

import pytest

from subtally.llm.decontamination import SeedConfig, find_contamination
from subtally.llm.queries import benchmark_overlaps
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import read_tables


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def get_overlap_positions(row: dict) -> set[int]:
    return {
        pos
        for span in row["overlaps"]
        for pos in range(span["start_word"], span["end_word"])
    }


def brute_force_overlap_positions(text: list[str], items: list[list[str]]) -> set[int]:
    positions = set()
    for item in (item for item in items if len(item) >= 7):
        size, max_substitutions = (13, 2) if len(item) >= 13 else (len(item), 0)
        for pos in range(len(text) - size + 1):
            for start in range(len(item) - size + 1):
                if (
                    sum(map(str.__ne__, text[pos : pos + size], item[start:]))
                    <= max_substitutions
                ):
                    positions.update(range(pos, pos + size))
    return positions


def test_matches_with_two_substitutions_but_not_three(spark):
    item = words(Random(1), 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    benchmark = make_benchmark_df(spark, [(7, " ".join(item))])
    result = collect_by_id(
        find_contamination(documents(spark, enumerate(texts)), benchmark)
    )
    full_overlap = {"start_word": 0, "end_word": 13, "item_id": 7, "substitutions": 2}
    for doc_id, positions in enumerate(substitutions):
        assert result[doc_id]["overlaps"] == (
            [full_overlap] if len(positions) == 2 else []
        )


@pytest.mark.parametrize("filter_bits", [22, 1])
def test_matches_brute_force_even_with_saturated_filter(
    spark, as_if_huge, monkeypatch, filter_bits
):
    monkeypatch.setattr(
        "subtally.llm.decontamination.MAX_FILTER_CELL_BITS", filter_bits
    )
    rng = Random(2)
    items = [words(rng, size, "es") for size in (3, 6, 7, 9, 12, 13, 14, 20, 35)]

    def make_noisy_quote() -> list[str]:
        excerpt = rng.choice(items)[rng.choice([0, 0, 0, 1, 5]) :]
        return [word if rng.random() > 0.12 else "x" for word in excerpt]

    texts = [
        [
            *words(rng, rng.randint(0, 3)),
            *make_noisy_quote(),
            *words(rng, doc_id % 4),
            *make_noisy_quote(),
        ]
        for doc_id in range(150)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = collect_by_id(
        find_contamination(
            docs, make_benchmark_df(spark, enumerate(map(" ".join, items)))
        )
    )
    for doc_id, text in enumerate(texts):
        expected = brute_force_overlap_positions(text, items)
        assert get_overlap_positions(result[doc_id]) == expected
        assert result[doc_id]["n_overlap_words"] == len(expected)
        assert result[doc_id]["contaminated"] == bool(expected)
    assert 40 < sum(row["contaminated"] for row in result.values()) < 130


def test_detects_items_with_shared_prefix_without_pairwise_comparison(
    spark, as_if_huge, monkeypatch
):
    rng = Random(6)
    instruction = words(rng, 8)
    items = [[*instruction, *words(rng, size)] for size in [1, 3, *[7] * 80]]
    texts = [
        [
            word if rng.random() > 0.15 else "x"
            for word in rng.choice(items[: doc_id + 1])
        ]
        for doc_id in range(60)
    ]
    texts += [items[0], ["x", *items[1], "x"], [*instruction, *words(rng, 9, "de")]]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    result = collect_by_id(find_contamination(docs, benchmark))
    for doc_id, text in enumerate(texts):
        assert get_overlap_positions(result[doc_id]) == brute_force_overlap_positions(
            text, items
        )
    assert [result[doc_id]["contaminated"] for doc_id in (60, 61, 62)] == [
        True,
        True,
        False,
    ]

    monkeypatch.setattr("subtally.llm.decontamination.FEW_PASSAGES", len(items))
    assert collect_by_id(find_contamination(docs, benchmark)) == result


def test_detects_all_benchmark_quotes_in_sample_corpus(spark, medium):
    data = read_tables(medium, "documents", "benchmark")
    result = collect_by_id(benchmark_overlaps(spark, medium))
    items = [item["text"] for item in data["benchmark"]]
    exact_match_ids = {
        row["doc_id"]
        for row in data["documents"]
        if any(x in row["text"] for x in items)
    }
    flagged_ids = {doc_id for doc_id, row in result.items() if row["contaminated"]}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 2 * len(exact_match_ids)
    )


def test_rejects_lossy_seed_masks(spark):
    assert SeedConfig().is_lossless()
    with pytest.raises(ValueError, match="miss"):
        find_contamination(
            documents(spark, []),
            make_benchmark_df(spark, []),
            SeedConfig(masks=("1" * 7,)),
        )


def test_handles_edge_case_rows(spark):
    item = generate_text(Random(3), 15, "fr")
    long_text = generate_text(Random(4), 300_000)
    reformatted = "«" + item.upper().replace(" ", ", \n") + "»"
    rows = [
        (None, item),
        (1, None),
        (2, ""),
        *[(3, reformatted)] * 2,
        (4, f"{long_text} {item}"),
        (5, "?!"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "id seed word size item_id overlaps"
    )
    benchmark = make_benchmark_df(
        spark, [(9, item), (8, item), (8, item), (None, item), (1, None), (2, "")]
    )
    result = collect_by_id(
        find_contamination(docs, with_conflicting_columns(benchmark, "doc_id seed"))
    )
    assert {
        doc_id: [tuple(x.values()) for x in row["overlaps"]]
        for doc_id, row in result.items()
    } == {
        **dict.fromkeys([1, 2, 5], []),
        3: [(0, 15, 8, 0)],
        4: [(300_000, 300_015, 8, 0)],
    }


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(Random(5), 20))]
    assert (
        collect_by_id(
            find_contamination(documents(spark, []), make_benchmark_df(spark, rows))
        )
        == {}
    )
    result = collect_by_id(
        find_contamination(documents(spark, rows), make_benchmark_df(spark, []))
    )
    assert not result[1]["contaminated"]
