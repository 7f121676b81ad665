from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from subtally.llm import golay
from subtally.llm.queries import near_duplicate_groups
from subtally.llm.simhash import find_similar_pairs, find_near_duplicates
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
    words,
)
from tests.support import read_tables, sorted_rows


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - shingle_size, 0) + 1) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(tokens[i : i + shingle_size]), 42)
        for i in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(texts: dict[int, str | None]) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    groups = find_connected_components(fingerprints, edges)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_words_within_hamming_distance_two_share_a_candidate_codeword():
    syndrome_table = golay.build_syndrome_table()
    bit_masks = [1 << bit for bit in range(golay.WORD_BITS)]

    def get_candidates(word: int) -> list[int]:
        return [word ^ error for error in syndrome_table[golay.compute_syndrome(word)]]

    # The Golay code is linear, so checking one word per syndrome covers all words.
    for word in range(2**golay.CHECK_BITS):
        candidates = get_candidates(word)
        assert len(candidates) in (1, 6) and (candidates[0] ^ word).bit_count() <= 3
        assert all(candidates[0] in get_candidates(word ^ mask) for mask in bit_masks)
        assert all(
            set(candidates) & set(get_candidates(word ^ a ^ b))
            for a, b in combinations(bit_masks, 2)
        )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_finds_all_pairs_within_hamming_distance(spark, as_if_huge, distance):
    rng = Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    fingerprints = {
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, distance + 1)))
        for centre in centres * 12
    }
    signed = sorted(value - (value >> 63 << 64) for value in fingerprints)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert sorted_rows(find_similar_pairs(fingerprints_df, distance)) == expected


def test_exploded_join_keys_of_small_table_are_not_broadcast(spark, capsys):
    find_similar_pairs(
        spark.range(2000).selectExpr("xxhash64(id) AS fingerprint"), 2
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_incrementally_edited_texts_are_grouped_transitively(spark, as_if_huge):
    rng = Random(1)
    tokens, texts = words(rng, 500, "de"), {}
    for doc_id in rng.sample(range(-100, 100), 200):
        tokens[rng.randrange(len(tokens))] = f"Änderung{doc_id}"
        texts[doc_id] = " ".join(tokens)
    expected = brute_force_groups(texts)
    assert 1 < len({group for _, _, group in expected}) < 100
    assert (
        sorted_rows(find_near_duplicates(documents(spark, texts.items()))) == expected
    )


def test_sample_corpus_matches_brute_force(spark, medium):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_tables(medium, "documents")["documents"]
    }
    assert sorted_rows(near_duplicate_groups(spark, medium)) == brute_force_groups(
        texts
    )


def test_edge_case_rows_match_brute_force(spark):
    edge_cases = [
        None,
        "",
        " \t\x0b\x0c\r\n",
        "one",
        "ONE  two",
        "one\ntwo ",
        "É é A",
        "é é a",
        "a b c d",
    ]
    edge_cases += [
        "a b\x1fc\x85d",
        "la " * 100_000,
        generate_text(Random(2), 200_000, "fr"),
    ]
    texts = dict(enumerate(edge_cases))
    docs = documents(spark, [*texts.items(), (3, "one"), (None, "one")])
    docs = with_conflicting_columns(
        docs, "fingerprint component_id words hash at label"
    )
    assert sorted_rows(find_near_duplicates(docs)) == brute_force_groups(texts)


def test_empty_table_returns_no_groups(spark):
    assert collect_by_id(find_near_duplicates(documents(spark, []))) == {}
