import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from subtally.llm.frames import deduplicate_by_key
from subtally.llm.words import Words, rebatch_by_bytes
from tests.llm.support import documents, with_conflicting_columns
from tests.support import sorted_rows


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é😀 \n\t", max_size=40), min_size=1, max_size=6))
def test_words_and_hashes_match_whitespace_split(texts):
    words = Words.of(pa.array(["left out", *texts]).slice(1))
    expected = [text.encode().split() for text in texts]
    actual = [words.data[start:end] for start, end in zip(words.start, words.end)]
    assert actual == sum(expected, []) and words.counts().tolist() == list(
        map(len, expected)
    )
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(actual)) == len(set(zip(actual, hashes)))


def test_rebatching_preserves_rows_and_order():
    texts = ["x" * size for size in (0, 3, 50, 4, 4, 4, 0)]
    batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes([pa.record_batch({"text": texts})], size=10)
    ]
    assert sum(batches, []) == texts and len(batches) == 3


def test_deduplicate_keeps_one_row_per_id(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    docs = with_conflicting_columns(documents(spark, rows), "row count")
    deduplicated_df = deduplicate_by_key(docs, "doc_id", "text")
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df, "doc_id", "text") == [(1, "b"), (2, None)]
