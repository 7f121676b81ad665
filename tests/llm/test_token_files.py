import os
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from subtally.llm.planes import PLANE_COUNTS, PlaneReader, PlaneWriter
from subtally.llm.queries import TOKENIZER_FILE, token_checksums
from subtally.llm.token_files import read_tokens, write_tokens
from subtally.llm.tokenizing import Encoder
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import read_tables, collect_rows, sorted_rows

# Text fragments that could expose case folding, Unicode composition or splitting bugs when joined.
EDGE_CASE_FRAGMENTS = [
    *"aJSK.,.,!'1 \n\t\x0b\x1f\x85  ̌́İΣςßé😀中\0",
    *("<|endoftext|>", "<|ENDOFTEXT|>", "'s", "'LL", "The", "word"),
]


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_to_bytes(tokenizer: Tokenizer, text: str | None, eos_id: int = 2) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, eos_id], "<u4").tobytes()


def serialise_token_ids(ids: np.ndarray, num_planes: int) -> bytes:
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, chunk_ids=100, planes=num_planes)
    for batch in np.array_split(ids, 7):
        writer.append(batch.tobytes())
    writer.finish()
    return sink.getvalue().to_pybytes()


def test_wordwise_encoding_matches_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoder = Encoder(Path(get_tokenizer_path()).read_text("utf-8"))
    assert encoder.is_wordwise

    @settings(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        ids, end_offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == expected

    assert_encodings_match()


@pytest.mark.parametrize("count", [0, 1, 100, 333])
@pytest.mark.parametrize("planes", PLANE_COUNTS.values())
def test_reads_arbitrary_token_ranges(planes, count):
    ids = np.random.default_rng(count).integers(2**32, size=count).astype("<u4")
    reader = PlaneReader(pa.BufferReader(serialise_token_ids(ids, planes)))
    offsets = [offset for offset in (0, 1, 99, 100, 101, 250, 333) if offset <= count]
    for start in reversed(offsets):
        for end in (end for end in offsets if end >= start):
            assert reader.read(start, end - start) == ids[start:end].tobytes()
    with pytest.raises(IndexError):
        reader.read(count, 1)


def test_corruption_is_detected_and_other_chunks_remain_readable():
    ids = np.arange(300, dtype="<u4")
    data = bytearray(serialise_token_ids(ids, PLANE_COUNTS["byte"]))
    with pytest.raises(ValueError):
        PlaneReader(pa.BufferReader(bytes(data[:-1])))
    data[40] ^= 1
    reader = PlaneReader(pa.BufferReader(bytes(data)))
    assert reader.read(100, 200) == ids[100:].tobytes()
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)


@pytest.mark.parametrize(
    ("name", "planes"), [(TOKENIZER_FILE, "byte"), ("byte_bpe_50k.json", "bit")]
)
def test_shards_contain_all_rows_sorted_by_doc_id(
    spark, tmp_path, configure, name, planes
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rows = [(None, "no id"), (-5, None), (-4, ""), (-3, " \n"), *[(-2, "Twice.")] * 2]
    rows += [(-1, generate_text(rng, 100_000, "es"))] + [
        (n, generate_text(rng, n, "fr")) for n in range(60)
    ]
    docs = with_conflicting_columns(
        documents(spark, rng.sample(rows, len(rows))), "shard file start ids"
    )
    output_dir = tmp_path / "token ids"
    write_tokens(
        docs,
        str(output_dir),
        get_tokenizer_path(name),
        2**31 + 5,
        planes,
        chunk_ids=1000,
    )

    expected, offset = [], 0
    for doc_id, text in rows:
        token_bytes = encode_to_bytes(tokenizer, text, 2**31 + 5)
        expected.append((doc_id, offset, len(token_bytes) // 4, token_bytes))
        offset += len(token_bytes) // 4
    assert sorted_rows(read_tokens(spark, str(output_dir))) == expected
    readers = [
        PlaneReader(pa.OSFile(str(path)))
        for path in sorted(output_dir.glob("shards/*"))
    ]
    assert len(readers) > 1
    assert b"".join(x.read(0, x.count) for x in readers) == b"".join(
        row[3] for row in expected
    )


def test_sample_corpus_round_trips(spark, small):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    offset = 0
    for row in sorted(
        read_tables(small, "documents")["documents"], key=lambda row: row["doc_id"]
    ):
        token_bytes = encode_to_bytes(tokenizer, row["text"])
        expected.append(
            (row["doc_id"], offset, len(token_bytes) // 4, zlib.crc32(token_bytes))
        )
        offset += len(token_bytes) // 4
    assert sorted_rows(token_checksums(spark, small)) == expected


def test_writes_empty_table_and_rejects_overwrite(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_tokens(documents(spark, []), output_dir, get_tokenizer_path(), 2)
    assert collect_rows(read_tokens(spark, output_dir)) == []
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), output_dir, get_tokenizer_path(), 2)
