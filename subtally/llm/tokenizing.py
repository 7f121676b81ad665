"""Encode text as token ids using the ``tokenizers`` library."""

import json
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from subtally.llm.planes import ID_BYTES
from subtally.llm.words import sizes_to_offsets

# Pipeline steps of tokenizers that lowercase text and encode letter and punctuation runs separately.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Limit each worker's word cache to about 150 MB.
MAX_CACHED_WORDS = 2**20
MAX_CACHED_WORD_BYTES = 40


class Encoder:
    """Batch encoder matching the tokenizer's full-text output, without special tokens or truncation.

    The library takes about a microsecond per character, so encodings are cached per word when the
    tokenizer definition guarantees that no token depends on context outside its own word.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known: dict[bytes, bytes] = {}
        self.is_wordwise = _supports_wordwise_encoding(json.loads(definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if self.is_wordwise:
            words = pc.ascii_split_whitespace(texts)
            dict_array = words.flatten().cast(pa.binary()).dictionary_encode()
            get_cached = self._known.get
            word_encodings = [
                get_cached(word) or self._word(word)
                for word in dict_array.dictionary.to_pylist()
            ]
            packed_ids = pa.array(word_encodings, pa.large_binary()).take(
                dict_array.indices
            )
            end_indices = np.cumsum(pc.list_value_length(words).to_numpy())
        else:
            packed_ids = pa.array(
                map(self._encoded, texts.to_pylist()), pa.large_binary()
            )
            end_indices = np.arange(1, len(texts) + 1)
        token_offsets = (
            sizes_to_offsets(pc.binary_length(packed_ids).to_numpy()) // ID_BYTES
        )
        return (
            np.frombuffer(packed_ids.buffers()[2], "<u4", token_offsets[-1]),
            token_offsets[end_indices],
        )

    def _word(self, word: bytes) -> bytes:
        if word in self._known:
            return self._known[word]
        if word.endswith((b".", b",")) and word[-2:-1].isalpha():
            return self._word(word[:-1]) + self._word(word[-1:])
        if word.isalpha() and not word.islower():
            return self._word(word.lower())
        if word.isalpha():
            # Normalization and pre-tokenization are no-ops for words containing only a-z.
            packed_ids = _pack_ids(
                [token.id for token in self._model.tokenize(word.decode())]
            )
        else:
            packed_ids = self._encoded(word.decode())
        if len(self._known) >= MAX_CACHED_WORDS:
            self._known.clear()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self._known[word] = packed_ids
        return packed_ids

    def _encoded(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def _supports_wordwise_encoding(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == WORDWISE_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<[\w|]+>", token["content"])
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )
