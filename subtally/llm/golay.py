"""Error-tolerant hashing based on the binary Golay code.

Each 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. A word at
distance exactly 3 has five more codewords at distance 4; other words have none. Codewords within
distance 4 are called near. A word's nearest codeword is therefore near any word at distance 1 from
that word, and two words at distance 2 always share a near codeword.
"""

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import get, shiftright, transform

from subtally.llm.frames import nested_literal

WORD_BITS, CHECK_BITS = 23, 11

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101

DECODING_RADIUS = 4


def compute_syndrome(word: int) -> int:
    """Return ``word`` modulo the generator polynomial. Codewords have a syndrome of 0."""
    while word >> CHECK_BITS:
        word ^= (
            GENERATOR_POLYNOMIAL
            << word.bit_length() - GENERATOR_POLYNOMIAL.bit_length()
        )
    return word


def build_syndrome_table() -> list[list[int]]:
    """List each syndrome's error patterns of up to ``DECODING_RADIUS`` bits, lowest weight first."""
    errors = [[] for _ in range(2**CHECK_BITS)]
    for weight in range(DECODING_RADIUS + 1):
        for bits in combinations([1 << bit for bit in range(WORD_BITS)], weight):
            errors[compute_syndrome(sum(bits))].append(sum(bits))
    return errors


def find_near_codewords(words: Column) -> Column:
    """Return the near codeword indices for each 23-bit word in an array, nearest first.

    A codeword's index is its upper 12 bits.
    """
    indices = range(2 ** (WORD_BITS - CHECK_BITS))
    parity_table = nested_literal(
        [compute_syndrome(index << CHECK_BITS) for index in indices], "array<int>"
    )
    error_masks = [
        [error >> CHECK_BITS for error in errors] for errors in build_syndrome_table()
    ]
    error_masks = nested_literal(error_masks, "array<array<int>>")

    def decode(word: Column) -> Column:
        index = shiftright(word, CHECK_BITS)
        syndrome = get(parity_table, index).bitwiseXOR(
            word.bitwiseAND(2**CHECK_BITS - 1)
        )
        return transform(
            get(error_masks, syndrome), lambda mask: index.bitwiseXOR(mask)
        )

    return transform(words, decode)
