"""Bounded edit distance implemented with built-in Spark functions."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    floor,
    get,
    getbit,
    least,
    lit,
    log2,
    octet_length,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from subtally.llm.frames import let

# The band plus a carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30


def banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``max_edits + 1``.

    Uses Myers' bit-parallel algorithm with the diagonal band of Hyyro (2003): one integer encodes
    the ``2 * max_edits + 1`` relevant cells of a matrix column. The common prefix and suffix of the
    strings are stripped first.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_EDITS}")

    def compute_distance(texts: Column) -> Column:
        char_arrays = transform(texts, lambda text: array_remove(split(text, ""), ""))
        return let(
            char_arrays,
            lambda pair: _compute_band_distance(pair[0], pair[1], max_edits),
        )

    trimmed = aggregate(
        lit([1, 2]), array(left, right), lambda pair, _: _strip_prefix_and_reverse(pair)
    )
    distance = least(let(trimmed, compute_distance), lit(max_edits + 1))
    length_diff = F.abs(F.length(left) - F.length(right))
    return when(length_diff <= max_edits, distance).when(
        length_diff > max_edits, max_edits + 1
    )


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix, found by binary search, and reverse both strings."""
    left, right = pair[0], pair[1]
    highest_bit = floor(log2(octet_length(left) + 1)).cast("int")

    def extend_prefix(length: Column, bit: Column) -> Column:
        new_len = length + call_function("shiftleft", lit(1), bit)
        return when(F.left(left, new_len) == F.left(right, new_len), new_len).otherwise(
            length
        )

    prefix_len = aggregate(sequence(highest_bit, lit(0)), lit(0), extend_prefix)
    return let(
        prefix_len, lambda n: transform(pair, lambda text: reverse(substr(text, n + 1)))
    )


def _compute_band_distance(
    row_chars: Column, col_chars: Column, max_edits: int
) -> Column:
    """Compute the banded edit distance between two character arrays.

    Bit ``k`` of column ``j`` represents row ``j - max_edits + k`` of the distance matrix. ``up`` and
    ``down`` flag cells with a delta of +1 and -1 from the cell above. The distance is tracked along
    the diagonal ending in the last cell, on which it never decreases.
    """
    width = 2 * max_edits + 1
    band_mask, initial_down = (
        lit(2**bits - 1).cast("long") for bits in (width, max_edits)
    )
    length_diff = size(row_chars) - size(col_chars)

    def make_state(
        column: Column, up: Column, down: Column, distance: Column
    ) -> Column:
        names = ("column", "up", "down", "distance")
        return struct(*map(Column.alias, (column, up, down, distance), names))

    def advance_column(state: Column, char: Column) -> Column:
        up, down = state["up"], state["down"]
        match_mask = sum(
            when(
                get(row_chars, state["column"] + bit - max_edits) == char, 2**bit
            ).otherwise(0)
            for bit in range(width)
        )

        def compute_diag_zero(match: Column) -> Column:
            return _bitwise_or(
                (match.bitwiseAND(up) + up).bitwiseXOR(up), match, down
            ).bitwiseAND(band_mask)

        def build_next_state(diag_zero: Column) -> Column:
            horizontal_up = _bitwise_or(
                down, _bitwise_or(diag_zero, up).bitwiseXOR(band_mask)
            )
            shifted = shiftright(diag_zero, 1)
            return make_state(
                state["column"] + 1,
                _bitwise_or(
                    diag_zero.bitwiseAND(up),
                    _bitwise_or(shifted, horizontal_up).bitwiseXOR(band_mask),
                ),
                shifted.bitwiseAND(horizontal_up),
                state["distance"] + 1 - getbit(diag_zero, length_diff + max_edits),
            )

        next_state = let(let(match_mask, compute_diag_zero), build_next_state)
        return when(state["distance"] > max_edits, state).otherwise(next_state)

    initial_state = make_state(
        lit(0), band_mask - initial_down, initial_down, F.abs(length_diff)
    )
    return aggregate(
        col_chars, initial_state, advance_column, lambda state: state["distance"]
    )


def _bitwise_or(*masks: Column) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
