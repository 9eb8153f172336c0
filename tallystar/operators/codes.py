"""Encode values as compact integers so that rows compared only for equality can be bit-packed into a few words.

A value's code is its hash, in a range sized to give about one collision per column. Colliding values are detected up
front across all values and assigned dedicated codes, so two codes are equal if and only if their values are equal.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    call_function,
    col,
    lit,
    pmod,
    shiftleft,
    when,
    xxhash64,
)

MAX_HASHES = 2**62
NULL_CODE = 0

_WORD_BITS = 63


class BitField(NamedTuple):
    """A column's encoding and its position in a packed row: the ``word`` index and the bit offset ``shift``."""

    hashes: int
    colliding: list[bytes]
    word: int
    shift: int
    mask: int

    def code(self, value: Column) -> Column:
        """Encode a binary value. Colliding values are assigned codes above the hash range."""
        code = 1 + _hash(value, lit(self.hashes))
        if self.colliding:
            position = array_position(array(*map(lit, self.colliding)), value)
            code = when(position > 0, self.hashes + position).otherwise(code)
        return when(value.isNull(), NULL_CODE).otherwise(code)


def compute_hash_ranges(distinct_counts: Sequence[int]) -> list[int]:
    """Size each column's hash range from its distinct count. This affects only code width, not correctness."""
    return [min((count + 1) ** 2, MAX_HASHES) for count in distinct_counts]


def collides(hash_ranges: Sequence[int]) -> Column:
    """Flag hash collisions among the distinct binary ``value``s of each ``column`` index."""
    hashed = _hash(col("value"), lit(list(hash_ranges))[col("column")])
    return F.count("*").over(Window.partitionBy("column", hashed)) > 1


def build_bit_layout(
    hash_ranges: Sequence[int], collisions: DataFrame
) -> list[BitField]:
    """Build a ``BitField`` for each column, given all ``(column, value)`` pairs flagged by ``collides``."""
    collision_rows = collisions.select("column", "value").collect()
    fields, word, shift = [], 0, 0
    for index, hash_range in enumerate(hash_ranges):
        colliding = sorted(
            bytes(value) for column, value in collision_rows if column == index
        )
        bits = (hash_range + len(colliding)).bit_length()
        if shift + bits > _WORD_BITS:
            word, shift = word + 1, 0
        fields.append(BitField(hash_range, colliding, word, shift, 2**bits - 1))
        shift += bits
    return fields


def pack_codes(fields: Sequence[BitField], code_columns: Sequence[str]) -> Column:
    """Bit-pack ``code_columns`` into an array of words."""
    words: list[list[Column]] = [[] for _ in range(fields[-1].word + 1)]
    for field, code in zip(fields, code_columns, strict=True):
        words[field.word].append(shiftleft(code, field.shift))
    return array(
        *(reduce(lambda left, right: left.bitwiseOR(right), parts) for parts in words)
    )


def unpack_code(fields: Sequence[BitField], words: Column, index: Column) -> Column:
    """Extract the code of the column at ``index``. Indexed lookups keep the generated code small enough to compile."""
    word, shift, mask = (
        lit([getattr(f, name) for f in fields])[index]
        for name in ("word", "shift", "mask")
    )
    return call_function("shiftright", words[word], shift).bitwiseAND(mask)


def mask_codes(
    fields: Sequence[BitField],
    words: Column,
    choices: Sequence[Collection[int]],
    choice: Column,
) -> Column:
    """Zero out all columns in ``words`` except those in ``choices[choice]``. The zeroed bits compress well."""

    def build_mask(word: int, columns: Collection[int]) -> int:
        return sum(
            fields[n].mask << fields[n].shift for n in columns if fields[n].word == word
        )

    masks = [
        lit([build_mask(word, columns) for columns in choices])
        for word in range(fields[-1].word + 1)
    ]
    return array(
        *(words[word].bitwiseAND(mask[choice]) for word, mask in enumerate(masks))
    )


def _hash(value: Column, hash_range: Column) -> Column:
    return pmod(xxhash64(value), hash_range)
