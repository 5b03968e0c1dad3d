"""Bit-pack several small numeric columns into one to reduce shuffle size.

Spark shuffles every number as eight bytes, or three to five after compression, although a fare in
cents or a zone id needs at most two.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNPACKED_COLUMN = "_whole"


class BitField(NamedTuple):
    """A column that usually fits in ``bits``: doubles as hundredths, intervals as seconds."""

    name: str
    data_type: str
    bits: int


class BitPacker:
    """Expressions to pack each of ``groups`` into one integer of up to 63 bits, and to unpack it.

    Packing is lossless: ``fits`` is true if all values in a row round-trip exactly. If any value is
    negative, too large or too precise, all of the row's values are left unpacked.
    """

    def __init__(self, groups: Mapping[str, Sequence[BitField]]):
        self._groups: dict[str, Column] = {}
        self.restored: dict[str, Column] = {}
        conditions = []
        for group, fields in groups.items():
            shifted_codes, offset = [], 0
            for field in fields:
                # Zero is reserved for null, so encoded values are offset by one.
                shifted_codes.append(
                    F.shiftleft(F.coalesce(_encode_field(field) + 1, F.lit(0)), offset)
                )
                code = F.shiftright(group, offset).bitwiseAND(2**field.bits - 1)
                fallback = F.when(F.isnull(group), F.col(_UNPACKED_COLUMN)[field.name])
                self.restored[field.name] = fallback.when(
                    code > 0, _decode_field(field, code - 1)
                )
                conditions.append(_is_packable(field))
                offset += field.bits
            if offset > 63:
                raise ValueError(f"The columns of {group} need more than 63 bits.")
            self._groups[group] = reduce(
                lambda left, right: left.bitwiseOR(right), shifted_codes
            )
        self.fits = F.coalesce(reduce(operator.and_, conditions), F.lit(False))

    def narrowed(self, fits: Column) -> list[Column]:
        """Return the packed columns and a fallback struct, given the value of ``self.fits``."""
        packed_cols = [
            F.when(fits, packed).alias(name) for name, packed in self._groups.items()
        ]
        return [
            *packed_cols,
            F.when(~fits, F.struct(*self.restored)).alias(_UNPACKED_COLUMN),
        ]


def _encode_field(field: BitField) -> Column:
    value = F.col(field.name)
    return (F.rint(value * 100) if field.data_type == "double" else value).try_cast(
        "long"
    )


def _decode_field(field: BitField, encoded: Column) -> Column:
    return (
        encoded / 100.0
        if field.data_type == "double"
        else encoded.cast(field.data_type)
    )


def _is_packable(field: BitField) -> Column:
    value = F.col(field.name)
    encoded = _encode_field(field)
    is_lossless = encoded.between(0, 2**field.bits - 2) & (
        _decode_field(field, encoded) == value
    )
    if field.data_type == "double":
        # -0.0 and 0.0 compare equal, so use the reciprocal to distinguish them.
        is_lossless &= F.pow(value, -1.0) > 0
    return value.isNull() | is_lossless
