"""Seeded pseudo-random integers that do not depend on partitioning.

``rand(seed)`` changes with the number of partitions, so the generators
derive every random draw from a hash of the seed and the row key instead:
the row's digest is ``md5("<seed>:<key>")`` as 32 hex digits, and each draw
reads its own slice of those digits as an integer, reduced modulo the size
of its range.  Disjoint slices give independent draws from one hash per
row.  The same formula is easy to state in SQL, which lets tests check
generated rows exactly.
"""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdmark.functions.parsing import ColumnOrName, _col


def row_digest(seed: int, key: ColumnOrName) -> Column:
    """The row's 32 hex digit digest, from the seed and the row key."""
    return F.md5(F.concat_ws(":", F.lit(str(int(seed))), _col(key).cast("string")))


def uniform_slice(
    digest: Column, first_hex: int, hex_digits: int, low: int, high: Union[int, Column]
) -> Column:
    """An integer in ``low..high`` (inclusive) read from hex digits ``first_hex..`` of the digest.

    ``hex_digits`` is at most 15, so the slice fits a signed 64-bit integer;
    the modulo bias is the range size over ``16**hex_digits``.
    """
    if not 1 <= hex_digits <= 15 or not 1 <= first_hex <= 33 - hex_digits:
        raise ValueError("a slice must lie within the 32 hex digits and span at most 15")
    value = F.conv(F.substring(digest, first_hex, hex_digits), 16, 10).cast("bigint")
    size = (F.lit(high) if isinstance(high, int) else high) - F.lit(low) + F.lit(1)
    return F.lit(low) + F.pmod(value, size.cast("bigint"))
