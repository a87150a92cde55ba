"""Column expressions: composite labels, time-control parsing and hashing.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never round-trips through Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# ASCII white space as Java and RE2 both understand it.
_WS = r"[ \t\n\x0B\f\r]"
# An optional minus, ASCII digits, and an optional fractional part.
LENIENT_INT_PATTERN = rf"^{_WS}*-?[0-9]+(\.[0-9]+)?{_WS}*\z"
_LEADING_INT = rf"^{_WS}*(-?[0-9]+)"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_label(*parts: ColumnLike, sep: str = "-") -> Column:
    """Join the parts with ``sep``, skipping NULL parts; never NULL ('' if all are NULL)."""
    return F.concat_ws(sep, *[_col(p) for p in parts])


def split_literal(c: ColumnLike, sep: str) -> Column:
    """Split on every occurrence of the literal ``sep``, keeping empty tokens."""
    return F.split(_col(c), re.escape(sep), -1)


def token_at(tokens: ColumnLike, i: int) -> Column:
    """Token ``i`` (0-based) of an array, NULL when the array is NULL or shorter."""
    return F.get(_col(tokens), i)


def lenient_int(c: ColumnLike) -> Column:
    """Integer part of a numeric token, NULL for malformed text or a 32-bit overflow.

    Leading and trailing ASCII white space is ignored; the rest must be an
    optional '-', ASCII digits and an optional '.' with digits. Safe with ANSI
    mode on: nothing here raises.
    """
    col = _col(c)
    return F.when(
        col.rlike(LENIENT_INT_PATTERN),
        F.regexp_extract(col, _LEADING_INT, 1).try_cast("int"),
    )


def uniform_hash(key: ColumnLike, salt: str) -> Column:
    """A repeatable number in [0, 1) from a key: the first 32 bits of md5(salt:key) / 2^32.

    The same key always gets the same value, whatever the partitioning or row
    order, so samples and folds built on it are repeatable.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def epoch_millis(c: ColumnLike) -> Column:
    """Epoch milliseconds from a time that may be in seconds (values below 10^11)."""
    col = _col(c)
    return F.when(col < F.lit(1e11), col * 1000.0).otherwise(col)
