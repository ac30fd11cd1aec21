"""Text expressions: phone masking and width checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How a phone is masked: keep this many leading and trailing characters,
# replace everything between with exactly four asterisks.
MASK_KEEP_HEAD = 2
MASK_KEEP_TAIL = 4
MASK_FILL = "****"
MASK_MIN_LENGTH = 7  # phones of 6 characters or fewer stay as they are


def mask_phone(phone: Column | str) -> Column:
    """First 2 characters, ``****``, last 4 characters for phones longer than 6.

    Shorter values, empty text and NULL pass through unchanged, and a masked
    value (10 characters) masks to itself, so masking is idempotent.  Lengths
    count Unicode code points; nothing is trimmed.
    """
    c = F.col(phone) if isinstance(phone, str) else phone
    masked = F.concat(
        F.substring(c, 1, MASK_KEEP_HEAD),
        F.lit(MASK_FILL),
        F.substring(c, -MASK_KEEP_TAIL, MASK_KEEP_TAIL),
    )
    return F.when(F.length(c) >= MASK_MIN_LENGTH, masked).otherwise(c)


def longer_than(col: Column | str, width: int) -> Column:
    """True when a text value has more than ``width`` characters; NULL never is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.length(c) > F.lit(width), F.lit(False))


def any_too_long(widths: dict[str, int]) -> Column:
    """True when at least one of the columns exceeds its width."""
    checks = [longer_than(name, width) for name, width in widths.items()]
    out = checks[0]
    for check in checks[1:]:
        out = out | check
    return out


def first_too_long(widths: dict[str, int]) -> Column:
    """Name of the first column (in the given order) exceeding its width, else NULL."""
    return F.coalesce(*[
        F.when(longer_than(name, width), F.lit(name)) for name, width in widths.items()
    ])
