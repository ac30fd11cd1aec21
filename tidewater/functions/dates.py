"""Day-first ``dd/MM/yy`` dates, kept as text in the raw and wide tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only exactly two digits for day, month and year, separated by '/', with nothing after them.
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{2}\z"
CENTURY = "20"  # a two-digit year yy means 20yy


def parse_day_first(text: Column | str) -> Column:
    """Parse ``dd/MM/yy`` into a date, or NULL for anything else.

    ``03/02/24`` is 3 February 2024.  ``3/2/24``, ``31/02/24``, ISO dates,
    empty text and NULL give NULL; nothing raises, even in ANSI mode.
    """
    c = F.col(text) if isinstance(text, str) else text
    iso = F.concat(
        F.lit(CENTURY), F.substring(c, 7, 2), F.lit("-"),
        F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2),
    )
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def is_bad_day_first(text: Column | str) -> Column:
    """True for a non-NULL value that is not a valid ``dd/MM/yy`` date."""
    c = F.col(text) if isinstance(text, str) else text
    return c.isNotNull() & parse_day_first(c).isNull()


def format_day_first(date: Column | str) -> Column:
    c = F.col(date) if isinstance(date, str) else date
    return F.date_format(c, "dd/MM/yy")


def month_start(date: Column | str) -> Column:
    """First day of the date's month, as a date (NULL stays NULL)."""
    c = F.col(date) if isinstance(date, str) else date
    return F.trunc(c, "month")
