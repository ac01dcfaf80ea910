"""Column expressions that parse text delivered by feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/year with one- or two-digit day and month and a four-digit year.
DAY_FIRST_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
# A number with an optional leading minus and a comma as decimal separator.
DECIMAL_COMMA = r"^-?(\d+(,\d*)?|,\d+)$"


def day_first_date(text: Column) -> Column:
    """Strictly parse ``d/M/yyyy``; impossible dates (31/02) and other text give null."""
    t = F.trim(text)
    return F.when(t.rlike(DAY_FIRST_DATE), F.try_to_date(t, "d/M/yyyy"))


def decimal_comma_number(text: Column) -> Column:
    """Parse ``-0,512`` style numbers; blanks, ``n/a``, ``#N/A`` and junk give null."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_COMMA), F.translate(t, ",", ".").try_cast("double"))


def tidy_title(text: Column) -> Column:
    """Trim, then first letter upper case and the rest lower case."""
    t = F.trim(text)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
