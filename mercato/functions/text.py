"""String cleaning used by staging and the customer functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trimmed text, NULL when empty."""
    t = F.trim(_c(c))
    return F.when(t == "", None).otherwise(t)


def landed_text(c) -> Column:
    """Landed CSV text: trimmed; '' and the text NULL stand for a missing value."""
    t = F.trim(_c(c))
    return F.when((t == "") | (t == "NULL"), None).otherwise(t)


def normalise_email(c) -> Column:
    """Trimmed, lower-cased e-mail; empty becomes NULL."""
    return blank_to_null(F.lower(_c(c)))


def upper_trim(c) -> Column:
    return F.upper(F.trim(_c(c)))


def normalise_phone(c) -> Column:
    """'+' followed by every ASCII digit of the input, in order; NULL when there is no digit."""
    digits = F.regexp_replace(_c(c), "[^0-9]", "")
    return F.when(digits.isNull() | (digits == ""), None).otherwise(F.concat(F.lit("+"), digits))
