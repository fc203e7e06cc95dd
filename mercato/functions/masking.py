"""Masking expressions for personal data (re-aimed masking policies)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLEAR_ROLES = ("MARKETING", "ENGINEER")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_email(c) -> Column:
    """Everything before the first '@' becomes '*****'."""
    c = _c(c)
    at = F.instr(c, "@")
    return F.when(c.isNull(), None).when(at > 0, F.concat(F.lit("*****"), c.substr(at, F.length(c)))).otherwise(
        F.lit("*****")
    )


def mask_phone(c) -> Column:
    """Every character but the last four becomes '*'; shorter values unchanged."""
    c = _c(c)
    n = F.length(c)
    return F.when(c.isNull(), None).when(n <= 4, c).otherwise(
        F.concat(F.repeat(F.lit("*"), n - 4), F.substring(c, -4, 4))
    )


def mask_text(c) -> Column:
    c = _c(c)
    return F.when(c.isNull(), None).otherwise(F.lit("***"))


def mask_date(c) -> Column:
    """1 January of the same year."""
    c = _c(c)
    return F.trunc(c, "year")
