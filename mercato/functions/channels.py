"""Marketing channel of an ad platform."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def channel_code(platform) -> Column:
    """'paid_search' for google, 'paid_social' for any other platform."""
    platform = F.col(platform) if isinstance(platform, str) else platform
    return F.when(platform == "google", "paid_search").otherwise("paid_social")
