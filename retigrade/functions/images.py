"""Expressions over Spark's image struct ``<origin, height, width, nChannels, mode, data>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def image_valid(col: Column | str = "image") -> Column:
    """True when the struct describes a decodable image.

    Height and width positive, 1, 3 or 4 channels, and exactly
    ``height * width * nChannels`` bytes of row-major pixel data.
    """
    c = F.col(col) if isinstance(col, str) else col
    h, w, ch = c["height"], c["width"], c["nChannels"]
    expected = h.cast("bigint") * w.cast("bigint") * ch.cast("bigint")
    return F.coalesce(
        (h > 0) & (w > 0) & ch.isin(1, 3, 4) & (F.octet_length(c["data"]).cast("bigint") == expected),
        F.lit(False),
    )
