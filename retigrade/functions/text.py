"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (tabs and no-break spaces included).
_EDGE_WS = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner text and case; null stays null.

    ``trim`` removes only ASCII spaces, which is not enough for label files typed by hand.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WS, "")
