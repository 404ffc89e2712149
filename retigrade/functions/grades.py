"""Grade scale: names, validation of grade text, threshold encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retigrade.functions.text import strip_ws

# Display names of grades 0..4, in grade order.
GRADE_NAMES = ["No DR", "Mild", "Moderate", "Severe", "Proliferative"]

# Row labels of the per-grade comparison table, in grade order.
SHORT_STAGE_NAMES = ["0 (Normal)", "1 (Mild)", "2 (Moderate)", "3 (Severe)", "4 (Prolif)"]


def valid_grade_text(col: Column | str, k: int = 5) -> Column:
    """Integer grade when the stripped text is exactly one digit 0..k-1, else null."""
    text = strip_ws(col)
    digits = "".join(str(i) for i in range(k)) if k <= 10 else None
    if digits is None:
        raise ValueError("grade scales above 10 grades are not supported by the text validator")
    return F.when(text.rlike(f"^[{digits}]$"), text.cast("int"))


def grade_name(col: Column | str, names: list[str] | None = None) -> Column:
    """Display name of a grade; null for grades outside the list."""
    names = names or GRADE_NAMES
    c = F.col(col) if isinstance(col, str) else col
    return F.try_element_at(F.array(*[F.lit(n) for n in names]), c + F.lit(1))


def threshold_labels(col: Column | str, k: int = 5) -> Column:
    """Cumulative threshold labels ``[grade >= 1, ..., grade >= k-1]`` as an int array."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array(*[(c >= F.lit(t)).cast("int") for t in range(1, k)])
