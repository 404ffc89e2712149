"""Row numbers that survive lost executors, so that decisions on a few columns can be joined back to whole rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retigrade.operators.common import checked_broadcast
from retigrade.session import ensure_checkpoint_dir

# Decisions on more rows than this are joined by a shuffle.
BROADCAST_ROWS = 300_000

ROW = "_row_id"


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique string ``_row_id`` that is the same whenever the table is read.

    Rows of Parquet files are numbered by file and place. Other tables are checkpointed first, as
    numbers given during a computation can change when it is repeated. A column ``_row_id`` is replaced.
    """
    docs = docs.drop(ROW)
    place = F.concat_ws("-", F.hex(F.xxhash64("_metadata.file_path")), F.col("_metadata.row_index"))
    try:
        return docs.select("*", place.alias(ROW))
    except AnalysisException:
        ensure_checkpoint_dir(docs.sparkSession)
        return docs.withColumn(ROW, F.monotonically_increasing_id().cast("string")).checkpoint()


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` but those whose number is in ``dropped``, and without the number."""
    return rows.join(checked_broadcast(dropped.select(ROW), BROADCAST_ROWS), ROW, "left_anti").drop(ROW)
