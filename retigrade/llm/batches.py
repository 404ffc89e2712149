"""Run a NumPy measure over the texts of a table, batch by batch, keeping chosen columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from retigrade.llm.words import slices


def annotate(
    docs: DataFrame,
    text: str,
    measure: Callable[..., list],
    fields: StructType,
    keep: Iterable[str] | None = None,
    also: Iterable[str] = (),
) -> DataFrame:
    """``docs`` with the columns that ``measure`` computes from each batch of texts.

    ``keep`` names the columns to carry along (all by default). A new column replaces
    a kept one of the same name. ``measure`` also gets the columns named in ``also``.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema if (keep is None or f.name in set(keep)) and f.name.lower() not in new]
    schema = StructType([StructField(f.name, f.dataType, True) for f in kept] + list(fields))
    read = docs.select(*[_quoted(f.name) for f in kept], docs[_quoted(text)].alias("_text"), *[docs[_quoted(c)].alias(f"_also_{c}") for c in also])
    arrow, n = to_arrow_schema(schema), len(kept)

    def run(batches):
        for batch in slices(batches, "_text"):
            values = zip(measure(*batch.columns[n:]), list(arrow)[n:])
            found = [v if isinstance(v, pa.Array) else pa.array(v, field.type) for v, field in values]
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], *found], names=arrow.names)

    return read.mapInArrow(run, schema)


def pick(docs: DataFrame, text: str, wanted: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose text ``wanted`` marks true, with all columns unchanged."""
    at = docs.columns.index(text)

    def run(batches):
        for batch in slices(batches, text):
            yield batch.filter(pa.array(wanted(batch.column(at)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def gather(docs: DataFrame, text: str, measure: Callable, schema: str, extra: Iterable[str] = ()) -> DataFrame:
    """Rows that ``measure`` derives from all batches of one task, for partial counts.

    ``measure`` takes an iterator of (texts, extra columns...) and yields record batches.
    """
    read = docs.select(docs[_quoted(text)].alias("_text"), *[_quoted(c) for c in extra])

    def run(batches):
        yield from measure(tuple(b.columns) for b in slices(batches, "_text"))

    return read.mapInArrow(run, schema)


def most_frequent(counts: DataFrame, n: int) -> DataFrame:
    """The rows of largest count ``n`` in ``counts``: at most ``n`` rows, as many as don't tie with ones left out.

    The least count that belongs is read off a histogram, so that a caller who collects the rows gets ``n`` at most from all tasks together.
    """
    counts = counts.checkpoint()
    # Exact counts up to 1,024, then steps of less than one part in 500.
    step = F.when(F.col("n") <= 1024, F.col("n")).otherwise(F.floor(F.log2("n") * 500)).cast("bigint")
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("rows"), F.min("n").alias("least")).orderBy(F.desc("least")).collect()
    total, least = 0, None
    for row in steps:
        total += row["rows"]
        if total > n:
            break
        least = row["least"]
    return counts.where(F.col("n") >= least) if least is not None else counts.limit(0)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
