"""Mix sources to target weights by entropy balancing.

Every document gets a rate: how often the mix should repeat it. Among all rates
that meet each source's word target, entropy balancing takes those closest to one
copy per document (in entropy, with rates between 0 and a limit). They have the form

    rate = limit * e / (limit - 1 + e),  e = exp(multiplier * size)

with one multiplier per source, found by Newton steps on the convex dual. Each step is one
aggregate over the distinct (source, size) pairs. Rates are then rounded into whole copies so
that each source's words stay within a few words of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retigrade.llm.rows import BROADCAST_ROWS, ROW, number_rows
from retigrade.operators.common import checked_broadcast
from retigrade.session import ensure_checkpoint_dir

# Hash buckets that split equal-sized documents of one source between tasks.
BUCKETS = 256


def count_words(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), limit: int = 3) -> DataFrame:
    """Per source: ``source_size`` and its ``target`` share of all sizes.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order (null last) take the weights in
    turn. No target exceeds ``limit`` times the source's size; what is cut off goes to the
    others by weight. The windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    per = per.withColumn("most", F.col("source_size") * F.lit(float(limit))).withColumn("level", F.col("most") / F.col("weight"))
    # Sources fill up in order of level: while those before are full, the rest share what is left.
    everything = Window.partitionBy()
    before = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    shares = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    per = per.withColumn("unit", left / shares)
    unit = F.max(F.when(F.col("unit") <= F.col("level"), F.col("unit"))).over(everything)
    target = F.least("most", F.coalesce(unit, F.lit(0.0)) * F.col("weight"))
    return per.select("source", "source_size", target.alias("target"))


def _share(multiplier: Column, size: Column, limit: int) -> Column:
    """The rate as a share of its limit."""
    return 1.0 / (1.0 + (limit - 1) * F.exp(F.least(-multiplier * size, F.lit(700.0))))


def solve_multipliers(groups: DataFrame, targets: DataFrame, limit: int = 3, steps: int = 30, tolerance: float = 1e-7) -> DataFrame:
    """``targets`` with each source's ``multiplier`` (of sizes in units of ``scale``), by Newton steps.

    ``groups`` has ``source``, ``size`` and ``n`` documents. The gradient is matched in log-odds,
    where it is nearly linear in the multiplier. Sources at their limit need no solving.
    """
    scale = groups.groupBy("source").agg((F.sum(F.col("n") * F.col("size") * F.col("size").cast("double")) / F.sum(F.col("n") * F.col("size"))).alias("scale"))
    share = F.col("target") / (limit * F.col("source_size"))
    state = targets.join(scale, targets["source"].eqNullSafe(scale["source"]), "left").drop(scale["source"])
    state = state.withColumn("full", share > 1 - 1e-9).withColumn("multiplier", F.lit(0.0)).withColumn("miss", F.lit(1.0)).checkpoint()
    for _ in range(steps):
        x = F.col("size") / F.col("scale")
        p = _share(F.col("multiplier"), x, limit)
        words = F.col("n") * F.col("size")
        old = state.where(~F.col("full") & (F.col("target") > 0)).withColumnRenamed("source", "_source")
        sums = groups.join(old, F.col("source").eqNullSafe(F.col("_source"))).groupBy("source").agg(
            (F.sum(words * p) / F.first("source_size")).alias("met"),
            (F.sum(words * x * p * (1 - p)) / F.first("source_size")).alias("slope"),
        ).withColumnRenamed("source", "_source")
        log_odds = lambda c: F.log(c / (1 - c))
        move = (log_odds(share) - log_odds(F.col("met"))) * F.col("met") * (1 - F.col("met")) / F.col("slope")
        state = (
            state.drop("miss").join(sums, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("multiplier", F.col("multiplier") + F.coalesce(move, F.lit(0.0)))
            .withColumn("miss", F.coalesce(F.abs(F.col("met") / share - 1), F.lit(0.0)))
            .drop("_source", "met", "slope").checkpoint()
        )
        if (state.agg(F.max("miss")).first()[0] or 0.0) < tolerance:
            break
    return state.drop("miss")


def _whole_copies(groups: DataFrame, state: DataFrame, limit: int) -> DataFrame:
    """``groups`` with ``copies``: the whole number of copies that all its documents get together.

    Copies follow the running total of the rates from large to small documents. What
    that leaves of a source's target is then filled from one size of each power of two, largest
    first, so the rest is below the smallest size.
    """
    state = state.withColumnRenamed("source", "_source")
    rate = F.when(F.col("full"), F.lit(float(limit))).otherwise(limit * _share(F.col("multiplier"), F.col("size") / F.col("scale"), limit))
    rated = groups.join(state, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    running = F.sum(F.col("n") * rate).over(Window.partitionBy("source").orderBy(F.col("size").desc()))
    rated = rated.withColumn("expected", F.col("n") * rate).withColumn("running", running)
    copies = F.floor(F.col("running") + 0.5) - F.floor(F.col("running") - F.col("expected") + 0.5)
    rated = rated.withColumn("copies", F.least(F.greatest(copies, F.lit(0)), F.col("n") * limit)).checkpoint()

    room = F.struct(F.col("size"), (F.col("n") * limit - F.col("copies")).alias("up"), F.col("copies").alias("down"))
    octave = rated.groupBy("source", F.floor(F.log2("size")).alias("octave")).agg(
        F.max_by(room, F.struct(F.least(room["up"], room["down"]), F.col("size"))).alias("room"), F.sum(F.col("copies") * F.col("size")).alias("words"), F.first("target").alias("target")
    )
    per = octave.groupBy("source").agg(F.sort_array(F.collect_list("room"), asc=False).alias("rooms"), (F.first("target") - F.sum("words")).alias("rest"))

    def fill(so_far, r):
        take = F.greatest(F.least(F.round(so_far["rest"] / r["size"]).cast("bigint"), r["up"]), -r["down"])
        moves = F.concat(so_far["moves"], F.array(F.struct(r["size"].alias("size"), take.alias("more"))))
        return F.struct((so_far["rest"] - take * r["size"]).alias("rest"), moves.alias("moves"))

    start = F.struct(F.col("rest").cast("double").alias("rest"), F.expr("cast(array() as array<struct<size:bigint,more:bigint>>)").alias("moves"))
    moves = per.select(F.col("source").alias("_source"), F.explode(F.aggregate("rooms", start, fill)["moves"]).alias("m"))
    moves = moves.select("_source", F.col("m.size").alias("_size"), F.col("m.more").alias("more"))
    filled = rated.join(moves, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")), "left")
    return filled.select("source", "size", "n", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies"))


def mix_sources(docs: DataFrame, key: str, weights: Sequence[float] = (1, 2, 3), limit: int = 3) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (of its source) and ``copies`` (0 to ``limit``).

    ``docs`` needs ``source`` and ``size`` (words). Equal-sized documents of a source share its copies
    evenly; a hash of ``key`` says which get one more, so reruns agree. Documents without words
    get no copy, and a source without any words has the target 0. A null source is a source of its own. Columns with the names of the results are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("source_size", "target", "copies").withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int"))
    counts = docs.groupBy("source", "size", "_bucket").agg(F.count("*").alias("_n")).checkpoint()
    groups = counts.groupBy("source", "size").agg(F.sum("_n").alias("n"))
    targets = source_targets(groups.select("source", (F.col("size") * F.col("n")).alias("size")), weights, limit)
    groups = groups.where(F.col("size") > 0)
    state = solve_multipliers(groups, targets.where("source_size > 0"), limit)
    copies = _whole_copies(groups, state, limit).withColumnsRenamed({"source": "_s", "size": "_z"})

    start = F.sum("_n").over(Window.partitionBy("source", "size").orderBy("_bucket")) - F.col("_n")
    plan = counts.withColumn("_start", start).join(copies, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_z")))
    plan = plan.select(F.col("source").alias("_s"), F.col("size").alias("_z"), F.col("_bucket").alias("_b"), "_start", "n", "copies")
    local = F.row_number().over(Window.partitionBy("source", "size", "_bucket").orderBy(F.xxhash64(key), key)) - 1
    ranked = docs.withColumn("_local", local)
    same = F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_z")) & (F.col("_bucket") == F.col("_b"))
    extra = (F.col("_start") + F.col("_local") < F.col("copies") % F.col("n")).cast("int")
    ranked = ranked.join(plan, same, "left").withColumn("copies", F.coalesce(F.expr("copies div n") + extra, F.lit(0)).cast("int"))
    own = targets.select(F.col("source").alias("_source"), "source_size", "target")
    out = ranked.join(own, F.col("source").eqNullSafe(F.col("_source")))
    return out.select(*[c for c in docs.columns if c != "_bucket"], "source_size", "target", "copies")


def repeat_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), limit: int = 3) -> DataFrame:
    """``docs`` with every document repeated, or left out, as the mix asks; its columns are unchanged."""
    rows = number_rows(docs)
    planned = mix_sources(rows.select(ROW, "source", count_words(F.col("text")).alias("size")).checkpoint(), ROW, weights, limit)
    changed = planned.where("copies <> 1").select(ROW, F.col("copies").alias("_copies")).checkpoint()
    repeated = rows.join(checked_broadcast(changed, BROADCAST_ROWS), ROW, "left").where("_copies is null or _copies > 0")
    copies = F.explode(F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1))))
    return repeated.withColumn("_copy", copies).select(*docs.columns)
