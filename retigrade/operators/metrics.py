"""Ordinal classification metrics computed from one partial aggregate.

Every grade metric derives from the K x K confusion counts of a group. They are
gathered in one ``groupBy`` as an array of conditional counts: each task
combines its rows map-side, so a group holding a third of all rows costs no more
than any other, and only ``K * K`` numbers per group cross the shuffle. All
metrics are then projections of that array, unrolled over the grid so they
compile into whole-stage code.

Label sets: macro metrics, the classification report and QWK use the labels seen
in a group (grades or predictions that occur), as common metric libraries do by
default; ``labels=list(range(k))`` fixes the grid instead. Per-class tables always
use the fixed grid ``0..k-1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retigrade.operators.common import checked_broadcast

CELLS = "cells"

# Groups whose value ranges are broadcast at most.
MOST_GROUPS = 100_000


# --------------------------------------------------------------------------- #
# The confusion-cell aggregate and expressions over it
# --------------------------------------------------------------------------- #


def confusion_cells(
    preds: DataFrame,
    by: Sequence[str],
    k: int = 5,
    grade_col: str = "grade",
    pred_col: str = "pred",
) -> DataFrame:
    """Per group, ``cells[i * k + j]`` = rows with grade ``i`` and prediction ``j``.

    Rows with a null grade or prediction, or values outside ``0..k-1``, are not counted.
    """
    g, p = F.col(grade_col), F.col(pred_col)
    counts = [F.count_if((g == i) & (p == j)) for i in range(k) for j in range(k)]
    return preds.groupBy(*by).agg(F.array(*counts).alias(CELLS))


class Grid:
    """Column expressions over confusion cells, staged to keep every expression small.

    :meth:`prepare` adds scalar marginal columns (``_sup<i>`` rows per grade,
    ``_prd<i>`` rows per prediction, ``_dia<i>`` right rows, ``_n``, ``_prs<i>``
    grade in the observed label set, ``_P<i>``, ``_R<i>``, ``_F<i>`` and label
    positions ``_pos<i>``) in successive projections. Scalar columns referenced
    several times are not inlined by the optimizer, so every metric stays a
    small expression over named columns.
    """

    def __init__(self, k: int = 5, col: str = CELLS):
        self.k = k
        self.c = F.col(col)

    # -- staging ---------------------------------------------------------- #
    def prepare(self, df: DataFrame) -> DataFrame:
        k, c = self.k, self.c
        out = df.withColumns(
            {
                **{f"_sup{i}": sum(c[i * k + j] for j in range(k)) for i in range(k)},
                **{f"_prd{j}": sum(c[i * k + j] for i in range(k)) for j in range(k)},
                **{f"_dia{i}": c[i * k + i] for i in range(k)},
            }
        )
        sup = [F.col(f"_sup{i}") for i in range(k)]
        prd = [F.col(f"_prd{i}") for i in range(k)]
        dia = [F.col(f"_dia{i}") for i in range(k)]
        out = out.withColumns(
            {
                "_n": sum(sup),
                **{f"_prs{i}": ((sup[i] + prd[i]) > 0).cast("int") for i in range(k)},
                **{f"_P{i}": _ratio_or_zero(dia[i], prd[i]) for i in range(k)},
                **{f"_R{i}": _ratio_or_zero(dia[i], sup[i]) for i in range(k)},
            }
        )
        p = [F.col(f"_P{i}") for i in range(k)]
        r = [F.col(f"_R{i}") for i in range(k)]
        prs = [F.col(f"_prs{i}") for i in range(k)]
        return out.withColumns(
            {
                **{
                    f"_F{i}": F.when(p[i] + r[i] > 0, F.lit(2.0) * p[i] * r[i] / (p[i] + r[i])).otherwise(F.lit(0.0))
                    for i in range(k)
                },
                **{f"_pos{i}": sum(prs[:i], F.lit(0)) for i in range(k)},
            }
        )

    def finish(self, df: DataFrame) -> DataFrame:
        names = ["_n"] + [f"_{p}{i}" for p in ("sup", "prd", "dia", "prs", "P", "R", "F", "pos") for i in range(self.k)]
        return df.drop(*names)

    # -- expressions valid after prepare() --------------------------------- #
    def cell(self, i: int, j: int) -> Column:
        return self.c[i * self.k + j]

    def total(self) -> Column:
        return F.col("_n")

    def support(self, i: int) -> Column:
        return F.col(f"_sup{i}")

    def predicted(self, j: int) -> Column:
        return F.col(f"_prd{j}")

    def correct(self, i: int) -> Column:
        return F.col(f"_dia{i}")

    def trace(self) -> Column:
        return sum(self.correct(i) for i in range(self.k))

    def present(self, i: int) -> Column:
        return F.col(f"_prs{i}")

    def precision(self, i: int) -> Column:
        return F.col(f"_P{i}")

    def recall(self, i: int) -> Column:
        return F.col(f"_R{i}")

    def f1(self, i: int) -> Column:
        return F.col(f"_F{i}")

    def positions(self, labels: Sequence[int] | None) -> list[Column | None]:
        """Position of each grade in the label set; ``None`` for grades outside a fixed set."""
        if labels is None:
            return [F.col(f"_pos{i}") for i in range(self.k)]
        fixed = sorted(set(labels))
        return [F.lit(fixed.index(i)) if i in fixed else None for i in range(self.k)]

    def in_labels(self, labels: Sequence[int] | None) -> list[Column]:
        if labels is None:
            return [self.present(i) for i in range(self.k)]
        return [F.lit(1 if i in set(labels) else 0) for i in range(self.k)]

    def macro(self, metric: str, labels: Sequence[int] | None = None) -> Column:
        fn = {"precision": self.precision, "recall": self.recall, "f1": self.f1}[metric]
        member = self.in_labels(labels)
        n_labels = sum(member)
        value = sum(m * fn(i) for i, m in enumerate(member))
        return F.when(n_labels > 0, value / n_labels)

    def weighted(self, metric: str) -> Column:
        fn = {"precision": self.precision, "recall": self.recall, "f1": self.f1}[metric]
        n = self.total()
        return F.when(n > 0, sum(self.support(i) * fn(i) for i in range(self.k)) / n)

    def qwk(self, labels: Sequence[int] | None = None) -> Column:
        """Quadratic weighted kappa ``1 - sum(w O) / sum(w E)``, null when ``sum(w E) = 0``.

        With positions ``t`` (grade) and ``p`` (prediction), ``sum(w O) = sum (t - p)^2``
        and ``sum(w E) = sum t^2 + sum p^2 - 2 sum t sum p / n``.
        """
        pos = self.positions(labels)
        keep = [i for i in range(self.k) if pos[i] is not None]
        if labels is None:
            n = self.total().cast("double")
            row = {i: self.support(i).cast("double") for i in keep}
            col = {j: self.predicted(j).cast("double") for j in keep}
        else:
            n = sum(self.cell(i, j).cast("double") for i in keep for j in keep)
            row = {i: sum(self.cell(i, j).cast("double") for j in keep) for i in keep}
            col = {j: sum(self.cell(i, j).cast("double") for i in keep) for j in keep}
        observed = sum(
            self.cell(i, j).cast("double") * (pos[i] - pos[j]) * (pos[i] - pos[j]) for i in keep for j in keep if i != j
        )
        s_t = sum(row[i] * pos[i] for i in keep)
        s_t2 = sum(row[i] * pos[i] * pos[i] for i in keep)
        s_p = sum(col[j] * pos[j] for j in keep)
        s_p2 = sum(col[j] * pos[j] * pos[j] for j in keep)
        expected = s_t2 + s_p2 - F.lit(2.0) * s_t * s_p / n
        return F.when((n > 0) & (expected != 0), F.lit(1.0) - observed / expected)

    def errors(self, e: int) -> Column:
        """Rows whose absolute grade error is exactly ``e``."""
        terms = [self.cell(i, j) for i in range(self.k) for j in range(self.k) if abs(i - j) == e]
        return sum(terms, F.lit(0).cast("bigint"))

    def within(self, e: int) -> Column:
        terms = [self.cell(i, j) for i in range(self.k) for j in range(self.k) if abs(i - j) <= e]
        return sum(terms, F.lit(0).cast("bigint"))


def prepared_cells(preds: DataFrame, by: Sequence[str], k: int = 5) -> DataFrame:
    """Confusion cells of each group with the marginal columns of :meth:`Grid.prepare`."""
    return Grid(k).prepare(confusion_cells(preds, by, k))


def _ratio_or_zero(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def _pct(num: Column, den: Column) -> Column:
    return F.when(den > 0, F.lit(100.0) * num / den)


# --------------------------------------------------------------------------- #
# Reports over predictions
# --------------------------------------------------------------------------- #

DEFAULT_BY = ("model", "dataset", "split")


def confusion_matrix(preds: DataFrame, by: Sequence[str] = DEFAULT_BY, k: int = 5) -> DataFrame:
    """Zero-filled counts per group, true grade and predicted grade (all ``k * k`` cells)."""
    cells = confusion_cells(preds, by, k)
    exploded = cells.select(*by, F.posexplode(CELLS).alias("pos", "n"))
    return exploded.select(
        *by,
        F.floor(F.col("pos") / k).cast("int").alias("grade"),
        (F.col("pos") % k).cast("int").alias("pred"),
        F.col("n").cast("bigint").alias("n"),
    )


def confusion_normalized(preds: DataFrame, by: Sequence[str] = DEFAULT_BY, k: int = 5) -> DataFrame:
    """Confusion cells as shares of their true grade's rows; null when the grade has no rows."""
    cells = prepared_cells(preds, by, k)
    rows = cells.select(*by, F.array(*[F.col(f"_sup{i}") for i in range(k)]).alias("support"), CELLS)
    exploded = rows.select(*by, "support", F.posexplode(CELLS).alias("pos", "n"))
    grade = F.floor(F.col("pos") / k).cast("int")
    support = F.col("support")[grade]
    return exploded.select(
        *by,
        grade.alias("grade"),
        (F.col("pos") % k).cast("int").alias("pred"),
        F.col("n").cast("bigint").alias("n"),
        F.when(support > 0, F.col("n") / support).alias("share"),
    )


def accuracy(preds: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Rows, exactly right rows and their share per group."""
    agg = preds.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("pred") == F.col("grade")).alias("n_correct"),
    )
    return agg.withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))


def per_class_metrics(preds: DataFrame, by: Sequence[str] = DEFAULT_BY, k: int = 5) -> DataFrame:
    """Per group and grade ``0..k-1``: support, predicted, correct, sensitivity and precision."""
    grid = Grid(k)
    cells = prepared_cells(preds, by, k)
    per = F.array(
        *[
            F.struct(
                grid.support(i).cast("bigint").alias("support"),
                grid.predicted(i).cast("bigint").alias("predicted"),
                grid.correct(i).cast("bigint").alias("n_correct"),
            )
            for i in range(k)
        ]
    )
    exploded = cells.select(*by, F.posexplode(per).alias("grade", "m"))
    return exploded.select(
        *by,
        F.col("grade").cast("int").alias("grade"),
        "m.support",
        "m.predicted",
        "m.n_correct",
        _ratio_or_zero(F.col("m.n_correct"), F.col("m.support")).alias("sensitivity"),
        _ratio_or_zero(F.col("m.n_correct"), F.col("m.predicted")).alias("precision"),
    )


def macro_metrics(
    preds: DataFrame, by: Sequence[str] = DEFAULT_BY, k: int = 5, labels: Sequence[int] | None = None
) -> DataFrame:
    """Unweighted mean precision, recall and F1 over the group's label set."""
    grid = Grid(k)
    return prepared_cells(preds, by, k).select(
        *by,
        grid.macro("precision", labels).alias("macro_precision"),
        grid.macro("recall", labels).alias("macro_recall"),
        grid.macro("f1", labels).alias("macro_f1"),
    )


def quadratic_kappa(
    preds: DataFrame, by: Sequence[str] = DEFAULT_BY, k: int = 5, labels: Sequence[int] | None = None
) -> DataFrame:
    """Rows and quadratic weighted kappa per group."""
    grid = Grid(k)
    return prepared_cells(preds, by, k).select(
        *by, grid.total().cast("bigint").alias("n_rows"), grid.qwk(labels).alias("qwk")
    )


def classification_report(
    preds: DataFrame, by: Sequence[str] = DEFAULT_BY, k: int = 5, labels: Sequence[int] | None = None
) -> DataFrame:
    """Per-label precision, recall, F1 and support, plus accuracy, macro and weighted rows."""
    grid = Grid(k)
    member = grid.in_labels(labels)
    n = grid.total().cast("bigint")
    per_label = [
        F.struct(
            F.lit(str(i)).alias("row"),
            (member[i] > 0).alias("keep"),
            grid.precision(i).alias("precision"),
            grid.recall(i).alias("recall"),
            grid.f1(i).alias("f1"),
            grid.support(i).cast("bigint").alias("support"),
        )
        for i in range(k)
    ]
    acc = F.when(n > 0, grid.trace() / n)
    summary = [
        F.struct(
            F.lit("accuracy").alias("row"),
            F.lit(True).alias("keep"),
            F.lit(None).cast("double").alias("precision"),
            F.lit(None).cast("double").alias("recall"),
            acc.alias("f1"),
            n.alias("support"),
        ),
        F.struct(
            F.lit("macro avg").alias("row"),
            F.lit(True).alias("keep"),
            grid.macro("precision", labels).alias("precision"),
            grid.macro("recall", labels).alias("recall"),
            grid.macro("f1", labels).alias("f1"),
            n.alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("row"),
            F.lit(True).alias("keep"),
            grid.weighted("precision").alias("precision"),
            grid.weighted("recall").alias("recall"),
            grid.weighted("f1").alias("f1"),
            n.alias("support"),
        ),
    ]
    rows = prepared_cells(preds, by, k).select(*by, F.explode(F.array(*per_label, *summary)).alias("r"))
    return rows.where("r.keep").select(*by, "r.row", "r.precision", "r.recall", "r.f1", "r.support")


def error_distribution(preds: DataFrame, by: Sequence[str] = DEFAULT_BY, k: int = 5) -> DataFrame:
    """Rows per absolute grade error ``0..k-1``, zero-filled, with their percentage."""
    grid = Grid(k)
    rows = prepared_cells(preds, by, k).select(
        *by,
        grid.total().alias("total"),
        F.posexplode(F.array(*[grid.errors(e) for e in range(k)])).alias("abs_error", "n"),
    )
    return rows.select(
        *by,
        F.col("abs_error").cast("int").alias("abs_error"),
        F.col("n").cast("bigint").alias("n"),
        _pct(F.col("n"), F.col("total")).alias("pct"),
    )


def within_k_accuracy(preds: DataFrame, by: Sequence[str] = DEFAULT_BY, within: int = 1, k: int = 5) -> DataFrame:
    """Rows, rows within ``within`` grades of the truth, and their percentage."""
    agg = preds.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.abs(F.col("grade") - F.col("pred")) <= within).alias("n_within"),
    )
    return agg.withColumn("within_pct", _pct(F.col("n_within"), F.col("n_rows")))


# --------------------------------------------------------------------------- #
# Confidence reports (softmax graders)
# --------------------------------------------------------------------------- #

BANDS = (
    ("high", lambda c: c > 0.8),
    ("medium", lambda c: (c >= 0.5) & (c <= 0.8)),
    ("low", lambda c: c < 0.5),
)


def confidence_bands(preds: DataFrame, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Count and accuracy of predictions in the high (> 0.8), medium and low (< 0.5) bands."""
    conf, right = F.col("confidence"), F.col("pred") == F.col("grade")
    rows = preds.where(conf.isNotNull())
    per_band = [
        F.struct(F.lit(name).alias("band"), F.count_if(test(conf)).alias("n"), F.count_if(test(conf) & right).alias("ok"))
        for name, test in BANDS
    ]
    agg = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n_total"), F.array(*per_band).alias("bands"))
    exploded = agg.select(*by, "n_total", F.explode("bands").alias("b"))
    return exploded.select(
        *by,
        "b.band",
        F.col("b.n").cast("bigint").alias("n"),
        F.col("n_total").cast("bigint").alias("n_total"),
        F.when(F.col("b.n") > 0, F.col("b.ok") / F.col("b.n")).alias("accuracy"),
    )


def class_confidence(preds: DataFrame, by: Sequence[str] = DEFAULT_BY, k: int = 5) -> DataFrame:
    """Per true grade: rows, right rows, accuracy and mean confidence when right and when wrong."""
    conf, g = F.col("confidence"), F.col("grade")
    right = F.col("pred") == g
    rows = preds.where(conf.isNotNull())
    per = [
        F.struct(
            F.count_if(g == i).alias("n"),
            F.count_if((g == i) & right).alias("n_correct"),
            F.sum(F.when((g == i) & right, conf)).alias("sum_right"),
            F.sum(F.when((g == i) & ~right, conf)).alias("sum_wrong"),
        )
        for i in range(k)
    ]
    agg = rows.groupBy(*by).agg(F.array(*per).alias("per"))
    exploded = agg.select(*by, F.posexplode("per").alias("grade", "m"))
    n, ok = F.col("m.n"), F.col("m.n_correct")
    return exploded.select(
        *by,
        F.col("grade").cast("int").alias("grade"),
        n.cast("bigint").alias("n"),
        ok.cast("bigint").alias("n_correct"),
        F.when(n > 0, F.lit(100.0) * ok / n).otherwise(F.lit(0.0)).alias("accuracy_pct"),
        F.when(ok > 0, F.col("m.sum_right") / ok).otherwise(F.lit(0.0)).alias("conf_correct"),
        F.when(n - ok > 0, F.col("m.sum_wrong") / (n - ok)).otherwise(F.lit(0.0)).alias("conf_wrong"),
    )


# --------------------------------------------------------------------------- #
# Histograms
# --------------------------------------------------------------------------- #


def density_histogram(df: DataFrame, value_col: str, by: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width density histogram per group, empty bins included.

    Each group spans its own ``[min, max]`` (``v +- 0.5`` when constant); the last
    bin is closed. Group ranges come from a partial aggregate. Few groups' ranges are
    broadcast to the values, so that a large group's values stay where they are.
    """
    if bins < 1:
        raise ValueError("bins must be positive")
    v = F.col(value_col)
    values = df.where(v.isNotNull() & ~F.isnan(v)).select(*by, v.cast("double").alias("v"))
    stats = values.groupBy(*by).agg(F.min("v").alias("vmin"), F.max("v").alias("vmax"), F.count(F.lit(1)).alias("total"))
    same = F.col("vmin") == F.col("vmax")
    stats = stats.select(
        *by,
        "total",
        F.when(same, F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo"),
        F.when(same, F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    bin_of = F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int"), F.lit(bins - 1))
    counts = (
        values.join(checked_broadcast(stats.select(*by, "lo", "w"), MOST_GROUPS), list(by), "inner")
        .select(*by, bin_of.alias("bin"))
        .groupBy(*by, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = stats.select(*by, "total", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"),
        n.alias("n"),
        (n / (F.col("total") * F.col("w"))).alias("density"),
    )
