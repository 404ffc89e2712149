"""How far differences between models can be trusted: fair pairs, intervals and decision cutoffs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retigrade.functions import ordinal_count
from retigrade.operators import metrics as M
from retigrade.operators.scores import graded_scores
from retigrade.plans.common import KEY, SOURCE, TARGET, TARGET_SPLIT, Project, domain_predictions
from retigrade.plans.evaluation import qwk_retention
from retigrade.plans.training import SEED

K = 5


def compare_pairs(preds: DataFrame, k: int = K) -> DataFrame:
    """Per domain and pair of models, on the images that both have graded: who alone was right, and each one's QWK.

    An image's grades meet in one row, as many as there are models. Its pairs are counted at once by true grade and both
    predictions, so at most ``k`` cubed numbers per pair leave a task.
    """
    grades = preds.groupBy("domain", *KEY, "grade").agg(F.sort_array(F.collect_set(F.struct("model", "pred"))).alias("found"))
    later = lambda a, i: F.transform(F.slice("found", i + 2, F.size("found")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = grades.select("domain", "grade", F.explode(F.flatten(F.transform("found", later))).alias("pair"))
    pair = ["domain", "model_a", "model_b"]
    pairs = pairs.select("domain", "grade", F.col("pair.a.model").alias("model_a"), F.col("pair.b.model").alias("model_b"), F.col("pair.a.pred").alias("a"), F.col("pair.b.pred").alias("b"))
    cells = pairs.groupBy(*pair, "grade", "a", "b").agg(F.count("*").alias("n"))
    right = lambda own, other: F.coalesce(F.sum(F.when((F.col(own) == F.col("grade")) & (F.col(other) != F.col("grade")), F.col("n"))), F.lit(0))
    side = lambda pred: F.array(*[F.coalesce(F.sum(F.when((F.col("grade") == i) & (F.col(pred) == j), F.col("n"))), F.lit(0)) for i in range(k) for j in range(k)])
    out = cells.groupBy(*pair).agg(
        F.sum("n").alias("n_common"), right("a", "b").alias("n_only_a"), right("b", "a").alias("n_only_b"), side("a").alias("cells_a"), side("b").alias("cells_b")
    )
    for name in ("a", "b"):
        grid = M.Grid(k, f"cells_{name}")
        out = grid.finish(grid.prepare(out).withColumn(f"qwk_{name}", grid.qwk()))
    return out.select(*pair, "n_common", "n_only_a", "n_only_b", "qwk_a", "qwk_b")


def paired_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Every two models on just the images that both have scored, on the source's validation fold and on the target."""
    return compare_pairs(domain_predictions(Project(spark, root)))


# Decision cutoffs to choose from, in percent.
CUTOFFS = range(5, 100, 5)


def tune_cutoff(spark: SparkSession, root: str, source: str = SOURCE, target: str = TARGET, target_split: str = TARGET_SPLIT) -> DataFrame:
    """Per ordinal model the cutoff of highest QWK on the source, and what it and the usual 0.5 give on both domains.

    Cutoffs within 1e-9 of the highest tie; the one nearest 0.5 wins, then the lower.
    """
    project = Project(spark, root)
    graded = graded_scores(project.table("model_scores"), project.table("models"), project.manifest(), K)
    rows = domain_predictions(project, source, target, target_split, graded.where(F.col("n_outputs") == K - 1))
    tries = F.array(*[F.struct(F.lit(c).alias("percent"), ordinal_count("logits", K - 1, c / 100).alias("pred")) for c in CUTOFFS])
    tried = rows.select("model", "domain", "grade", F.explode(tries).alias("t")).select("model", "domain", "grade", "t.percent", "t.pred")
    per = M.prepared_cells(tried, ["model", "domain", "percent"], K).select("model", "domain", "percent", M.Grid(K).qwk().alias("qwk"))
    value = lambda domain: F.max(F.when(F.col("domain") == domain, F.col("qwk")))
    # One row per model and cutoff is left; a model's fit in an array.
    per = per.groupBy("model", "percent").agg(value("source").alias("source"), value("target").alias("target"))
    models = per.groupBy("model").agg(F.collect_list(F.struct("percent", "source", "target")).alias("tries"), F.max("source").alias("best")).where("best is not null")
    near = F.filter("tries", lambda t: t["source"] >= F.col("best") - 1e-9)
    chosen = F.array_min(F.transform(near, lambda t: F.struct(F.abs(t["percent"] - 50).alias("far"), t["percent"].alias("percent"), t["source"].alias("source"), t["target"].alias("target"))))
    usual = F.filter("tries", lambda t: t["percent"] == 50)[0]
    models = models.withColumn("chosen", chosen).withColumn("usual", usual)
    return models.select(
        "model", (F.col("chosen.percent") / F.lit(100.0)).alias("cutoff"), F.col("chosen.source").alias("source_qwk"), F.col("usual.source").alias("source_qwk_default"),
        F.col("chosen.target").alias("target_qwk"), F.col("usual.target").alias("target_qwk_default"),
    )


def _qwk(cells: np.ndarray, k: int) -> np.ndarray:
    """QWK of each row of confusion cells, on the labels that any row of the first axis shows; nan where undefined."""
    grids = cells.reshape(-1, k, k).astype(float)
    seen = np.flatnonzero(grids[0].sum(axis=0) + grids[0].sum(axis=1))
    grids = grids[1:][:, seen][:, :, seen]
    apart = np.subtract.outer(np.arange(len(seen)), np.arange(len(seen))) ** 2
    expected = np.einsum("ri,rj,ij->r", grids.sum(axis=2), grids.sum(axis=1), apart) / grids.sum(axis=(1, 2))
    return 1 - np.divide((grids * apart).sum(axis=(1, 2)), expected, out=np.full(len(grids), np.nan), where=expected > 0)


def _interval(source: Sequence[int], target: Sequence[int], seed: int, resamples: int, k: int) -> tuple[float | None, float | None]:
    """2.5% and 97.5% points of the retention over resamples.

    Drawing rows with replacement is drawing their cells by share, so the rows themselves aren't needed.
    """
    rng = np.random.default_rng(seed)
    found = []
    for cells in (np.asarray(source), np.asarray(target)):
        found.append(_qwk(np.vstack([cells, rng.multinomial(cells.sum(), cells / cells.sum(), resamples)]), k))
    with np.errstate(divide="ignore", invalid="ignore"):
        kept = 100 * found[1] / found[0]
    kept = kept[np.isfinite(kept)]
    return tuple(np.quantile(kept, [0.025, 0.975]).tolist()) if len(kept) else (None, None)


def retention_intervals(spark: SparkSession, root: str, resamples: int = 1000, seed: int = SEED) -> DataFrame:
    """Each model's QWK retention with the range that 95% of ``resamples`` redrawn image sets give."""
    cells = M.confusion_cells(domain_predictions(Project(spark, root)), ["model", "domain"], K)
    side = lambda domain: F.max(F.when(F.col("domain") == domain, F.col(M.CELLS))).alias(domain)
    both = cells.groupBy("model").agg(side("source"), side("target")).join(qwk_retention(spark, root).where("retention_pct is not null"), "model")
    both = both.select("model", "source", "target", "retention_pct", F.pmod(F.xxhash64(F.lit(seed), "model"), F.lit(2**31 - 1)).alias("seed"))

    def run(frames):
        for pdf in frames:
            ranges = [_interval(s, t, seed, resamples, K) for s, t, seed in zip(pdf["source"], pdf["target"], pdf["seed"])]
            sizes = {f"n_{d}": [int(sum(c)) for c in pdf[d]] for d in ("source", "target")}
            yield pd.DataFrame({"model": pdf["model"], **sizes, "retention_pct": pdf["retention_pct"], "low": [r[0] for r in ranges], "high": [r[1] for r in ranges]})

    return both.mapInPandas(run, "model string, n_source long, n_target long, retention_pct double, low double, high double")
