"""Find credentials in text and tell live-looking ones from widely copied examples.

Candidates are found by their form. Their hashes are then counted over the whole corpus by distinct
repositories and owners: a key that several owners or many repositories hold is an example copied
from documentation, one that few hold looks live. Only column functions are used, and only texts with
a candidate leave the first pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retigrade.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Kind:
    """A form of credential: the group of ``pattern`` that holds the value, and its least length."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


# Always reported, in this order.
BASE_KINDS = (
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", r"[0-9a-f]{24,}"),
)

# Reported only if few owners and repositories hold the value: issued token formats, and private key blocks.
OWNED_KINDS = (
    Kind("issued", r"(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})"),
    Kind("private", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}"),
)

# A value held by more owners than this is a copied example.
MAX_OWNERS = 1

# So is one in more repositories than this, even if they all have one owner.
MAX_REPOSITORIES = 10

_SPAN = "array<struct<start:int,rank:int,end:int,hash:string>>"


def find_kind(text: Column, kind: Kind, rank: int) -> Column:
    """Spans of the leftmost matches that do not overlap, in code points.

    A match's place follows from the lengths of the matches and of the pieces between them.
    Matches with too short a value are dropped after matching, so they still use up their text.
    """
    pattern = F.lit(kind.pattern)
    parts = F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hits"),
        F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("values"),
        F.split(text, kind.pattern, -1).alias("gaps"),
    )

    def length(strings: Column) -> Column:
        return F.aggregate(strings, F.lit(0), lambda total, s: total + F.length(s))

    def spans(p: Column) -> Column:
        def span(hit: Column, i: Column) -> Column:
            start = length(F.slice(p["gaps"], 1, i + 1)) + length(F.slice(p["hits"], 1, i))
            value = F.element_at(p["values"], i + 1)
            return F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(hit)).alias("end"), value.alias("hash"))

        long_enough = F.filter(F.transform(p["hits"], span), lambda s: F.length(s["hash"]) >= kind.least)
        return F.transform(long_enough, lambda s: s.withField("hash", F.sha2(s["hash"], 256)))

    # Wrapped in a one-element array so that the pieces are computed once per text.
    found = F.element_at(F.transform(F.array(parts), spans), 1)
    return F.when(text.rlike(kind.pattern), found).otherwise(F.expr(f"cast(array() as {_SPAN})")).cast(_SPAN)


def find_candidates(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and ``base`` and ``owned`` spans of each document; null texts have none."""
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[find_kind(text, k, i) for i, k in enumerate(BASE_KINDS)])
    owned = F.concat(*[find_kind(text, k, i) for i, k in enumerate(OWNED_KINDS, len(BASE_KINDS))])
    return docs.select(*keep, F.sort_array(base).alias("base"), owned.alias("owned"))


def count_owners(candidates: DataFrame) -> DataFrame:
    """Per ``hash``: distinct ``repositories`` and ``owners`` that hold it.

    ``candidates`` has ``hash``, ``repository`` and ``owner``. Counting step by step keeps each
    aggregate combinable before its shuffle, however widely one value is copied.
    """
    per_repository = candidates.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
    per_owner = per_repository.groupBy("hash", "owner").agg(F.sum("one").alias("repositories"))
    return per_owner.groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in BASE_KINDS + OWNED_KINDS])
    one = lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])
    return F.array_join(F.transform(spans, one), ",")


def scan_secrets(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source", max_owners: int = MAX_OWNERS, keep: list[str] | None = None, max_repositories: int = MAX_REPOSITORIES
) -> DataFrame:
    """``keep`` (default: the repository and owner) with each document's secrets.

    ``base`` holds the spans of the base kinds and ``spans`` all reported ones, by start and
    kind; ``n_live`` and ``n_example`` count reported values by who holds them. A null owner is one owner.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keep = keep or [repository, owner]
    own = docs.select("text", *keep, F.col(repository).alias("_repository"), F.col(owner).alias("_owner"))
    # Written once, so that the row numbers stay the same for both uses.
    found = find_candidates(own, [*keep, "_repository", "_owner"]).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    each = found.select("_row", F.col("_repository").alias("repository"), F.col("_owner").alias("owner"), F.explode(F.concat("base", "owned")).alias("span"))
    each = each.withColumn("hash", F.col("span.hash"))
    judged = each.join(count_owners(each), "hash").withColumn("live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
    reported = judged.where(F.col("live") | (F.col("span.rank") < len(BASE_KINDS)))
    spans = reported.groupBy("_row").agg(
        F.sort_array(F.collect_list("span")).alias("spans"),
        F.count_distinct(F.when(F.col("live"), F.col("hash"))).alias("n_live"),
        F.count_distinct(F.when(~F.col("live"), F.col("hash"))).alias("n_example"),
    )
    none = F.expr(f"cast(array() as {_SPAN})")
    return found.join(spans, "_row", "left").select(
        *keep, "base", F.coalesce("spans", none).alias("spans"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_example")]
    )
