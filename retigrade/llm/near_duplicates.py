"""Group documents whose word shingles overlap, by a size-aware heavy-light set join.

Sets are equal, similar or neither; equal ones are merged first. Shingles are ordered from rare to
frequent. Two similar sets share their first common shingles near the front of both, so only a
prefix of each set is joined:

- a small ("light") set lists all pairs of its prefix, and joins small sets that share a pair;
- a large ("heavy") set lists its prefix shingles, and scans the lists of sets that share one.

The size that parts them is where the estimated cost of both ways is least. Members of a list are
compared by counts of their shingles over 256 bins, which bound the overlap from above; a breadth-first
search over the pairs that pass gives few links per list, however many copies it holds. In a long list
only members unlike its most central one are searched further. Links are verified on the whole texts. Where one fails,
another may still join the same parts: all sets of those parts meet in blocks, where exact overlaps are counted
and only the links that join parts leave a task, so no link between groups is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from retigrade.llm.batches import annotate, gather, most_frequent
from retigrade.llm.components import connected_components
from retigrade.llm.rows import ROW, number_rows, without
from retigrade.llm.words import as_signed, mix, shingles, slices, split_words
from retigrade.operators.common import checked_broadcast
from retigrade.session import ensure_checkpoint_dir

WORDS = 5

# Similar: 9 * overlap >= 4 * (size + size), which is a Jaccard similarity of 0.8 or more.
BINS = 256

# Shingles ordered by their count; all others are rarer and ordered by hash.
FREQUENT = 1 << 16

# Largest size that may be light: a prefix's pairs grow with its square.
MOST_LIGHT = 64

# Members of one list compared in one task; longer lists are cut into blocks.
BLOCK = 4096

# Lists (two numbers each) and documents to verify that are broadcast at most; more are joined by a shuffle.
BROADCAST_LISTS = 4_000_000
BROADCAST_PAIRS = 1_000_000

# Pairs of one document verified in one task.
PAIRS_TOGETHER = 64

# Shingles in a block of sets that are compared exactly.
BLOCK_SHINGLES = 4_000_000

# Sets above this size are always verified, as their bins could overflow.
OVERFLOW = 1 << 15

# Large sets would fill all bins alike, so those above this size also have finer ones: at least one for eight shingles.
COARSE = 2048


def frequent_shingles(docs: DataFrame, n: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and counts of the ``n`` most frequent shingles.

    Each task reports shingles it saw twice or more near each other. The counts only set the order
    of shingles, so missing a rare one, or those that tie for the last place, changes no result.
    """

    def run(batches):
        for (texts,) in batches:
            hashes, count = np.unique(shingles(split_words(texts), WORDS)[1], return_counts=True)
            own = count > 1
            yield pa.record_batch([pa.array(as_signed(hashes[own])), pa.array(count[own])], names=["shingle", "n"])

    counts = gather(docs, "text", run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = most_frequent(counts, n).toPandas()
    hashes, order = top["shingle"].to_numpy(np.int64).view(np.uint64), np.argsort(top["shingle"].to_numpy(np.int64).view(np.uint64))
    return hashes[order], top["n"].to_numpy(np.int64)[order]


SETS = StructType(
    [StructField(n, LongType()) for n in ("n_shingles", "key_a", "key_b", "scan")] + [StructField("prefix", ArrayType(LongType())), StructField("bins", BinaryType()), StructField("fine", BinaryType())]
)


def _least_overlap(size):
    """The overlap that a set of this size has at least with any similar set: four fifths, rounded up."""
    return (4 * size + 4) // 5


def summarise_sets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Size, fingerprint, prefix, bins and scan cost of each document's shingle set."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    def run(texts):
        row, hashes = shingles(split_words(texts), WORDS)
        known, counts = frequent.value
        n = np.bincount(row, minlength=len(texts))
        first = np.concatenate([[0], np.cumsum(n)])
        # Sums of hashes wrap around but do not depend on order.
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(h, dtype=np.uint64)]) for h in (hashes, mix(hashes))]
        keys = [as_signed(s[first[1:]] - s[first[:-1]]) for s in sums]
        count = np.ones(len(hashes), np.int64)
        if len(known):
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            count = np.where(known[at] == hashes, counts[at], 1)
        # Rows are sorted by hash, so a stable sort by count orders ties by hash.
        order = np.argsort(row * (int(count.max(initial=1)) + 1) + count, kind="stable")
        place = np.arange(len(hashes)) - np.repeat(first[:-1], n)
        length = np.where(n > 0, np.minimum(n - _least_overlap(n) + 2, n), 0)
        front = place < np.repeat(length, n)
        prefix = as_signed(hashes[order][front])
        scan = np.bincount(row[front], count[order][front], len(texts)).astype(np.int64)
        edges = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
        bins = np.bincount(row * BINS + (hashes % np.uint64(BINS)).astype(np.int64), minlength=len(texts) * BINS)
        bins = np.minimum(bins, 255).astype(np.uint8).reshape(-1, BINS)
        fine = [_fine_bins(hashes[a:b]) if b - a > COARSE else b"" for a, b in zip(first[:-1], first[1:])]
        return [n, *keys, scan, pa.ListArray.from_arrays(pa.array(edges), pa.array(prefix)), [b.tobytes() for b in bins], fine]

    return annotate(docs, "text", run, SETS, keep)


def _fine_bins(hashes: np.ndarray) -> bytes:
    """Counts over a power of two of bins, so that the bins of a larger set fold onto those of a smaller one."""
    bins = 1 << int(np.ceil(np.log2(len(hashes) / 8)))
    return np.minimum(np.bincount((hashes % np.uint64(bins)).astype(np.int64), minlength=bins), 255).astype(np.uint8).tobytes()


def _share_fine_bins(a: int, fine_a: bytes, b: int, fine_b: bytes) -> bool:
    """Whether large sets of sizes ``a`` and ``b`` may be similar by the most that their finer bins can share."""
    one, two = sorted((np.frombuffer(f, np.uint8) for f in (fine_a, fine_b)), key=len)
    return 9 * int(np.minimum(one, two.reshape(-1, len(one)).sum(axis=0)).sum()) >= 4 * (a + b)


def light_boundary(sets: DataFrame) -> int:
    """The size up to which listing pairs of prefix shingles costs less than scanning lists of single ones."""
    length = F.size("prefix")
    costs = sets.where(F.col("n_shingles").between(2, MOST_LIGHT)).groupBy("n_shingles").agg(
        F.sum(length * (length - 1) / 2).alias("pairs"), F.sum("scan").alias("scan")
    ).orderBy("n_shingles").collect()
    best, gain, total = 1, 0.0, 0.0
    for row in costs:
        total += row["scan"] - row["pairs"]
        if total > gain:
            best, gain = row["n_shingles"], total
    return best


def list_members(sets: DataFrame, boundary: int) -> DataFrame:
    """``list`` and ``node`` for the lists that can bring two similar sets together; of lists with the same members one stays.

    Of two similar sets, the smaller shares at least eight ninths of its shingles. So it holds their first common
    one nearer its front than the larger set must, and a list counts only if some member has it that near.
    """
    light = F.col("n_shingles") <= boundary
    # A light set close to the boundary can be similar to a heavy one, so it is on single lists too.
    single = F.col("n_shingles") * 5 > boundary * 4
    near = F.expr("n_shingles - (8 * n_shingles + 8) div 9 + 1")
    # 44 bits name a list. Two lists that share a name only cause more comparisons.
    entry = lambda value, place: F.struct(F.shiftrightunsigned(value, 20).alias("list"), (place < near).alias("near"))
    shorter = F.transform(F.slice("prefix", 1, F.greatest(F.size("prefix") - 1, F.lit(1))), entry)
    # The second common shingle may lie one place further back.
    pair = lambda a, i: F.transform(F.slice("prefix", i + 2, F.size("prefix")), lambda b, j: entry(F.xxhash64(a, b), i + j))
    none = F.expr("cast(array() as array<struct<list: bigint, near: boolean>>)")
    lists = F.concat(F.when(single, shorter).otherwise(none), F.when(light, F.flatten(F.transform("prefix", pair))).otherwise(none))
    posted = sets.where("n_shingles > 1").select("node", F.explode(lists).alias("entry")).select("node", "entry.*")
    # Most lists hold a single set, so only their names and counts are shuffled.
    met = posted.groupBy("list").agg(F.count("*").alias("n"), F.max("near").alias("near")).where("n > 1 and near").select("list", "n").checkpoint()
    rows = posted.drop("near").join(checked_broadcast(met, BROADCAST_LISTS), "list").checkpoint()
    alike = rows.groupBy("list", "n").agg(F.expr("bit_xor(xxhash64(node))").alias("members"))
    chosen = alike.groupBy("n", "members").agg(F.min("list").alias("list")).select("list").checkpoint()
    return rows.join(checked_broadcast(chosen, BROADCAST_LISTS), "list", "left_semi")


def _may_be_similar(a: np.ndarray, bins_a: np.ndarray, b: np.ndarray, bins_b: np.ndarray) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` may be similar, by sizes and the most that their bins can share."""
    fits = (5 * a >= 4 * b) & (5 * b >= 4 * a)
    return fits & ((9 * np.minimum(bins_a, bins_b).sum(axis=1, dtype=np.int64) >= 4 * (a + b)) | (np.maximum(a, b) > OVERFLOW))


def _passes(size: np.ndarray, bins: np.ndarray, fine: list[bytes], one: int, others: np.ndarray) -> np.ndarray:
    """Which ``others`` may be similar to ``one``."""
    a, b = size[one], size[others]
    fits = (5 * a >= 4 * b) & (5 * b >= 4 * a)
    fits[fits] = _may_be_similar(a, bins[one], b[fits], bins[others[fits]])
    if fine[one] and a <= OVERFLOW:
        for i in np.flatnonzero(fits & (b <= OVERFLOW)):
            fits[i] = not fine[others[i]] or _share_fine_bins(int(a), fine[one], int(b[i]), fine[others[i]])
    return fits


def _search(size: np.ndarray, bins: np.ndarray, fine: list[bytes]) -> list[tuple[int, int]]:
    """Pairs of members to verify: the edges of a breadth-first forest over pairs that pass."""
    found: list[tuple[int, int]] = []
    left = np.arange(len(size))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop(0)
            near = _passes(size, bins, fine, one, left)
            found += [(int(one), int(j)) for j in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return found


def _cut_long_lists(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of lists longer than a block, dealt to cells (``x``, ``y``), and pairs found on the way.

    The member on most lists is the pivot. Members that pass with it need no comparison with each other. Every other
    member meets all members of the list in some cell.
    """
    pivot = F.max_by(F.struct("node", "size", "bins"), F.struct("lists", "node")).alias("pivot")
    pivots = checked_broadcast(members.groupBy("list").agg(pivot), 100_000)
    rows = members.join(pivots, "list").select(*members.columns, *[F.col(f"pivot.{c}").alias(f"pivot_{c}") for c in ("node", "size", "bins")])

    def run(batches):
        for batch in batches:
            a, b = (batch.column(c).to_numpy() for c in ("pivot_size", "size"))
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS) for c in ("pivot_bins", "bins"))
            yield batch.append_column("apart", pa.array(~_may_be_similar(a, one, b, other)))

    marked = rows.mapInArrow(run, rows.withColumn("apart", F.lit(True)).schema)
    marked = marked.drop("pivot_size", "pivot_bins").checkpoint()
    found = marked.where("not apart and node <> pivot_node").select(F.least("node", "pivot_node").alias("a"), F.greatest("node", "pivot_node").alias("b"))
    rest = checked_broadcast(marked.where("apart").groupBy("list").agg(F.count("*").alias("n_apart")), 100_000)

    cells = _meeting_cells(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("n_apart") / BLOCK), F.col("apart"))
    dealt = marked.join(rest, "list").withColumn("cell", F.explode(cells))
    return dealt.select(*members.columns, "cell.x", "cell.y"), found


def _meeting_cells(columns: Column, rows: Column, apart: Column) -> Column:
    """Cells (``x``, ``y``) for a ``node`` so that each one that is ``apart`` meets every node in some cell."""
    own = lambda n, salt: F.pmod(F.xxhash64("node", F.lit(salt)), n).cast("int")
    cell = lambda x, y: F.struct(x.cast("int").alias("x"), y.cast("int").alias("y"))
    everyone = F.transform(F.sequence(F.lit(0).cast("bigint"), rows - 1), lambda y: cell(own(columns, 0), y))
    others = F.transform(F.sequence(F.lit(0).cast("bigint"), columns - 1), lambda x: cell(x, own(rows, 1)))
    return F.when(apart, F.array_union(everyone, others)).otherwise(everyone)


def candidate_links(members: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of nodes to verify, from rows of ``list``, ``n``, ``node``, ``size``, ``bins``, ``fine`` and ``lists`` (how many the node is on)."""
    spread = members.where(F.col("n") <= BLOCK).withColumn("x", F.lit(0)).withColumn("y", F.lit(0))
    found = None
    if not members.where(F.col("n") > BLOCK).isEmpty():
        dealt, found = _cut_long_lists(members.where(F.col("n") > BLOCK))
        spread = spread.unionByName(dealt)

    def compare(batch: pa.Table) -> list[tuple[int, int]]:
        node = batch.column("node").to_numpy()
        size = batch.column("size").to_numpy()
        bins = np.frombuffer(b"".join(batch.column("bins").to_pylist()), np.uint8).reshape(-1, BINS)
        fine = batch.column("fine").to_pylist()
        starts = np.flatnonzero(np.concatenate([[True], _changes(batch, ("list", "x", "y"))]))
        pairs = []
        for a, b in zip(starts, [*starts[1:], len(node)]):
            if b - a > 1:
                pairs += [(int(node[a + i]), int(node[a + j])) for i, j in _search(size[a:b], bins[a:b], fine[a:b])]
        return pairs

    def run(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            changes = np.flatnonzero(_changes(table, ("list", "x", "y")))
            # The last list may go on in the next batch.
            cut = int(changes[-1]) + 1 if len(changes) else 0
            rest = table.slice(cut)
            if cut:
                yield _pairs(compare(table.slice(0, cut)))
        if rest is not None and len(rest):
            yield _pairs(compare(rest))

    # The search starts from the member on most lists: an original is on more than its altered copies, as
    # their altered shingles are on none, and is closer to each copy than they are to each other.
    ordered = spread.repartition("list", "x", "y").sortWithinPartitions("list", "x", "y", F.col("lists").desc(), "node")
    pairs = ordered.mapInArrow(run, "a long, b long")
    return (pairs.union(found) if found else pairs).distinct()


def _changes(table: pa.Table, names: tuple[str, ...]) -> np.ndarray:
    """Whether each row but the first differs from the one before in the named columns."""
    changed = np.zeros(max(len(table) - 1, 0), bool)
    for name in names:
        values = table.column(name).to_numpy()
        changed |= values[1:] != values[:-1]
    return changed


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.sort(np.array(found, np.int64).reshape(-1, 2), axis=1)
    return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def verify(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``linked``: whether the shingles of both whole texts overlap enough.

    Each text is sent once for each of its pairs, but the text in most pairs once for many of them.
    """
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    ends = ends.join(sets.select("node", ROW), "node").checkpoint()
    side = lambda end: ends.select(F.col("node").alias(end), F.struct("degree", "node", ROW).alias(f"_{end}"))
    known = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", F.greatest("_a", "_b").alias("hub"), F.least("_a", "_b").alias("leaf"))
    group = F.pmod(F.xxhash64("leaf.node"), F.ceil(F.col("hub.degree") / PAIRS_TOGETHER)).alias("group")
    known = known.select("a", "b", F.col("hub.node").alias("hub"), group, F.col(f"hub.{ROW}").alias("hub_row"), F.col(f"leaf.{ROW}").alias("leaf_row")).checkpoint()
    texts = docs.select(ROW, F.col("text"))
    hubs = known.select("hub", "group", F.col("hub_row").alias(ROW)).distinct()
    hubs = texts.join(checked_broadcast(hubs, BROADCAST_PAIRS), ROW).select("hub", "group", F.col("text").alias("_one"))
    leaves = known.select("a", "b", "hub", "group", F.col("leaf_row").alias(ROW))
    leaves = texts.join(checked_broadcast(leaves, BROADCAST_PAIRS), ROW).select("a", "b", "hub", "group", F.col("text").alias("_two"))

    def run(one, two):
        (row_a, a), (row_b, b) = (shingles(split_words(t), WORDS) for t in (one, two))
        same = np.intersect1d(mix(a + mix(row_a.astype(np.uint64))), mix(b + mix(row_b.astype(np.uint64))), assume_unique=True, return_indices=True)[1]
        n = lambda row: np.bincount(row, minlength=len(one))
        return [9 * n(row_a[same]) >= 4 * (n(row_a) + n(row_b))]

    both = leaves.join(hubs.hint("merge"), ["hub", "group"])
    return annotate(both, "_one", run, StructType([StructField("linked", BooleanType())]), ["a", "b"], ["_two"])


def _join_parts(size: np.ndarray, part: np.ndarray, apart: np.ndarray, owner: np.ndarray, hashes: np.ndarray) -> list[tuple[int, int]]:
    """Links between sets of different parts, as many as it takes to join all parts that any link joins.

    ``owner`` and ``hashes`` list the sets' shingles. Every set that is ``apart`` is compared with all others at once, by
    the owners of its shingles.
    """
    order = np.argsort(hashes, kind="stable")
    shared, holders = hashes[order], owner[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(size)))])
    part, found = part.copy(), []
    for one in np.flatnonzero(apart):
        own = hashes[first[one] : first[one + 1]]
        begin, end = np.searchsorted(shared, own, "left"), np.searchsorted(shared, own, "right")
        length = end - begin
        at = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
        overlap = np.bincount(holders[at], minlength=len(size))
        near = np.flatnonzero((9 * overlap >= 4 * (size + size[one])) & (part != part[one]))
        for p in np.unique(part[near]):
            found.append((int(one), int(near[part[near] == p][0])))
            part[part == p] = part[one]
    return found


def links_between_parts(docs: DataFrame, sets: DataFrame, parts: DataFrame, failed: DataFrame) -> DataFrame:
    """Links (a, b) that join parts which a ``failed`` link would have joined.

    Parts that failed links connect make up a region. In it, the sets outside its largest part meet all others of like
    size, on their whole texts, in blocks of :data:`BLOCK_SHINGLES`.
    """
    part_of = lambda end: parts.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
    across = failed.join(part_of("a"), "a", "left").join(part_of("b"), "b", "left")
    across = across.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))
    regions = connected_components(across).select(F.col("node").alias("part"), F.col("root").alias("region")).checkpoint()
    nodes = sets.select("node", ROW, F.col("n_shingles").alias("size")).join(parts, "node", "left").withColumn("part", F.coalesce("root", "node")).drop("root")
    nodes = nodes.join(checked_broadcast(regions, BROADCAST_LISTS), "part").checkpoint()
    largest = nodes.groupBy("region", "part").agg(F.sum("size").alias("n")).groupBy("region").agg(F.max_by("part", F.struct("n", "part")).alias("largest"))
    # Similar sets differ in size by a quarter at most. A band spans a factor of 1.26 to the fourth; the least quarter
    # of the next band joins it.
    step = F.floor(F.log("size") / F.log(F.lit(1.26))).cast("int")
    band = F.floor(step / 4).cast("int")
    bands = F.when(step % 4 == 0, F.array(band, band - 1)).otherwise(F.array(band))
    placed = nodes.join(largest, "region").withColumn("apart", F.col("part") != F.col("largest")).withColumn("band", F.explode(bands))
    blocks = lambda shingles: F.ceil(F.sum(shingles) / BLOCK_SHINGLES)
    loads = placed.groupBy("region", "band").agg(blocks(F.col("size")).alias("columns"), blocks(F.when(F.col("apart"), F.col("size"))).alias("rows"))
    dealt = placed.join(loads.where("rows > 0"), ["region", "band"]).withColumn("cell", F.explode(_meeting_cells(F.col("columns"), F.col("rows"), F.col("apart"))))
    dealt = dealt.select("region", "band", "cell.x", "cell.y", "node", ROW, "part", "apart").checkpoint()
    texts = docs.select(ROW, "text").join(checked_broadcast(dealt, BROADCAST_PAIRS), ROW).drop(ROW)

    def run(table: pa.Table) -> pa.Table:
        owner, hashes, done = [], [], 0
        for batch in slices(table.to_batches(), "text"):
            row, found = shingles(split_words(batch.column("text")), WORDS)
            owner.append(row + done)
            hashes.append(found)
            done += batch.num_rows
        owner, hashes = np.concatenate(owner), np.concatenate(hashes)
        node, part, apart = (table.column(c).to_numpy() for c in ("node", "part", "apart"))
        links = _join_parts(np.bincount(owner, minlength=len(node)), part, apart, owner, hashes)
        return pa.Table.from_batches([_pairs([(int(node[i]), int(node[j])) for i, j in links])])

    return texts.groupBy("region", "band", "x", "y").applyInArrow(run, "a long, b long").distinct()


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """``keep`` with ``n_shingles``, ``component_id`` (smallest ``key`` reachable by links) and ``_row`` (a row number).

    Null and wordless texts are linked with nothing. Rows without a key take the smallest key of
    their group, or null. Repeated rows are equal texts and so in one group.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keep = keep or [key]
    docs = docs if key == ROW else number_rows(docs)
    rows = summarise_sets(docs, [*keep, ROW]).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    filled = rows.where("n_shingles > 0")
    first = filled.groupBy("key_a", "key_b").agg(F.min("_row").alias("node"), F.min(key).alias("id")).checkpoint()
    copies = filled.select("key_a", "key_b", "_row").join(first, ["key_a", "key_b"]).where("_row <> node").select("_row").checkpoint()
    sets = filled.join(checked_broadcast(copies, BROADCAST_LISTS), "_row", "left_anti").withColumnRenamed("_row", "node")
    named = sets.select("node", ROW, "n_shingles").checkpoint()
    details = sets.select("node", F.col("n_shingles").alias("size"), "bins", "fine")
    members = list_members(sets, light_boundary(sets)).checkpoint()
    details = details.join(members.groupBy("node").agg(F.count("*").alias("lists")), "node")

    pairs = candidate_links(members.join(details, "node")).checkpoint()
    tried = verify(docs, named, pairs).checkpoint()
    links = tried.where("linked").select("a", "b")
    parts = connected_components(links)
    failed = tried.where("not linked").select("a", "b")
    if not failed.isEmpty():
        links = links.union(links_between_parts(docs, named, parts, failed)).checkpoint()
        parts = connected_components(links)
    placed = first.join(parts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    placed = placed.join(smallest, "root").select("key_a", "key_b", "component_id")
    out = rows.drop("scan", "prefix", "bins", "fine").join(placed, ["key_a", "key_b"], "left")
    return out.select(*keep, "n_shingles", F.coalesce("component_id", F.col(key)).alias("component_id"), "_row")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with its columns unchanged; wordless texts all stay."""
    rows = number_rows(docs)
    grouped = group_near_duplicates(rows.select(ROW, "text"), ROW)
    return without(rows, grouped.where(F.col(ROW) != F.col("component_id")).select(ROW).checkpoint())
