"""Groups of documents whose word shingles are nearly the same.

Shingles are hashed into groups, and the group counts of a document are a
point. Two documents share at most the sum of the smaller of their two counts
in every group, so a tree of boxes over the points rules out most pairs
without looking at a shingle; what survives is verified exactly.

All documents in one tree would make every task see everything. Links with a
Jaccard similarity of t share a shingle among the rarest 1 - t of each
document's, so one small tree is built for the documents that share such a
shingle, and only what those trees connect is verified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopekit.llm.components import connected_components
from slopekit.llm.tables import groups_for, join_each, settled
from slopekit.llm.words import Alphabet, slices, text_words

SHINGLE = 5
#: Similarity from which two documents are linked, in hundredths.
PERCENT = 80
#: Groups of a tree's points. Long documents are counted in more groups, about one for 8 shingles.
GROUPS = 128
#: Shingles in a larger share of the documents are ranked as common.
COMMON = 0.002
COMMON_KEPT = 500_000
BUCKET_BYTES = 16 << 20
#: Documents with one rare shingle, and shingles of documents compared exactly, that one task takes at once.
CELL_DOCS = 20_000
BLOCK_SHINGLES = 4_000_000
#: Documents whose profiles are held before they are passed on.
PROFILED = 1000
REACH = 1 - PERCENT / 100
LEAF = 32


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted by hash; letters A to Z count as lower case."""
    alphabet = Alphabet.of(lower=True)
    for lo, hi in slices(texts):
        owner, hashes = text_words(texts[lo:hi], alphabet).shingles(SHINGLE)
        cuts = np.searchsorted(owner, np.arange(hi - lo + 1))
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield np.unique(hashes[a:b])


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each group, for as many groups as the document's size asks for."""
    groups = max(GROUPS, 1 << (len(shingles) // 8).bit_length())
    return np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(np.uint16)


def folded(counts: np.ndarray, groups: int) -> np.ndarray:
    """The same counts in fewer groups."""
    return counts.reshape(-1, groups).sum(axis=0, dtype=np.int64)


def finely(counts: list[np.ndarray], sizes: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Check one point against others in as many groups as both have."""

    def check(point: int, others: np.ndarray) -> np.ndarray:
        own, fits = counts[point], np.ones(len(others), bool)
        for i, other in enumerate(others.tolist()):
            groups = min(len(own), len(counts[other]))
            if groups > GROUPS:
                shared = np.minimum(folded(own, groups), folded(counts[other], groups)).sum()
                fits[i] = shared * (100 + PERCENT) >= PERCENT * int(sizes[point] + sizes[other])
        return fits

    return check


class CountTree:
    """Boxes over group-count points: leaves of similar size under nodes of leaves."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self.order = np.lexsort((points.argmax(axis=1), sizes))
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.open = np.ones(len(sizes), bool)
        self.place = np.empty(len(sizes), np.int64)
        self.place[self.order] = np.arange(len(sizes))
        self.levels = [(self.points, self.sizes, self.sizes)]
        while len(self.levels[-1][0]) > LEAF:
            high, least, most = self.levels[-1]
            cuts = np.arange(0, len(high), LEAF)
            self.levels.append(
                (np.maximum.reduceat(high, cuts), np.minimum.reduceat(least, cuts), np.maximum.reduceat(most, cuts))
            )

    def take(self, point: int) -> None:
        """Leave a point out of all later answers."""
        self.open[self.place[point]] = False

    def near(self, point: int) -> np.ndarray:
        """Open points that may be similar enough to this one."""
        own, size = self.points[self.place[point]], int(self.sizes[self.place[point]])
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            high, least, most = (x[at] for x in self.levels[depth])
            # An overlap of t / (1 + t) times both sizes makes a Jaccard similarity of t.
            shared = np.minimum(high, own).sum(axis=1, dtype=np.int64)
            fits = (shared * (100 + PERCENT) >= PERCENT * (size + least)) & (100 * most >= PERCENT * size)
            at = at[fits & (PERCENT * least <= 100 * size)]
            if depth:
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at[self.open[at]]]


def _connect(tree: CountTree, *checks: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each point, the first point of its component of neighbours that pass the checks."""
    root = np.full(len(tree.order), -1)
    for first in range(len(root)):
        if root[first] >= 0:
            continue
        root[first], queue = first, [first]
        tree.take(first)
        while queue:
            point = queue.pop()
            found = tree.near(point)
            for check in checks:
                found = found[check(point, found)] if len(found) else found
            for other in found.tolist():
                root[other] = first
                tree.take(other)
                queue.append(other)
    return root


def _frequent(least_share: float) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = np.concatenate([*shingle_sets(batch["text"]), np.empty(0, np.uint64)])
            shingles.sort()
            first = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]][: len(shingles)])
            times = np.diff(np.r_[first, len(shingles)])
            often = times >= max(3, least_share * batch.num_rows / 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[first[often]].view(np.int64)), pa.array(times[often])], names=["shingle", "n"]
            )

    return count


def _profile(common: np.ndarray, rare: bool) -> Callable:
    """Sizes and digests of documents; with ``rare`` also their points and rarest shingles."""
    names = ["id", "n", "digest", "counts", "rarest"] if rare else ["id", "n", "digest"]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, PROFILED) for b in batches for at in range(0, b.num_rows, PROFILED)):
            rows: dict[str, list] = {n: [] for n in names[1:]}
            for shingles in shingle_sets(batch["text"]):
                n = len(shingles)
                rows["n"].append(n)
                spread = np.cumsum(shingles * np.uint64(0x9E3779B97F4A7C15) ^ (shingles >> np.uint64(29)), dtype=np.uint64)
                rows["digest"].append(np.array([shingles.sum(dtype=np.uint64), spread[-1]]).tobytes() if n else None)
                if rare:
                    rows["counts"].append(group_counts(shingles).tobytes())
                    known = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles if len(common) else None
                    ranked = shingles if known is None else np.concatenate([shingles[~known], shingles[known]])
                    rows["rarest"].append(ranked[: n - -(-PERCENT * n // 100) + 1].tobytes() if n else b"")
            kinds = {"n": pa.int64(), "digest": pa.binary(), "counts": pa.binary(), "rarest": pa.binary()}
            yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(v, kinds[k]) for k, v in rows.items())], names=names)

    return profile


def _deal(buckets: int, hot: np.ndarray) -> Callable:
    """Send each document's rare shingles to the buckets of their hash range, the hot ones to all buckets in turn."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.frombuffer(x.as_py(), np.uint64) for x in batch["rarest"]]
            shingles = np.concatenate([*parts, np.empty(0, np.uint64)])
            ids = np.repeat(batch["id"].to_numpy(), [len(p) for p in parts])
            mixed = np.where(np.isin(shingles, hot), ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15), shingles)
            bucket = ((mixed >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            order = np.lexsort((ids, bucket))
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = []
            for b in np.flatnonzero(np.diff(cuts)):
                part = order[cuts[b] : cuts[b + 1]]
                docs, sizes = np.unique(ids[part], return_counts=True)
                rows.append((int(b), shingles[part].tobytes(), docs.tobytes(), sizes.astype(np.uint32).tobytes()))
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["bucket", "shingles", "docs", "sizes"]
            )

    return deal


def _cells(hot: np.ndarray) -> Callable:
    """The distinct sets of documents that share a rare shingle, a row for each document in each.

    A cell is ``large`` if it is too much for one task. That of a hot shingle,
    whose documents are in many buckets, is named after the shingle.
    """

    def cells_of(sent: pa.Table) -> pa.Table:
        shingles = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in sent["shingles"]])
        ids = np.concatenate(
            [np.repeat(np.frombuffer(d.as_py(), np.int64), np.frombuffer(n.as_py(), np.uint32)) for d, n in zip(sent["docs"], sent["sizes"], strict=True)]
        )
        order = np.lexsort((ids, shingles))
        shingles, ids = shingles[order], ids[order]
        cuts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1], True])
        spread = np.isin(shingles[cuts[:-1]], hot)
        cells: dict[int, tuple[bool, np.ndarray]] = {}
        for at in np.flatnonzero((np.diff(cuts) > 1) | spread):
            members = ids[cuts[at] : cuts[at + 1]]
            mark = members.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            name = int((mark ^ (mark >> np.uint64(31))).sum(dtype=np.uint64).view(np.int64)) ^ len(members)
            if spread[at]:
                name = int(shingles[cuts[at]].view(np.int64))
            cells[name] = (bool(spread[at]) or len(members) > CELL_DOCS, members)
        lengths = [len(m) for _, m in cells.values()]
        return pa.table({
            "cell": np.repeat(np.array(list(cells), np.int64), lengths),
            "id": np.concatenate([*(m for _, m in cells.values()), np.empty(0, np.int64)]),
            "large": np.repeat(np.array([x for x, _ in cells.values()], bool), lengths),
        })

    return cells_of


def _candidates(cells: pa.Table) -> pa.Table:
    """Links that connect what the trees of these cells can't rule out."""
    order = np.lexsort((cells["id"].to_numpy(), cells["cell"].to_numpy()))
    cells = cells.take(pa.array(order))
    names, ids, sizes = (cells[c].to_numpy() for c in ("cell", "id", "n"))
    counts = [np.frombuffer(c, np.uint16) for c in cells["counts"].to_pylist()]
    points = np.array([folded(c, GROUPS) for c in counts])
    cuts = np.flatnonzero(np.r_[True, names[1:] != names[:-1], True])
    left, right = [], []
    for a, b in zip(cuts, cuts[1:], strict=False):
        root = _connect(CountTree(points[a:b], sizes[a:b]), finely(counts[a:b], sizes[a:b]))
        linked = np.flatnonzero(root != np.arange(b - a))
        left.append(ids[a:b][linked])
        right.append(ids[a:b][root[linked]])
    return pa.table({"a": np.concatenate([*left, np.empty(0, np.int64)]), "b": np.concatenate([*right, np.empty(0, np.int64)])})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distance of each text to the first text of its group."""
    for batch in batches:
        far = []
        for own, first in zip(shingle_sets(batch["text"]), shingle_sets(batch["first_text"]), strict=True):
            shared = len(np.intersect1d(own, first, assume_unique=True))
            far.append((len(own) + len(first) - 2 * shared) / (len(own) + len(first) - shared))
        yield pa.RecordBatch.from_arrays([batch["first"], batch["id"], pa.array(far, pa.float64())], names=["first", "id", "far"])


def _verify(docs: pa.Table) -> pa.Table:
    """Exact links that connect the similar documents of one group."""
    docs = docs.sort_by("id")
    ids = docs["id"].to_numpy()
    sets = [s for chunk in [docs["text"].combine_chunks()] for s in shingle_sets(chunk)]
    sizes = np.array([len(s) for s in sets])
    names, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    cuts = np.r_[0, np.cumsum(sizes)]
    held = np.zeros(len(names), bool)

    def similar(point: int, others: np.ndarray) -> np.ndarray:
        own = tokens[cuts[point] : cuts[point + 1]]
        held[own] = True
        shared = np.array([np.count_nonzero(held[tokens[cuts[o] : cuts[o + 1]]]) for o in others.tolist()])
        held[own] = False
        return 100 * shared >= PERCENT * (sizes[point] + sizes[others] - shared)

    counts = [group_counts(s) for s in sets]
    root = _connect(CountTree(np.array([folded(c, GROUPS) for c in counts]), sizes), finely(counts, sizes), similar)
    linked = np.flatnonzero(root != np.arange(len(ids)))
    return pa.table({"a": ids[linked], "b": ids[root[linked]]})


def _led(groups: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare the documents of each ``cell`` with its first one.

    Returns the exact links ``a, b`` found and the documents ``cell, id,
    similar`` whose other links are still open: those not similar to the first,
    and similar ones that could reach them, Jaccard distance being a metric.
    """
    total = groups.count()
    firsts = groups.groupBy("cell").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    led = settled(join_each(groups, firsts, "cell", total).where("id != first"))
    named = texts.select(F.col("id").alias("first"), F.col("text").alias("first_text"))
    pairs = led.select("id", "first").distinct().join(texts, "id").join(named, "first")
    far = settled(pairs.mapInArrow(_compare, "first bigint, id bigint, far double"))
    similar = F.col("far") <= REACH + 1e-12
    led = led.join(far, ["first", "id"]).select("cell", "id", "far", similar.alias("similar"))
    nearest = led.groupBy("cell").agg(F.min(F.when(~F.col("similar"), F.col("far"))).alias("nearest"), F.count("*").alias("n"))
    rest = join_each(led, nearest.where(F.col("nearest").isNotNull()), "cell", total)
    rest = rest.where(~F.col("similar") | (F.col("far") >= F.col("nearest") - REACH - 1e-9))
    return far.where(similar).select(F.col("id").alias("a"), F.col("first").alias("b")), settled(rest.select("cell", "id", "similar"))


def _blocks(rest: DataFrame, sizes: DataFrame) -> DataFrame:
    """Cut what is open in each cell into parts of bounded size, ``part, id``.

    Every document not similar to the first meets all others in some part.
    Similar ones are linked already, so two of them need not meet.
    """
    rest = rest.join(sizes.select("id", "n"), "id").withColumnRenamed("n", "weight")
    blocks = [
        F.greatest(F.lit(1), F.ceil(F.sum(F.when(F.col("similar") == kind, F.col("weight"))) / BLOCK_SHINGLES)).cast("int").alias(name)
        for kind, name in ((False, "others"), (True, "linked"))
    ]
    whole = (F.sum("weight") <= BLOCK_SHINGLES).alias("whole")
    cut = join_each(rest, rest.groupBy("cell").agg(*blocks, whole, F.count("*").alias("n")), "cell", rest.count())
    own = F.pmod(F.xxhash64("id"), F.when(F.col("similar"), F.col("linked")).otherwise(F.col("others"))).cast("int")
    others, linked = (F.sequence(F.lit(0), F.col(c) - 1) for c in ("others", "linked"))
    among = F.transform(others, lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j")))
    across = F.transform(linked, lambda k: F.struct(own.alias("i"), (-1 - k).alias("j")))
    joined = F.transform(others, lambda i: F.struct(i.alias("i"), (-1 - own).alias("j")))
    one = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    places = F.when(F.col("whole"), one).when(F.col("similar"), joined).otherwise(F.concat(among, across))
    return cut.select("cell", "id", F.explode(places).alias("p")).select(F.xxhash64("cell", "p.i", "p.j").alias("part"), "id")


def near_duplicates(df: DataFrame, text: str, key: str) -> DataFrame:
    """Group documents by links of Jaccard similarity 0.8 or more between their 5-word shingles.

    Words lie between ASCII white space, A to Z count as lower case, and a text
    of fewer than five words is one shingle as a whole. Texts without words and
    null texts are linked with nothing. ``key`` holds integers; a null key is
    never linked. No link is lost, but copies are not expanded into pairs:

    1. documents with equal shingles are represented by the smallest key;
    2. representatives that share a rare shingle meet in a cell, where a tree
       over their group counts rules out what can't be similar;
    3. each remaining component is compared with its first document, and only
       where some are not similar to it are the others compared exactly.

    Cells too large for one task are compared with their first document before
    the tree, and whatever is left of a cell or component is cut into blocks
    that meet pair by pair, so no task grows with a group of near copies.

    Returns ``key, n_shingles, component_id``, the smallest key reachable by links.
    """
    source = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    keyed = source.where(F.col("id").isNotNull())
    rows = max(1, keyed.count())
    often = keyed.select("text").mapInArrow(_frequent(COMMON), "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    often = often.where(F.col("n") >= COMMON * rows).orderBy(F.desc("n"), "shingle").limit(COMMON_KEPT).toArrow()
    shingles = often["shingle"].to_numpy().view(np.uint64)
    common, hot = np.sort(shingles), np.sort(shingles[often["n"].to_numpy() > CELL_DOCS])

    profiles = keyed.mapInArrow(_profile(common, True), "id bigint, n bigint, digest binary, counts binary, rarest binary")
    classes = profiles.where("n > 0").groupBy("digest").agg(F.min(F.struct("id", "n", "counts", "rarest")).alias("r"))
    classes = settled(classes.select("digest", "r.*"))
    buckets = groups_for(keyed, "text", BUCKET_BYTES)
    dealt = classes.select("id", "rarest").mapInArrow(_deal(buckets, hot), "bucket int, shingles binary, docs binary, sizes binary")
    cells = settled(dealt.groupBy("bucket").applyInArrow(_cells(hot), "cell bigint, id bigint, large boolean").distinct())
    small, known = cells.where("not large").select("cell", "id"), None
    large = cells.where("large").select("cell", "id")
    if not large.isEmpty():
        known, rest = _led(large, settled(keyed.join(large.select("id").distinct(), "id").dropDuplicates(["id"])))
        small = small.unionByName(_blocks(rest, classes).withColumnRenamed("part", "cell"))
    points = small.join(classes.select("id", "n", "counts"), "id")
    candidates = points.groupBy(F.pmod("cell", F.lit(max(16, buckets))).alias("task")).applyInArrow(_candidates, "a bigint, b bigint")
    coarse = connected_components(candidates.unionByName(known) if known else candidates, "a", "b")

    texts = settled(keyed.join(coarse.select(F.col("node").alias("id")), "id").dropDuplicates(["id"]))
    links, rest = _led(coarse.select(F.col("component").alias("cell"), F.col("node").alias("id")), texts)
    exact = _blocks(rest, classes).join(texts, "id").groupBy("part").applyInArrow(_verify, "a bigint, b bigint")
    links = links.unionByName(exact)
    found = connected_components(links, "a", "b")

    members = source.mapInArrow(_profile(common, False), "id bigint, n bigint, digest binary")
    named = classes.select("digest", F.col("id").alias("first")).join(found, F.col("first") == F.col("node"), "left")
    named = named.select("digest", F.coalesce("component", "first").alias("component"))
    return members.join(named, "digest", "left").select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )
