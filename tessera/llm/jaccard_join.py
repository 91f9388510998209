"""Link texts whose sets of word shingles overlap, by count vectors in R-trees.

A set's shingles are hashed into groups; the group counts are its point. Two sets share
at most the sum of the smaller counts, which rules most pairs out; the rest are compared
shingle by shingle. One tree over all texts can't be split between machines, so the texts
are first dealt into regions that every linked pair must share, and each region has a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.components import connected_components
from tessera.llm.words import mix, shingle_sets
from tessera.session import checkpoint_dir

GROUPS = 64  # dimensions of a count vector
_LEAF = 16  # children of a tree node
_REGION = 2048  # sets compared by one tree
_SIEVE_BITS = 1 << 24
_STEP = 500  # texts shingled at a time
_SHORT = 2  # bytes of a shingle compared first
_U = np.uint64
_SKETCH = pa.struct([("n", pa.int64()), ("set_id", pa.int64()), ("point", pa.binary()), ("odd", pa.binary()),
                     ("regions", pa.list_(pa.int64()))])


def region_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of which two sets have one in common if their similarity is 0.8 or more.

    Similar sets of a and b shingles differ in at most (a + b) / 9. Dealt into more parts
    than that by hash, some parts are alike in both. With D the most differences that any
    partner of this set can have, its D + 1 fullest parts must include such a part: at
    least (parts - D) parts are alike, and in either set at most (parts - D - 1) are left
    out, the emptiest. The number of parts doubles with the size of the set; a set whose
    partners may fall into the next size class has keys in both.
    """
    n = len(shingles)
    keys = []
    for level in {n.bit_length(), (n * 5 // 4).bit_length()} if n else ():
        parts = (1 << level) // 4 + 2
        largest = min(n * 5 // 4, (1 << level) - 1)
        edge = np.searchsorted(shingles, np.linspace(0, 2.0 ** 64, parts, endpoint=False).astype(np.uint64))
        edge = np.append(edge, n)
        total = np.append(_U(0), np.cumsum(mix(shingles)))
        number = np.arange(parts, dtype=np.uint64)
        key = mix(total[edge[1:]] - total[edge[:-1]] + mix(number + _U(level << 40)))
        keep = min(parts, (n + largest) // 9 + 1)
        keys.append(key[np.lexsort((key, -np.diff(edge)))[:keep]])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def set_number(shingles: np.ndarray) -> int:
    """The set_id of a shingle set: equal sets have equal ids."""
    return int(mix(np.sum(mix(shingles), keepdims=True) + _U(len(shingles))).view(np.int64)[0])


def odd_bits(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of the places that an odd number of shingles hash to, 4 to 8 bits a shingle.

    A shingle that two sets share changes both bitmaps alike, so the bits in which they
    differ are at most the shingles that only one of the sets has.
    """
    size = max(64, 1 << (4 * len(shingles) - 1).bit_length()) if len(shingles) else 64
    place = ((shingles >> _U(6)) & _U(size - 1)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=size) & 1).astype(np.uint8))


def sketch(text: Column, doc_id: Column) -> Column:
    """Struct of a text's shingle set: n, set_id (equal sets, equal ids), point, odd (its bitmap), regions.

    Of equal sets that one task meets, only the first with an id gets regions: copies need
    no search, and rows without an id have no links.
    """
    @arrow_udf("struct<n:bigint,set_id:bigint,point:binary,odd:binary,regions:array<bigint>>")
    def make(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        seen: set[int] = set()
        for batch, named in batches:
            rows = []
            for i in range(0, len(batch), _STEP):
                for s, has_id in zip(shingle_sets(batch.slice(i, _STEP)), named.slice(i, _STEP).to_pylist(), strict=True):
                    set_id = set_number(s)
                    known = set_id in seen or not len(s) or not has_id
                    if has_id and len(seen) < 1_000_000:
                        seen.add(set_id)
                    point = np.bincount((s & _U(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
                    rows.append((len(s), set_id, None if known else point.astype(np.uint8 if point.max() < 256 else "<u4").tobytes(),
                                 None if known else odd_bits(s).tobytes(), None if known else region_keys(s).view(np.int64)))
            yield pa.array([dict(zip(_SKETCH.names, r, strict=True)) for r in rows], _SKETCH)

    return make(text, doc_id.isNotNull())


class CountTree:
    """An R-tree over count vectors: each node knows its children's largest counts and smallest size."""

    def __init__(self, points: np.ndarray):
        size = points.sum(1)
        self.order = np.lexsort((*points.T[:4], size))
        self.levels = [(points[self.order], size[self.order])]
        while len(self.levels[-1][0]) > _LEAF:
            top, low = self.levels[-1]
            at = np.arange(0, len(top), _LEAF)
            self.levels.append((np.maximum.reduceat(top, at), np.minimum.reduceat(low, at)))

    def search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (query, entry) whose summed smaller counts reach 4/9 of both sizes, the least
        overlap of sets with similarity 0.8."""
        size = points.sum(1)
        top = len(self.levels[-1][0])
        query, node = np.repeat(np.arange(len(points)), top), np.tile(np.arange(top), len(points))
        for depth in range(len(self.levels) - 1, -1, -1):
            most, least = self.levels[depth]
            keep = [np.zeros(0, np.int64)]
            for i in range(0, len(query), 1 << 15):
                q, e = query[i:i + (1 << 15)], node[i:i + (1 << 15)]
                keep.append(i + np.flatnonzero(9 * np.minimum(points[q], most[e]).sum(1) >= 4 * (size[q] + least[e])))
            query, node = query[k := np.concatenate(keep)], node[k]
            if depth:
                below = len(self.levels[depth - 1][0])
                node = (node[:, None] * _LEAF + np.arange(_LEAF)).ravel()
                query = np.repeat(query, _LEAF)[inside := node < below]
                node = node[inside]
        return query, self.order[node]


def _joined(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with their ``shingles`` as set_a and set_b."""
    return pairs.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("set_b")), "b") \
        .join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("set_a")), "a") \
        .select("a", "b", "set_a", "set_b")


def _compared(pairs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """The pairs (a, b) whose similarity may be 0.8 or more by ``width`` bytes of each shingle."""
    def match(x: pa.Scalar, y: pa.Scalar) -> bool:
        raw = np.frombuffer(x.as_py() + y.as_py(), np.uint8).reshape(-1, width)
        both = np.zeros((len(raw), 8), np.uint8)
        both[:, :width] = raw
        both = np.sort(both.view("<u8").ravel())
        return 9 * np.count_nonzero(both[1:] == both[:-1]) >= 4 * len(both)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [match(x, y) for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _joined(pairs, sets).mapInArrow(run, "a long, b long")


def _verified(pairs: DataFrame, short: DataFrame, docs: DataFrame, reps: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets have a similarity of 0.8 or more.

    A few bytes of each shingle are compared first (``short``): a shared shingle shares them too,
    so this drops no similar pair. Whole shingles are made from the texts again for the pairs left.
    """
    likely = _compared(pairs, short, _SHORT).checkpoint()
    ends = likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    return _compared(likely, _sets_of(docs, reps.join(ends, "set_id", "left_semi"), 8), 8)


def _sets_of(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(set_id, shingles) of at least the texts with a ``wanted`` doc_id, read again;
    ``width`` bytes of each shingle.

    A bitmap of fixed size (2 MB, fetched by one job) lets most other texts pass unread. Sets
    are told apart by their own shingles, so several texts may share a doc_id.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_SIEVE_BITS))
    sieve = np.zeros(_SIEVE_BITS // 8, np.uint8)
    for r in wanted.groupBy(F.floor(place / 32768).alias("k")).agg(
            F.bitmap_construct_agg(place % 32768).alias("bits")).collect():
        sieve[r.k * 4096:(r.k + 1) * 4096] = np.frombuffer(r.bits, np.uint8)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("place").to_numpy()
            chosen = np.flatnonzero(sieve[at >> 3] >> (at & 7).astype(np.uint8) & 1)
            for i in range(0, len(chosen), _STEP):
                sets = [s for s in shingle_sets(batch.column("text").take(pa.array(chosen[i:i + _STEP]))) if len(s)]
                yield pa.RecordBatch.from_pydict({
                    "set_id": pa.array([set_number(s) for s in sets], pa.int64()),
                    "shingles": pa.array([s.view(np.uint8).reshape(-1, 8)[:, :width].tobytes() for s in sets], pa.binary())})

    return docs.where("doc_id IS NOT NULL").select(place.alias("place"), "text") \
        .mapInArrow(shingle, "set_id long, shingles binary").dropDuplicates(["set_id"])


def _close(size: np.ndarray, odd: list[bytes], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which pairs (x, y) differ in so few bits that their similarity may be 0.8 or more."""
    width = np.array([len(o) for o in odd])
    common = np.minimum(width[x], width[y])
    close = np.zeros(len(x), bool)
    for w in np.unique(common).tolist():
        at = np.flatnonzero(common == w)
        ends, place = np.unique(np.concatenate([x[at], y[at]]), return_inverse=True)
        # a longer bitmap is folded to the shorter one's length
        bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(odd[e], np.uint64).reshape(-1, w // 8)) for e in ends])
        for i in range(0, len(at), step := max(1, (1 << 22) // w)):
            part = at[i:i + step]
            differ = np.bitwise_count(bits[place[i:i + len(part)]] ^ bits[place[len(at) + i:len(at) + i + len(part)]])
            close[part] = 9 * differ.sum(1, dtype=np.int64) <= size[x[part]] + size[y[part]]
    return close


def _reached(count: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the smallest that the pairs (x, y) connect it with."""
    lowest = np.arange(count)
    while len(x):
        a, b = lowest[x], lowest[y]
        np.minimum.at(lowest, np.maximum(a, b), np.minimum(a, b))
        while (lowest != lowest[lowest]).any():
            lowest = lowest[lowest]
        apart = lowest[x] != lowest[y]
        x, y = x[apart], y[apart]
    return lowest


def _linked(part: np.ndarray, shingles: list[bytes], x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs (x, y) with a similarity of 0.8 or more, enough to connect all parts that they connect."""
    part, links = part.copy(), []
    for i in range(0, len(x), 4096):
        p, q = x[i:i + 4096], y[i:i + 4096]
        apart = part[p] != part[q]
        for a, b in zip(p[apart].tolist(), q[apart].tolist(), strict=True):
            if part[a] != part[b]:
                both = np.sort(np.frombuffer(shingles[a] + shingles[b], np.uint64))
                if 9 * np.count_nonzero(both[1:] == both[:-1]) >= 4 * len(both):
                    part[part == part[b]] = part[a]
                    links.append((a, b))
    return tuple(np.array(links, np.int64).reshape(-1, 2).T)


def _search(shared: DataFrame, sets: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect sets of one region whose similarity may be 0.8 or more, unless
    ``parts`` has them connected. A search makes fewer pairs than it has sets, however many are alike.

    If ``sets`` has whole ``shingles``, every pair is a link and all parts that links
    connect are connected. Otherwise a pair only says that chains of likely links join its ends.
    A region of many sets is cut into blocks, and each pair of blocks is searched by itself.
    """
    whole = "shingles" in sets.columns
    region = Window.partitionBy("region")
    rows = shared.select("region", "set_id").join(parts.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("part", F.coalesce("component", "set_id"))
    open_ = rows.withColumns({"blocks": F.ceil(F.count(F.lit(1)).over(region) / _REGION),
                              "first": F.min("part").over(region), "last": F.max("part").over(region)}) \
        .where("first < last").withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks"))
    dealt = open_.join(sets, "set_id").select(
        "region", "part", "own", *sets.columns,
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")) \
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("other")

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        ids, part, own = (rows.column(c).to_numpy() for c in ("set_id", "part", "own"))
        points = np.array([np.frombuffer(p, np.uint8 if len(p) == GROUPS else "<u4")
                           for p in rows.column("point").to_pylist()], np.int64)
        a = np.flatnonzero(own == rows.column("i")[0].as_py())
        b = np.flatnonzero(own == rows.column("j")[0].as_py())
        x, y = CountTree(points[b]).search(points[a]) if len(a) and len(b) else (a[:0], b[:0])
        x, y = a[x], b[y]
        apart = part[x] != part[y]
        x, y = x[apart], y[apart]
        close = _close(points.sum(1), rows.column("odd").to_pylist(), x, y)
        x, y = x[close], y[close]
        if whole:
            x, y = _linked(part, rows.column("shingles").to_pylist(), x, y)
        else:
            y = _reached(len(ids), x, y)
            x = np.flatnonzero(y != np.arange(len(y)))
            y = y[x]
        return pa.RecordBatch.from_pydict({"a": pa.array(ids[x], pa.int64()), "b": pa.array(ids[y], pa.int64())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            key = np.stack([held.column(c).to_numpy() for c in ("region", "i", "j")])
            cuts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1).tolist()]
            for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
                yield pairs(held.slice(lo, hi - lo).combine_chunks())
            held = held.slice(cuts[-1])
        if held is not None and len(held):
            yield pairs(held.combine_chunks())

    return dealt.repartition("region", "i", "j").sortWithinPartitions("region", "i", "j") \
        .mapInArrow(search, "a long, b long").distinct()


def link_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Words are lower-cased (A-Z) and end at ASCII white space. A text's set holds its distinct
    shingles of five words, or all its words as one if it has fewer. Texts are linked if
    their sets' similarity (shared over all shingles) is 0.8 or more; ``component_id`` is the
    smallest doc_id that links reach. Null and empty texts have no shingles and no links;
    rows without an id are in no one's component but their own (null).

    Equal sets are one node. In each region every set is first compared with the one that it
    shares most regions with. Trees then search only between sets not connected so far and
    gather those that may be linked in groups. Each group's sets are compared by whole shingles
    in one place, which leaves out pairs that other links connect.
    """
    checkpoint_dir(docs.sparkSession)
    made = docs.select("doc_id", sketch(F.col("text"), F.col("doc_id")).alias("s")).select("doc_id", "s.*").checkpoint()
    nodes = made.where("n > 0 AND doc_id IS NOT NULL")
    region = Window.partitionBy("region")
    shared = nodes.where("regions IS NOT NULL").select("set_id", F.explode("regions").alias("region")) \
        .withColumns({"hub": F.min("set_id").over(region), "last": F.max("set_id").over(region)}) \
        .where("hub < last").select("region", "set_id", "hub").distinct().checkpoint()
    reps = nodes.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    short = _sets_of(docs, reps.join(shared.select("set_id").distinct(), "set_id", "left_semi"), _SHORT).checkpoint()

    closest = shared.where("hub != set_id").groupBy("set_id", "hub").count().groupBy("set_id").agg(
        F.max_by("hub", "count").alias("a")).withColumnRenamed("set_id", "b")
    links = _verified(closest, short, docs, reps).checkpoint()
    parts = connected_components(links, "a", "b")
    sketches = nodes.where("point IS NOT NULL").join(shared.select("set_id").distinct(), "set_id", "left_semi") \
        .select("set_id", "point", "odd").dropDuplicates(["set_id"])
    # near copies share many regions: of regions with the same sets one is enough
    differing = shared.groupBy("region").agg(F.count(F.lit(1)).alias("sets"), F.bit_xor(F.xxhash64("set_id")).alias("code")) \
        .groupBy("sets", "code").agg(F.min("region").alias("region"))
    likely = connected_components(_search(shared.join(differing, "region", "left_semi"), sketches, parts), "a", "b") \
        .select(F.col("component").alias("region"), F.col("node").alias("set_id")).checkpoint()
    whole = _sets_of(docs, reps.join(likely, "set_id", "left_semi"), 8)
    links = links.union(_search(likely, sketches.join(whole, "set_id"), parts)).checkpoint()
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "set_id")
    named = reps.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = named.join(smallest, "component").select("set_id", "component_id")
    return made.select("doc_id", "n", F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("set_id")).alias("set_id")) \
        .join(found, "set_id", "left") \
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that share 0.8 or more of their five-word shingles; see :func:`link_texts`."""
    return link_texts(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
