"""Assign rows to shards by weighted hash draws down a tree of regions, racks and shards."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.numbering import number_rows

#: region -> rack -> shard -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

def even_tree(regions: int = 2, racks: int = 3, shards: int = 4) -> Tree:
    """A tree whose shards, numbered from 0, all have weight 1."""
    return {f"region{r}": {f"rack{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)}
                           for k in range(racks)} for r in range(regions)}


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, alone in a region of its own.

    All old regions keep their weights, so rows move only into the new shard.
    (A shard added inside an old region would raise that region's weight and
    draw rows into its old shards as well.)
    """
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def place(key: Column, tree: Tree) -> Column:
    """The shard of a key: one weighted draw among regions, then racks, then shards.

    At each level node i with weight w draws -ln(u) / w, where u in (0, 1) is a hash
    of the key and the node's path, and the smallest draw wins; node i wins with
    probability w / sum of weights. A node's draw depends on nothing but its own
    path and weight, so a weight change moves rows only into or out of that subtree.
    Nodes without weight get no rows.
    """
    def weigh(node: object) -> float:
        return sum(map(weigh, node.values())) if isinstance(node, Mapping) else float(node)

    def descend(node: Mapping, path: str) -> Column:
        live = {name: child for name, child in node.items() if weigh(child) > 0}
        if not live:
            raise ValueError(f"no shard with a positive weight under {path or 'the tree'}")

        def below(name: object) -> Column:
            child = live[name]
            return descend(child, f"{path}/{name}") if isinstance(child, Mapping) else F.lit(name)

        if len(live) == 1:
            return below(next(iter(live)))
        draws = F.array(*(F.struct((-F.ln(_unit(key, f"{path}/{name}")) / weigh(child)).alias("d"),
                                   F.lit(i).alias("i")) for i, (name, child) in enumerate(live.items())))
        winner = F.array_min(draws)["i"]
        # transform() over one element names the winner once instead of once a branch
        return F.transform(F.array(winner), lambda w: reduce(
            lambda rest, i: F.when(w == i[0], below(i[1])).otherwise(rest),
            enumerate(list(live)[:-1]), below(list(live)[-1])))[0]

    return descend(tree, "")


def _unit(key: Column, path: str) -> Column:
    """A hash of key and path in (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(path), key), 12)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))


def shard_rows(df: DataFrame, key: str, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to every row.

    ``slot`` numbers a shard's rows from 0 without gaps (pass narrow rows: see
    :func:`~tessera.llm.numbering.number_rows`). ``grown_shard`` is the shard under the
    tree ``grown`` (null without one). Null keys are a key of their own. Input columns
    of the same names are replaced.
    """
    placed = df.withColumns({
        "shard": place(F.col(key), tree).cast("int"),
        "grown_shard": (place(F.col(key), grown) if grown else F.lit(None)).cast("int")})
    return number_rows(placed, "shard", "slot")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Spread all documents over 24 shards, and over 25, by their ``doc_id``.

    Columns: doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law (``key``:
    id and number of shards decide), shard, slot, grown_shard.
    """
    tree = even_tree()
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return shard_rows(rows, "doc_id", tree, with_new_region(tree, 24)).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
