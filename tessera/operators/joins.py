"""Joins: satellites onto a spine, code decoding, child counts, group baselines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension frames up to this estimated size are broadcast; larger ones, and
# frames whose size the planner cannot bound, are joined with a shuffle (which
# adaptive execution may still turn into a broadcast once the real size is known).
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df``; None when it is unknown.

    For a file scan it is derived from the file sizes, and filters and
    projections never raise it, so it bounds the frame without running a job.
    """
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    size = int(str(stats.sizeInBytes()))
    return None if size >= (1 << 62) else size


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if its estimated size is at most ``max_bytes``."""
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= max_bytes else df


def join_satellites(spine: DataFrame, satellites: Sequence[DataFrame], key: str,
                    how: str = "left") -> DataFrame:
    """Join each satellite to the spine on ``key``.

    With ``how='left'`` every spine row survives; k matches in one satellite and
    m in another give k*m rows. All joins use the same key, so after the first
    shuffle the spine side stays hash-partitioned on it and later sort-merge
    joins shuffle only the satellite side.
    """
    out = spine
    for sat in satellites:
        out = out.join(sat, on=key, how=how)
    return out


@dataclass(frozen=True)
class Decode:
    """Decode ``column`` through lookup ``lookup``; ``guard`` values never match."""

    column: str
    lookup: str
    guard: object | None = None
    alias: str | None = None


class DuplicateCodeError(ValueError):
    """A lookup holds one code twice, so decoding would multiply rows."""


def check_unique_codes(lookups: DataFrame, name_col: str = "lookup", code_col: str = "code",
                       names: Sequence[str] | None = None) -> None:
    """Raise if any (lookup, code) occurs more than once."""
    lk = lookups if names is None else lookups.where(F.col(name_col).isin(list(names)))
    dups = (lk.groupBy(name_col, code_col).count().where(F.col("count") > 1)
            .select(name_col, code_col).limit(5).collect())
    if dups:
        shown = ", ".join(f"{r[0]}:{r[1]}" for r in dups)
        raise DuplicateCodeError(f"lookup codes occur more than once: {shown}")


def decode_codes(df: DataFrame, lookups: DataFrame, decodes: Sequence[Decode],
                 name_col: str = "lookup", code_col: str = "code",
                 desc_col: str = "description", check: bool = True) -> DataFrame:
    """Replace coded columns by '<code>. <description>' labels.

    The label is NULL when the code is NULL, equals the column's guard value, or
    has no lookup row. Each decode is a left join to one lookup's rows, broadcast
    when the lookup is provably small; columns keep their positions.
    """
    names = sorted({d.lookup for d in decodes})
    if check:
        check_unique_codes(lookups, name_col, code_col, names)
    needed = lookups.where(F.col(name_col).isin(names)).select(name_col, code_col, desc_col)
    size = estimated_bytes(needed)
    small = size is not None and size <= BROADCAST_MAX_BYTES
    out = df
    labels: dict[str, Column] = {}
    for i, d in enumerate(decodes):
        k, v = f"__code_{i}", f"__desc_{i}"
        dim = needed.where(F.col(name_col) == d.lookup).select(
            F.col(code_col).alias(k), F.col(desc_col).alias(v))
        if small:
            dim = F.broadcast(dim)
        code = F.col(d.column)
        probe = code if d.guard is None else F.when(code != F.lit(d.guard), code)
        out = out.join(dim, probe == F.col(k), "left")
        labels[d.column] = F.concat(code.cast("string"), F.lit(". "), F.col(v)).alias(
            d.alias or d.column)
    keep = [c for c in df.columns]
    replaced = {d.column for d in decodes if d.alias is None}
    cols = [labels[c] if c in replaced else F.col(c) for c in keep]
    cols += [labels[d.column] for d in decodes if d.alias is not None]
    return out.select(*cols)


def child_counts(parent: DataFrame, key: str, children: Mapping[str, DataFrame]) -> DataFrame:
    """Add a row count per child table, 0 when the parent key has no child row.

    Children are aggregated on the key before the join (partial aggregation
    collapses a hot key map-side), so the join never multiplies parent rows.
    """
    out = parent
    for name, child in children.items():
        counts = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, on=key, how="left")
    return out.select(*[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
                        if c in children else F.col(c) for c in out.columns])


def attach_group_minimum(df: DataFrame, group: str, value: str, is_reference: Column,
                         alias: str) -> DataFrame:
    """Attach to each row the minimum ``value`` of its group over reference rows.

    The per-group minima are one row per group, so the join back is a small
    aggregate joined on the group key; groups without reference rows get NULL.
    """
    minima = (df.where(is_reference).groupBy(group).agg(F.min(value).alias(alias)))
    return df.join(minima, on=group, how="left")
