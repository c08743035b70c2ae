"""Shards of nearly equal size that keep equal texts together.

Groups of equal texts are put in order and dealt out as contiguous runs. The
smallest capacity under which the runs fit into the shards is found by binary
search over capacities; each one is checked greedily, by filling shard after
shard. Sizes stay in Spark: the search works on a table of bounded size that
tells where the last group before each of many places ends. Wherever the table
is too coarse to decide, it is made finer, which takes a few passes. Under that
capacity, the cuts are then moved to where the shards are most even.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnforge.llm.common import utf8
from txnforge.workspace import saved

_ORDER = ["first_id", "digest", "doc_id"]


def _running_totals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add each row's place and the bytes up to its end, within one sorted partition."""
    rows = size = 0
    for frame in frames:
        frame["row"] = np.arange(rows, rows + len(frame))
        frame["end"] = size + frame["size"].cumsum()
        if len(frame):
            rows, size = rows + len(frame), int(frame["end"].iloc[-1])
        yield frame


def _in_order(docs: DataFrame) -> DataFrame:
    """Each document's size and its place in the order of groups, counted over all partitions."""
    sized = docs.select("doc_id", (F.octet_length(utf8()) + 1).cast("long").alias("size"),
                        F.crc32(utf8()).alias("text_crc32"), F.unhex(F.sha2(utf8(), 256)).alias("digest"))
    firsts = sized.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    # Saved, since finding the ranges reads the rows once more.
    ordered = saved(sized.join(firsts, "digest")).repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    ordered = ordered.withColumn("part", F.spark_partition_id()).select("part", *_ORDER, "size", "text_crc32")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema)
    ordered = saved(ordered.mapInPandas(_running_totals, f"{fields}, row long, end long"))
    totals = sorted(ordered.groupBy("part").agg(F.max("end"), F.count("*")).collect())  # a row for each partition
    before = [(0, 0, 0)]
    for part, size, rows in totals:
        before.append((part, before[-1][1] + size, before[-1][2] + rows))
    starts = [(int(t[0]), b[1], b[2]) for t, b in zip(totals, before)]
    offsets = docs.sparkSession.createDataFrame(starts, "part int, bytes_before long, rows_before long")
    return ordered.join(F.broadcast(offsets), "part").select(
        *_ORDER, "size", "text_crc32", (F.col("row") + F.col("rows_before")).alias("row"), (F.col("end") + F.col("bytes_before")).alias("end"))


def _last_ends(groups: DataFrame, limits: np.ndarray) -> np.ndarray:
    """For each of the sorted limits, where the last group ends that ends at or before it (0: none does)."""
    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = np.searchsorted(limits, frame["end"].to_numpy(dtype=np.int64))
            yield frame.assign(i=at).groupby("i", as_index=False)["end"].max()

    result = np.zeros(len(limits), dtype=np.int64)
    for i, end in groups.select("end").mapInPandas(look_up, "i int, end long").groupBy("i").agg(F.max("end")).collect():
        result[i] = end
    return np.maximum.accumulate(result)


def _fill(capacity: int, shards: int, limits: np.ndarray, ends: np.ndarray, hopeful: bool) -> list[int]:
    """Where all shards but the last end when each takes all groups that fit: at most (``hopeful``) or at least."""
    cuts = [0]
    for _ in range(shards - 1):
        full = min(cuts[-1] + capacity, int(limits[-1]))
        i = int(np.searchsorted(limits, full))  # the first limit that isn't below
        known = ends[i] <= full
        cuts.append(int(ends[i]) if known else full if hopeful else int(ends[i - 1]))
    return cuts[1:]


def _undecided(low: int, high: int, shards: int, limits: np.ndarray, ends: np.ndarray) -> set[int]:
    """The gaps before limits i in which a shard may end, under capacities from ``low`` to ``high``."""
    spans, gaps = {(0, 0)}, set()
    for _ in range(shards - 1):
        reached = set()
        for first, last in spans:
            a, b = np.searchsorted(limits, [min(first + low, limits[-1]), min(last + high, limits[-1])])
            reached.add((int(ends[max(a - 1, 0)]),) * 2)
            for i in a + np.flatnonzero(ends[a : b + 1] > limits[np.maximum(np.arange(a, b + 1) - 1, 0)]):
                reached.add((int(limits[i - 1]) + 1, int(ends[i])))
                gaps.add(int(i))
        spans = reached
    return {i for i in gaps if limits[i] - limits[i - 1] > 1}


def _even(ends: np.ndarray, cuts: list[int], total: int, places: int = 1024) -> list[int]:
    """Cuts at the given ends of groups that make the sizes most even (least squares), with no shard above the present largest."""
    capacity = np.diff([0, *cuts, total]).max()
    step = -(-len(ends) // places)
    tried = ends[::step]
    for _ in range(2):  # first at places far apart, then close to the cuts found there
        tried = np.unique([0, *tried, *cuts, total])
        size = (tried - tried[:, None]).astype(float)
        cost = np.where((size >= 0) & (size <= capacity), (size / total) ** 2, np.inf)
        least, origins = cost[0], []
        for _ in cuts:
            ways = least[:, None] + cost
            origins.append(ways.argmin(axis=0))
            least = ways.min(axis=0)
        at, found = len(tried) - 1, []
        for origin in reversed(origins):
            at = origin[at]
            found.append(int(tried[at]))
        cuts = found[::-1]
        tried = np.concatenate([ends[max(i - step, 0) : i + step + 1] for i in np.searchsorted(ends, cuts)] or [ends[:0]])
    return cuts


def _cuts(groups: DataFrame, total: int, largest: int, shards: int, places: int) -> list[int]:
    """Where all shards but the last end: as evenly as possible under the smallest capacity that suffices."""
    low = max(-(-total // shards), largest)  # no capacity below can hold the groups
    high = min(total, -(-total // shards) + largest)  # a shard is left only when less than the largest group still fits
    limits = np.unique(np.linspace(0, total, places).astype(np.int64))
    while True:
        ends = _last_ends(groups, limits)
        fill = lambda capacity, hopeful: _fill(capacity, shards, limits, ends, hopeful)
        enough = lambda capacity, hopeful: total - (fill(capacity, hopeful) or [0])[-1] <= capacity
        tried = range(low, high)
        low, high = (low + bisect_left(tried, True, key=lambda c: enough(c, hopeful)) for hopeful in (True, False))
        if low == high and fill(low, True) == fill(low, False):
            return _even(np.unique(ends), fill(low, True), total)
        gaps = _undecided(low, high, shards, limits, ends)
        finer = [np.linspace(limits[i - 1], limits[i], places // len(gaps) + 3).astype(np.int64) for i in gaps]
        limits = np.unique(np.concatenate([limits, *finer]))


def assign_shards(docs: DataFrame, shards: int = 8, places: int = 1 << 14) -> DataFrame:
    """Put every document into one of ``shards`` shards, such that the largest shard is as small as it can be.

    The other shards are as even as the order of documents allows.

    ``docs`` needs the columns doc_id and text; others are ignored. A document's size is the UTF-8 bytes of its
    text plus 1. Documents with equal texts (null equals empty) share a shard; groups are ordered by their
    smallest doc_id. Returns one row per row of ``docs``: doc_id, size, text_crc32, law ("bytes"), shard,
    slot (0, 1, 2, ... within the shard) and grown_shard (null: adding a shard moves documents between all).

    Null doc_ids come first, and repeated rows get a slot each. No rows give no rows. When one group is larger
    than an even share, its shard is as large as that group.
    """
    rows = saved(_in_order(docs))
    groups = saved(rows.groupBy("first_id", "digest").agg(F.max("end").alias("end"), F.max("row").alias("row"), F.sum("size").alias("size")))
    total, largest = groups.agg(F.sum("size"), F.max("size")).first()
    cuts = _cuts(groups, total, largest, shards, places) if total else []
    last_row = dict(groups.filter(F.col("end").isin(cuts)).select("end", "row").collect())
    shard = sum((F.when(F.col("end") > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    first_rows = F.array(F.lit(0).cast("long"), *(F.lit(last_row.get(cut, -1) + 1).cast("long") for cut in cuts))
    return rows.withColumn("shard", shard.cast("int")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("row") - F.get(first_rows, F.col("shard"))).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
