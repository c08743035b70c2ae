"""Documents linked by the share of word n-grams that they have in common.

A text is a set of shingles (runs of four words). Two sets that are alike enough
differ in few shingles, at most h. So if the shingles are dealt by hash into more
than h segments, the two sets have a segment in common (the pigeonhole principle).
Segments are numbered per size band, since h grows with the size, and each is
indexed by a hash of what the set has in it. Some are indexed with all their
one-deletion neighbours as well: these still meet when the segments differ by one
shingle, so fewer and fuller segments suffice. Each band splits its segments
between the two kinds as costs least. A set that has little in a few segments
needn't index these, as there are some to spare.

Sets that share an entry are candidates. A pair goes on only if its counts of
shingles per hash cell allow it to be alike, and is then verified on the texts.
Since only connected documents are asked for, candidates are first compared with
the centre of an entry, and then only across what is still apart. Entries of very
many sets are compared in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnforge.llm.common import text_pieces, texts_of
from txnforge.llm.words import mix, text_batches
from txnforge.operators.components import components
from txnforge.operators.joins import lookup_join
from txnforge.workspace import saved

SHINGLE_WORDS = 4
CELLS = 256
_BAND_GROWTH = 1.6


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of four words; of all words if there are fewer."""
    data = (text or "").encode("utf-8", "replace").lower()  # of bytes, only A to Z have a lower case
    parts = [np.fromiter(map(xxhash.xxh3_64_intdigest, piece.split()), np.uint64) for piece in text_pieces(data)]
    words = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    if not len(words):
        return words
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    result = np.zeros(n, dtype=np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        result = mix(result + words[i : i + n])
    return np.unique(result)


def _differences(sizes: int, percent: int) -> int:
    """In how many shingles two sets of ``sizes`` shingles together can differ and still be alike."""
    return (100 - percent) * sizes // (100 + percent)


@lru_cache
def _band(number: int, percent: int) -> tuple[int, int, int, int]:
    """Smallest size, segments, those of them with one-deletion neighbours, and segments to spare.

    A segment is worth 1, or 2 with its neighbours. The worth of all must exceed the possible differences, and does
    so by the number to spare. The cost of a split is the number of entries per set plus that of chance meetings,
    which fall with each shingle that a segment holds.
    """
    # Smaller sets than the first band's are alike only if they are equal.
    first = next(n for n in range(1, 202) if _differences(2 * n, percent))
    low, high = (math.ceil(first * _BAND_GROWTH ** (number + i)) for i in (0, 1))
    needed = _differences(2 * (high - 1), percent) + 1
    empty = needed * math.exp(-low / needed)
    spare = math.ceil(empty + 3 * math.sqrt(empty))

    def cost(doubled: int) -> float:
        segments = needed + spare - doubled
        held = low / segments
        meetings = (segments - doubled) * 0.1**held + doubled * (1 + held) * 0.1 ** (held - 1)
        return segments + doubled * held + 1_000 * meetings

    doubled = min(range((needed + spare) // 2 + 1), key=cost)
    return low, needed + spare - doubled, doubled, spare


def _entries(items: np.ndarray, number: int, percent: int) -> tuple[np.ndarray, int]:
    """The index entries of a set in a size band, and how many more of its segments could go without."""
    _, segments, doubled, spare = _band(number, percent)
    segment = (items % np.uint64(segments)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    values, segment = mix(items[order] ^ np.uint64(number + 1)), segment[order]
    starts = np.flatnonzero(np.diff(segment, prepend=-1))
    sums, used = np.add.reduceat(values, starts), segment[starts]
    near = segment < doubled
    without = np.repeat(sums, np.diff(starts, append=len(segment)))[near] - values[near]
    empty = np.setdiff1d(np.arange(segments), used)
    left = spare - int((empty >= doubled).sum())
    if left >= 0:
        empty = empty[empty < doubled]
    sums = np.concatenate([sums, without, np.zeros(len(empty), np.uint64)])
    used = np.concatenate([used, segment[near], empty]).astype(np.uint64)
    return np.unique(mix(sums + mix(used + np.uint64(number << 32)))), left if left >= 0 else spare


def _bands(n: int, percent: int) -> list[int]:
    """The size bands in which a set of ``n`` shingles can meet a set that is as large or larger; its own comes first."""
    own = -1
    while _band(own + 1, percent)[0] <= n:
        own += 1
    return [own, own + 1] if 100 * n >= percent * _band(own + 1, percent)[0] else [own]


def _index(docs: DataFrame, percent: int) -> DataFrame:
    """One row per document and size band, the first with ``main``: the set's size, identity, cell counts and index entries."""
    names = ["doc_id", "main", "n", "h0", "h1", "cells", "band", "spare", "keys"]
    nothing = np.empty(0, np.uint64)

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                items = shingle_set(text)
                whole = [int(mix(items ^ np.uint64(seed)).sum(dtype=np.uint64).view(np.int64)) for seed in (1, 2)]
                cells = np.bincount((items >> np.uint64(56)).astype(np.int64), minlength=CELLS).clip(max=2**15 - 1).astype(np.int16)
                for i, band in enumerate(_bands(len(items), percent)):
                    keys, spare = _entries(items, band, percent) if band >= 0 else (nothing, 0)
                    rows.append((doc_id, i == 0, len(items), *whole, None if i else cells, band, spare, keys.view(np.int64)))
            yield pd.DataFrame(rows, columns=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        index, f"doc_id {kind}, main boolean, n long, h0 long, h1 long, cells array<smallint>, band int, spare int, keys array<long>")


def _alike(common: np.ndarray | int, total: np.ndarray | int, percent: int):
    """Whether ``common`` is at least ``percent`` of the union of two sets of ``total`` shingles together."""
    return 100 * common >= percent * (total - common)


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs of documents (a, b) that are alike."""
    sides = {side: sets.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("cells").alias(f"cells_{side}")) for side in "ab"}
    total, apart = F.col("n_a") + F.col("n_b"), F.zip_with("cells_a", "cells_b", lambda x, y: F.abs(x - y))
    possible = (100 + percent) * F.aggregate(apart, F.lit(0), lambda x, y: x + y.cast("int")) <= (100 - percent) * total
    pairs = saved(pairs.join(sides["a"], "a").join(sides["b"], "b").filter(possible).select("a", "b"))

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rows in text_batches(frame["text_a"] + frame["text_b"]):
                part, found = frame.iloc[rows], []
                codes, distinct = pd.factorize(pd.concat([part["text_a"], part["text_b"]]))
                items = [shingle_set(text) for text in distinct]
                for one, two in zip(codes, codes[len(part) :]):
                    total = len(items[one]) + len(items[two])
                    found.append(_alike(total - len(np.union1d(items[one], items[two])), total, percent))
                yield part.loc[np.array(found, dtype=bool), ["a", "b"]]

    texts = texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    first, second = (texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    kind = pairs.schema["a"].dataType.simpleString()
    return saved(pairs.join(first, "a").join(second, "b").mapInPandas(verify, f"a {kind}, b {kind}"))


def _across(family: DataFrame, sets: DataFrame, percent: int, member_block: int = 4096, query_block: int = 512) -> DataFrame:
    """Pairs (a, b) of a family's documents that aren't connected yet and whose counts per cell allow them to be alike.

    ``family`` has the columns centre, doc_id, n, root and asks (true for documents apart from the centre). These are
    compared with all of the family, both in blocks of a bounded number of documents. Only counts are sent, no texts.
    """
    sizes = family.groupBy("centre").agg(
        F.ceil(F.count("*") / member_block).alias("members"), F.ceil(F.count_if("asks") / query_block).alias("queries"))
    family = family.join(sizes.filter("queries > 0"), "centre")
    place = F.xxhash64("doc_id")
    others = F.transform(F.sequence(F.lit(1), "queries"), lambda j: F.struct(F.pmod(place, "members").alias("i"), j.alias("j"), F.lit(False).alias("query")))
    asking = F.transform(F.sequence(F.lit(0), F.col("members") - 1), lambda i: F.struct(i.alias("i"), (F.pmod(place, "queries") + 1).alias("j"), F.lit(True).alias("query")))
    counts = sets.select("doc_id", "cells").join(family, "doc_id")
    blocks = counts.select("centre", "doc_id", "n", "root", "cells", F.inline(F.when(F.col("asks"), F.concat(others, asking)).otherwise(others)))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        members, queries = frame[~frame["query"]], frame[frame["query"]]
        found = []
        if len(members):
            cells, ids, root, n = np.stack(members["cells"].to_numpy()), *(members[c].to_numpy() for c in ("doc_id", "root", "n"))
            for row in queries.itertuples():
                differ = np.abs(cells - row.cells).sum(axis=1, dtype=np.int64)
                possible = ((100 + percent) * differ <= (100 - percent) * (n + row.n)) & (root != row.root)
                found += [(max(row.doc_id, other), min(row.doc_id, other)) for other in ids[possible]]
        return pd.DataFrame(found, columns=["a", "b"])

    kind = sets.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("centre", "i", "j").applyInPandas(compare, f"a {kind}, b {kind}")


def join_similar(docs: DataFrame, percent: int = 85, crowd: int = 8, broadcast_keys: int = 1_000_000) -> DataFrame:
    """Components of documents linked by sets of word 4-grams whose intersection is at least ``percent`` of their union.

    ``docs`` needs the columns doc_id and text; others are ignored. Words are what white space separates, and A to Z
    count as a to z. Returns one row per row of ``docs``: doc_id, n_shingles (the size of its set) and component_id,
    the smallest doc_id that its links lead to, over any number of them.

    Every link is found, whatever the size of its group. Texts without words (null, empty) are linked with nothing;
    texts of fewer than four words only with equal ones. Rows that repeat a doc_id are one document with several
    texts. Rows without a doc_id can't be linked: their component_id is null. No rows give no rows.

    Entries of more than ``crowd`` sets matter only to sets that have little else in common with others. The part of
    such a group that its centre doesn't connect is compared with all of it, in blocks.
    """
    index = saved(_index(docs, percent))
    sets, own = index.filter("main"), index.filter("n > 0 and doc_id is not null")
    copies = own.filter("main").groupBy("h0", "h1").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    own = lookup_join(own, saved(copies.toDF("_h0", "_h1", "first", "copies")), ["h0", "h1"], ["_h0", "_h1"])
    same = own.filter("main and doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    # One document of each group of equal sets takes part in the search.
    entries = own.filter("first is null or doc_id = first").select("doc_id", "n", "band", "spare", F.explode("keys").alias("key"))
    shared = saved(entries.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1"))
    shared = F.broadcast(shared) if shared.count() <= broadcast_keys else shared
    members = saved(entries.join(shared, "key").distinct())
    weights = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    centres = saved(members.join(weights, "doc_id").groupBy("key").agg(F.max(F.struct("weight", F.col("doc_id").alias("centre"))).alias("centre")))

    heaviest = members.join(centres, "key").filter("doc_id != centre.centre").groupBy("doc_id").agg(F.max("centre").alias("centre"))
    links = _verified(heaviest.select(F.col("doc_id").alias("a"), F.col("centre.centre").alias("b")), sets, docs, percent)

    roots = saved(components(links).select(F.col("node").alias("doc_id"), "root"))
    rooted = members.join(roots, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    open_keys = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("key")
    apart = saved(rooted.join(open_keys, "key"))

    few = apart.filter(F.col("size") <= crowd).select("key", "doc_id", "root")
    other = few.select("key", F.col("doc_id").alias("b"), F.col("root").alias("other_root"))
    pairs = few.join(other, "key").filter("root < other_root").select(F.greatest("doc_id", "b").alias("a"), F.least("doc_id", "b").alias("b"))

    many = apart.filter(F.col("size") > crowd)
    needy = many.groupBy("doc_id", "band").agg(F.count("*").alias("crowded"), F.max("spare").alias("spare")).filter("2 * crowded > spare")
    many = many.join(needy.select("doc_id", "band"), ["doc_id", "band"]).join(centres.select("key", F.col("centre.centre").alias("centre")), "key")
    centre_roots = roots.select(F.col("doc_id").alias("centre"), F.col("root").alias("centre_root"))
    family = many.select("centre", "doc_id", "n", "root").distinct().join(centre_roots, "centre", "left").select(
        "centre", "doc_id", "n", "root", (F.col("root") != F.coalesce("centre_root", "centre")).alias("asks"))
    pairs = pairs.union(_across(saved(family), sets, percent)).distinct()
    links = links.union(_verified(pairs, sets, docs, percent)).union(same)

    roots = components(links)
    return sets.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id"))
