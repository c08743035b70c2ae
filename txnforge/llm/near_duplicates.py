"""Near copies of documents, found by Order MinHash and verified by banded alignment.

A text is a sequence of shingles (runs of five words). Each shingle is labelled
with its occurrence number, so that repeats count. Under each of several hash
functions, the labelled shingles with the smallest hashes are sampled and kept
in the order of the text. Texts agree in such a sample with a probability that
falls both with missing shingles and with a changed order.

Texts that share a sample form a bucket. Each text is first compared with one text:
of those that lead its buckets, the one that it shares most buckets with. That
connects most copies. Where a bucket isn't connected yet, its texts are sorted by
their samples, once from each sample on, and compared with the next ones in each of
these orders. Texts with more samples in common stand closer together there, so
edited copies of edited copies meet their next of kin. The number of these
comparisons grows with that of the texts, however large a family of copies is, and
the sorted texts are dealt evenly to tasks. Where a bucket still isn't connected,
all its texts from different groups are compared, in blocks of bounded size.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnforge.llm.common import join_same, keep_one_each, texts_of, utf8
from txnforge.llm.words import mix, text_batches, word_hashes
from txnforge.operators.components import components, tasks_for
from txnforge.workspace import saved

SHINGLE_WORDS = 5


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; of the whole text if it is shorter."""
    if not len(words):
        return words
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    result = np.zeros(n, dtype=np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        result = mix(result + words[i : i + n])
    return result


def labelled(items: np.ndarray) -> np.ndarray:
    """Hashes of items together with how often each occurred before."""
    order = np.argsort(items, kind="stable")
    run = np.flatnonzero(np.diff(items[order], prepend=~items[order[:1]]))
    occurrence = np.empty(len(items), dtype=np.uint64)
    occurrence[order] = np.arange(len(items)) - np.repeat(run, np.diff(run, append=len(items)))
    return mix(items + occurrence * np.uint64(0xD1B54A32D192ED03))


def order_minhash(items: np.ndarray, multipliers: np.ndarray, size: int) -> np.ndarray:
    """For each hash function, a hash of the ``size`` labelled items with the smallest hashes, in their own order."""
    hashes = items * multipliers[:, None]
    if len(items) > size:
        chosen = np.sort(np.argpartition(hashes, size - 1, axis=1)[:, :size], axis=1)
    else:
        chosen = np.broadcast_to(np.arange(len(items)), (len(multipliers), len(items)))
    result = multipliers.copy()
    for column in chosen.T:
        result = mix(result + items[column])
    return result


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """The share of shingles that two texts have in common when aligned in order: common / all.

    Exact from ``least`` on. To reach it, the alignment must stay within a band around the diagonal, so only
    matches within the band are looked at; a text pair that can't reach it may get a smaller value.
    """
    total = len(a) + len(b)
    if not total:
        return 1.0
    needed = math.ceil(least * total / (1 + least) - 1e-9)  # common shingles
    short = min(len(a), len(b))
    if short < needed:
        return 0.0
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    a, b = a[head:], b[head:]
    short -= head
    differ = np.flatnonzero(a[len(a) - short :][::-1] != b[len(b) - short :][::-1])
    tail = int(differ[0]) if len(differ) else short
    a, b = a[: len(a) - tail].tolist(), b[: len(b) - tail].tolist()
    common = head + tail
    if common + (Counter(a) & Counter(b)).total() >= needed and a and b:
        # Longest common subsequence, with a row of the alignment's table in the bits of one integer.
        places: dict[int, list[int]] = {}
        for i, item in enumerate(a):
            places.setdefault(item, []).append(i)
        row = every = (1 << len(a)) - 1
        width = total - 2 * needed
        for i, item in enumerate(b):
            if item in places:
                own = places[item]
                match = 0
                for place in own[bisect_left(own, i - width) : bisect_right(own, i + width)]:
                    match |= 1 << place
                match &= row
                row = (row + match | row - match) & every
        common += len(a) - row.bit_count()
    return common / (total - common)


def _sketches(docs: DataFrame, samples: int, size: int) -> DataFrame:
    """Of every document, hashes of all its words in order (f0, f1), its number of shingles (n), these counted by hash cell, and its samples."""
    multipliers = mix(np.arange(1, samples + 3, dtype=np.uint64)) | np.uint64(1)

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rows in text_batches(frame["text"]):
                part, out = frame.iloc[rows], []
                words, bounds = word_hashes(part["text"].tolist())
                for start, end in zip(bounds, bounds[1:]):
                    own = words[start:end]
                    place = np.arange(len(own), dtype=np.uint64)
                    whole = [int(mix(own ^ mix(place + m)).sum(dtype=np.uint64).view(np.int64)) for m in multipliers[:2]]
                    runs = shingles(own)
                    cells = np.bincount((runs >> np.uint64(56)).astype(np.int64), minlength=256).clip(max=255).astype(np.uint8)
                    items = order_minhash(labelled(runs), multipliers[2:], size) if len(own) else own
                    out.append((*whole, len(runs), cells.tobytes(), items.view(np.int64)))
                yield pd.DataFrame(out, columns=["f0", "f1", "n", "cells", "samples"]).assign(doc_id=part["doc_id"].array)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").filter("doc_id is not null").mapInPandas(sketch, f"f0 long, f1 long, n long, cells binary, samples array<long>, doc_id {kind}")


def _similar(pairs: DataFrame, docs: DataFrame, least: float, tasks: int) -> DataFrame:
    """The pairs of documents (a, b) that are similar, read in ``tasks`` tasks."""
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rows in text_batches(frame["text_a"] + frame["text_b"]):
                part, sides = frame.iloc[rows], []
                for side in ("text_a", "text_b"):
                    codes, distinct = pd.factorize(part[side])
                    words, bounds = word_hashes(distinct.tolist())
                    items = [shingles(words[s:e]) for s, e in zip(bounds, bounds[1:])]
                    sides.append([items[i] for i in codes])
                yield part.loc[np.array([similarity(x, y, least) >= least for x, y in zip(*sides)], dtype=bool), ["a", "b"]]

    pairs = saved(pairs.coalesce(tasks))
    texts = texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), tasks=tasks)
    kind = pairs.schema["a"].dataType.simpleString()
    first, second = (texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    return saved(pairs.join(first, "a").join(second, "b").mapInPandas(compare, f"a {kind}, b {kind}")).coalesce(tasks)


def _candidates(ordered: DataFrame, least: float, ahead: int | None = None) -> DataFrame:
    """Pairs (a, b) of texts with the same ``key`` that aren't connected and may be similar, and how far their counts ``differ``.

    ``ordered`` has the columns key, doc_id, root, n and cells. In each partition, the rows of a key follow one another.
    Each is compared with the next ``ahead``, or with all. The counts per cell differ at most by what the texts differ
    in, so they rule out nearly all pairs that aren't similar, and none that are.
    """
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for frame in frames:
            if frame.empty:
                continue
            frame = frame if last is None else pd.concat([last, frame], ignore_index=True)
            key, size, ids, root = (frame[c].to_numpy() for c in ("key", "n", "doc_id", "root"))
            cells = np.frombuffer(b"".join(frame["cells"]), np.uint8).reshape(len(frame), -1).astype(np.int16)
            ends = np.flatnonzero(np.diff(key)) + 1
            longest = int(np.diff(ends, prepend=0, append=len(key)).max())
            for step in range(1, longest if ahead is None else min(ahead + 1, longest)):
                near = np.flatnonzero((key[step:] == key[:-step]) & (root[step:] != root[:-step]))
                total = size[near] + size[near + step]
                most = total - 2 * np.ceil(least * total / (1 + least) - 1e-9)
                fits = np.abs(size[near] - size[near + step]) <= most
                near, most = near[fits], most[fits]
                differ = np.abs(cells[near] - cells[near + step]).sum(axis=1)
                near, differ = near[differ <= most], differ[differ <= most]
                if len(near):
                    yield pd.DataFrame({"a": np.maximum(ids[near], ids[near + step]), "b": np.minimum(ids[near], ids[near + step]), "differ": differ})
            last = frame.iloc[max(ends[-1] if len(ends) else 0, len(frame) - ahead if ahead else 0):]

    kind = ordered.schema["doc_id"].dataType.simpleString()
    return ordered.mapInPandas(scan, f"a {kind}, b {kind}, differ long").distinct()


def _neighbours(texts: DataFrame, samples: int, least: float, ahead: int) -> DataFrame:
    """Pairs of texts that aren't connected, stand close together in an order by their samples and may be similar.

    ``texts`` has the columns bucket, sample (the number of the one that the bucket shares), doc_id, root, n, cells and
    samples. The texts of a bucket are sorted by their samples from the shared one on and compared with the next ``ahead``.
    """
    turned = F.concat(F.slice("samples", F.col("sample") + 1, 4), F.slice("samples", F.lit(1), F.greatest(F.lit(0), F.col("sample") + 4 - samples)))
    order = ["key", "turned", F.xxhash64("doc_id")]
    ordered = texts.select(F.col("bucket").alias("key"), turned.alias("turned"), "doc_id", "root", "n", "cells").repartitionByRange(*order).sortWithinPartitions(*order)
    return _candidates(ordered.drop("turned"), least, ahead)


def _every_pair(texts: DataFrame, least: float, block: int) -> DataFrame:
    """All pairs of texts of a bucket that aren't connected and may be similar.

    ``texts`` has the columns bucket, size (of the bucket), doc_id, root, n and cells. Large buckets are dealt into blocks
    of about ``block`` texts, and each block meets each other one on its own, so no task holds a whole bucket.
    """
    blocks = F.ceil(F.col("size") / block)
    own = F.pmod(F.xxhash64(F.lit("block"), "doc_id"), blocks)
    dealt = texts.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    key = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("key")
    return _candidates(dealt.select(key, "doc_id", "root", "n", "cells").repartition("key").sortWithinPartitions("key"), least)


def _apart(members: DataFrame, links: DataFrame, tasks: int) -> DataFrame:
    """The rows of ``members`` whose bucket holds texts that ``links`` don't connect, with the ``root`` of each text."""
    roots = components(links).select(F.col("node").alias("doc_id"), "root")
    rooted = saved(members.drop("root").join(roots, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id")).coalesce(tasks))
    apart = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    return saved(rooted.join(apart.select("bucket"), "bucket").coalesce(tasks))


def _links(docs: DataFrame, sketches: DataFrame, samples: int, least: float, ahead: int, block: int = 1024) -> DataFrame:
    """Pairs of similar documents (a, b) that connect those which are similar and share a bucket."""
    tasks = tasks_for(sketches.count())  # for all tables without texts or sketches
    buckets = sketches.select("doc_id", F.posexplode("samples").alias("sample", "value")).select("doc_id", "sample", F.xxhash64("sample", "value").alias("bucket"))
    shared = saved(buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1").coalesce(tasks))
    members = saved(buckets.join(F.broadcast(shared) if shared.count() <= 1_000_000 else shared, "bucket").coalesce(tasks))
    weights = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    leaders = members.join(weights, "doc_id").groupBy("bucket").agg(F.max(F.struct("weight", "doc_id"))["doc_id"].alias("leader"))
    met = members.join(leaders, "bucket").filter("doc_id != leader").groupBy("doc_id", "leader").agg(F.count("*").alias("common"))
    closest = met.groupBy("doc_id").agg(F.max(F.struct("common", "leader")).alias("best"))
    links = _similar(closest.select(F.col("doc_id").alias("a"), F.col("best.leader").alias("b")), docs, least, tasks)

    apart = _apart(members, links, tasks)
    near = saved(_neighbours(apart.join(sketches, "doc_id"), samples, least, ahead).select("a", "b").coalesce(tasks))
    links = links.union(_similar(near, docs, least, tasks))

    # What is still apart is compared in full: first each text with the one most like it, then all that this leaves apart.
    apart = _apart(apart, links, tasks)
    rest = _every_pair(apart.join(sketches.select("doc_id", "n", "cells"), "doc_id"), least, block)
    rest = saved(rest.join(near, ["a", "b"], "left_anti").coalesce(tasks))
    first = saved(rest.groupBy("a").agg(F.min(F.struct("differ", "b"))["b"].alias("b")).coalesce(tasks))
    links = links.union(_similar(first, docs, least, tasks))
    roots = components(links)
    root = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
    left = rest.join(first, ["a", "b"], "left_anti").join(root("a"), "a", "left").join(root("b"), "b", "left")
    return links.union(_similar(left.filter(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"), docs, least, tasks))


def find_near_duplicates(docs: DataFrame, least: float = 0.8, samples: int = 20, size: int = 4, ahead: int = 64) -> DataFrame:
    """Groups of near copies: documents connected by pairs that share at least ``least`` of their shingles in order.

    ``docs`` needs the columns doc_id and text; others are ignored. Case and punctuation don't count. Returns one row
    per doc_id: doc_id, group_id (the smallest doc_id of its group), group_size and kept (true for that document).

    Texts with the same words are copies, texts without any word (null, empty) included. Texts of fewer than five
    words are similar only if they have the same words. Rows that repeat a doc_id are one document with several
    texts. Rows without a doc_id have no identity and are left out. No rows give no rows.

    Similar texts agree in each of the ``samples`` with a probability of about ``least ** size``, so nearly all pairs at
    the threshold share a bucket. All that do are connected. ``ahead`` says how many neighbours in an order are compared
    before the texts of a bucket that is still apart are compared in full; it decides on the time, not on the groups.
    """
    sketches = saved(_sketches(docs, samples, size))
    copies = sketches.groupBy("f0", "f1").agg(F.min("doc_id").alias("first"))
    same_words = sketches.select("doc_id", "f0", "f1").join(copies, ["f0", "f1"])
    # One document of each group of copies takes part in the search.
    firsts = sketches.join(copies, ["f0", "f1"]).filter("doc_id = first and size(samples) > 0").select("doc_id", "n", "cells", "samples").dropDuplicates(["doc_id"])
    links = _links(docs, saved(firsts), samples, least, ahead)
    roots = components(links.union(same_words.filter("doc_id != first").select("doc_id", "first")))
    groups = saved(join_same(sketches.select("doc_id").distinct(), roots.withColumnRenamed("node", "doc_id"), ["doc_id"], "left")
                   .select("doc_id", F.coalesce("root", "doc_id").alias("group_id")))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select("doc_id", "group_id", "group_size", (F.col("doc_id") == F.col("group_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of near copies.

    Rows count as documents of their own if they differ in doc_id or text, so those without a doc_id take part too.
    """
    key = F.xxhash64(utf8()).alias("text_key")
    row = F.xxhash64(F.col("doc_id").isNull(), "doc_id", utf8())
    found = find_near_duplicates(docs.select(row.alias("doc_id"), "text"), **options).filter("not kept").select(F.col("doc_id").alias("row"))
    rows = docs.select("doc_id", key, row.alias("row"))
    return keep_one_each(docs, saved(rows.join(found, "row").select("doc_id", "text_key").distinct()))
