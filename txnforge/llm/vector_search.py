"""Nearest neighbours by inner product, found by multi-index hashing.

Vectors become binary codes: they are rotated such that the signs of their
coordinates lose little (iterative quantisation), and each sign gives a bit.
A code is split into substrings of 8 bits, each with an index of its own. Near
vectors differ in few bits, and in one of the substrings in fewer still. So a
search probes, in each index, first the same substring, then those that differ
in one bit, in two and so on, until it is unlikely that a nearer vector differs
in more bits in every substring. The vectors found are ranked by exact scores.

The rows are dealt out in blocks of bounded size. Each block of queries meets
each block of rows in one task, which builds the indexes of its rows, and only
the nearest rows of each block move on. Queries with the same substring probe
an index together, as one product of matrices.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnforge.llm.common import bounded_sample
from txnforge.workspace import saved

_BITS = 8
# The 8-bit differences with 0, 1, 2, ... 8 bits set.
_FLIPS = [np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8)) == n) for n in range(_BITS + 1)]


@dataclass
class Codes:
    """A rotation learned from a sample; ``largest`` is the norm of the longest vector, both after division by ``scale``.

    One more coordinate gives all vectors the same length, so that a smaller angle means a larger inner product.
    """

    rotation: np.ndarray
    largest: float
    scale: float = 1.0

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors / self.scale
        rest = np.sqrt(np.maximum(0, self.largest**2 - (vectors**2).sum(axis=1)))
        return self._pack(np.column_stack([vectors, rest]))

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return self._pack(np.column_stack([vectors / self.scale, np.zeros(len(vectors))]))

    def _pack(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, largest: float, bits: int = 128, steps: int = 20) -> Codes:
    """Learn a rotation of the sample for each group of as many bits as there are dimensions."""
    rest = np.sqrt(np.maximum(0, largest**2 - (sample**2).sum(axis=1)))
    data = np.column_stack([sample, rest])
    width = data.shape[1]
    random, parts = np.random.default_rng(0), []
    while sum(p.shape[1] for p in parts) < bits:
        rotation = np.linalg.qr(random.normal(size=(width, width)))[0]
        for _ in range(steps):  # the rotation that brings the data closest to their signs
            u, _, v = np.linalg.svd(data.T @ np.sign(data @ rotation))
            rotation = u @ v
        parts.append(rotation)
    return Codes(np.column_stack(parts)[:, :bits], largest)


def _missed(share: np.ndarray, flips: int, indexes: int) -> np.ndarray:
    """The chance that codes which differ in this share of their bits differ in more than ``flips`` bits in every substring."""
    within = sum(math.comb(_BITS, n) * share**n * (1 - share) ** (_BITS - n) for n in range(flips + 1))
    return (1 - within) ** indexes


def search_block(codes: Codes, ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 missed: float = 0.01, at_once: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of ``rows`` for each query, itself left out: ids of queries and rows, and scores.

    The search of a query ends when a vector as near as the k-th found would be missed with a chance of at most ``missed``.
    About ``at_once`` pairs of a query and a row are held at a time.
    """
    row_codes, query_codes = codes.of_rows(rows), codes.of_queries(queries)
    indexes = row_codes.shape[1]
    order = np.argsort(row_codes, axis=0, kind="stable")
    starts = [np.searchsorted(row_codes[order[:, i], i], np.arange(257)) for i in range(indexes)]
    norms = np.linalg.norm(queries / codes.scale, axis=1)
    # Products of matrices round otherwise than the exact scores: pairs this close to the k-th are looked at too.
    slack = 1e-12 * norms * codes.largest * codes.scale * codes.scale
    least = np.full(len(queries), -np.inf)  # the k-th score so far
    best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def ranked(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best of ``best`` and the pairs found, ties by the smaller id; several indexes may find the same pair."""
        query, row = (np.concatenate(x) for x in zip(*found))
        own = ids[row] != query_ids[query]
        query, row = query[own], row[own]
        score = np.einsum("ij,ij->i", rows[row], queries[query])
        query, row, score = (np.concatenate(x) for x in zip(best, (query, row, score)))
        by = np.lexsort((ids[row], -score, query))
        query, row, score = query[by], row[by], score[by]
        new = np.append(True, (query[1:] != query[:-1]) | (row[1:] != row[:-1]))[: len(query)]
        query, row, score = query[new], row[new], score[new]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        least[query[place == k - 1]] = score[place == k - 1]
        return query[place < k], row[place < k], score[place < k]

    going = np.arange(len(queries))
    for flips, masks in enumerate(_FLIPS):
        found, held = [], 0
        for i in range(indexes):
            asked = going[np.argsort(query_codes[going, i], kind="stable")]
            for group in np.split(asked, np.flatnonzero(np.diff(query_codes[asked, i])) + 1):
                near = np.concatenate([order[starts[i][v] : starts[i][v + 1], i] for v in query_codes[group[0], i] ^ masks])
                vectors, step = rows[near], max(1, at_once // max(1, len(near)))
                for part in (group[at : at + step] for at in range(0, len(group), step) if len(near)):
                    query, row = np.divmod(np.flatnonzero(queries[part] @ vectors.T >= (least[part] - slack[part])[:, None]), len(near))
                    found.append((part[query], near[row]))
                    held += len(query)
                    if held > at_once:
                        best, found, held = ranked(found), [], 0
            if found and (held > k * len(queries) or i == indexes - 1):
                best, found, held = ranked(found), [], 0
        cosine = least[going] / codes.scale / codes.scale / (codes.largest * norms[going])
        going = going[_missed(np.arccos(np.clip(cosine, -1, 1)) / np.pi, flips, indexes) > missed]
        if not len(going):
            break
    return query_ids[best[0]], ids[best[1]], best[2]


def _usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, bits: int = 128, sample: int = 4096,
            rows_per_block: int = 8192, queries_per_block: int = 4096) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row for which ``is_query`` holds, itself left out.

    ``vectors`` needs the columns vec_id and embedding; others are ignored unless ``is_query`` names them. Returns
    query_id, rank (from 1), vec_id and score, ties by the smaller vec_id; fewer than ``k`` rows where there are no more.

    Vectors take no part if they are null, zero, or hold null, NaN or infinite components, or have no vec_id, or a
    length other than the most common one. Rows that repeat a vec_id count as one, that with the smallest vector.
    The result is approximate: a near row is missed where all substrings of its code differ in more bits than were probed.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("query"))
    usable = usable.filter(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    usable = saved(usable.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("query").alias("query")))
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    usable = usable.filter(F.size("vector") == (sizes["size"] if sizes else 0))
    # Divided by the largest component, no vector is too long for its norm to be a finite number.
    scale = usable.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 1.0
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + (x / scale) * (x / scale)))
    total, asked, largest = usable.agg(F.count("*"), F.count_if("query"), F.max(norm)).first()
    if not total:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    fitted = np.array([r["vector"] for r in bounded_sample(usable.select("vec_id", "vector"), sample, "vec_id").collect()])
    codes = replace(learn_codes(fitted / scale, largest, bits), scale=scale)
    row_blocks, query_blocks = -(-total // rows_per_block), -(-max(asked, 1) // queries_per_block)
    deal = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = usable.select(deal(row_blocks).alias("row_block"), "vec_id", "vector", every(query_blocks).alias("query_block"))
    queries = usable.filter("query").select(deal(query_blocks).alias("query_block"), "vec_id", "vector", every(row_blocks).alias("row_block"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        sides = (x for side in (left, right) for x in (side["vec_id"].to_numpy(), np.stack(side["vector"])))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), search_block(codes, *sides, k))))

    blocks = rows.groupBy("row_block", "query_block").cogroup(queries.groupBy("row_block", "query_block"))
    found = blocks.applyInPandas(search, "query_id long, vec_id long, score double")
    # At most k rows for each block of rows meet here.
    ranked = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("at", "near")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"), (-F.col("near.far")).alias("score"))
