"""Exact duplicate texts, found by naming blocks of text with integers.

Each text is cut into blocks of a fixed number of bytes. The distinct blocks are
sorted and each gets an integer name. Adjacent names of a text are then paired,
and the distinct pairs are sorted and named in turn, until every text has a
single name. Two texts have the same number of blocks and the same name exactly
when they are identical, since only equal blocks and equal pairs share a name.

Blocks cross the network once, after equal ones have met on each side. Names
find their way back by a 128-bit hash, which is first checked to tell all
distinct blocks apart (and drawn anew if not), so no two blocks are confused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnforge.llm.common import join_same, keep_one_each, utf8
from txnforge.workspace import saved

_KEY = ["doc_id", "text_key"]


def _hashes(value: Column, seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(2 * seed + i), value).alias(f"h{i}") for i in (0, 1)]


def _named(distinct: DataFrame, order: list[str]) -> DataFrame:
    """Distinct rows with integer names that follow their order within each partition."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _block_names(blocks: DataFrame, seed: int = 0) -> tuple[DataFrame, int]:
    """Names of all distinct blocks by their hashes, and the seed under which no two blocks share both hashes."""
    distinct = blocks.select(*_hashes(F.col("block"), seed), "block").distinct()
    names = saved(_named(distinct, ["block"]).select("h0", "h1", "name"))
    if names.groupBy("h0", "h1").count().filter("count > 1").isEmpty():
        return names, seed
    return _block_names(blocks, seed + 1)


def name_texts(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """One row per document with ``blocks`` and ``name``, which together are equal exactly for equal texts.

    Columns: doc_id, text_key (a hash that tells rows with the same doc_id apart), blocks, name.
    """
    data = utf8()
    blocks = docs.select(
        "doc_id", F.xxhash64(data).alias("text_key"), data.alias("data"),
        F.greatest(F.lit(1), F.ceil(F.octet_length(data) / block_bytes)).cast("int").alias("blocks"),
    ).select(
        *_KEY, "blocks",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                                 lambda i: F.substring(F.col("data"), i * block_bytes + 1, F.lit(block_bytes)))).alias("at", "block"),
    )
    names, seed = _block_names(blocks)
    parts = blocks.select(*_KEY, "blocks", "at", *_hashes(F.col("block"), seed)).join(names, ["h0", "h1"])
    parts = saved(parts.select(*_KEY, "blocks", F.col("blocks").alias("left"), "at", "name"))
    done = [parts.filter("left = 1")]
    longest = parts.agg(F.max("blocks")).first()[0] or 1
    while longest > 1:
        pairs = (
            parts.filter("left > 1")
            .groupBy(*_KEY, "blocks", F.ceil(F.col("left") / 2).cast("int").alias("left"), F.floor(F.col("at") / 2).cast("int").alias("at"))
            .agg(F.max(F.expr("if(at % 2 = 0, name, -1)")).alias("a"), F.max(F.expr("if(at % 2 = 1, name, -1)")).alias("b"))
        )
        named = saved(_named(pairs.select("a", "b").distinct(), ["a", "b"]))
        parts = saved(pairs.join(named, ["a", "b"]).select(*_KEY, "blocks", "left", "at", "name"))
        done.append(parts.filter("left = 1"))
        longest = (longest + 1) // 2
    whole = done[0]
    for more in done[1:]:
        whole = whole.unionByName(more)
    return whole.groupBy(*_KEY).agg(F.max("blocks").alias("blocks"), F.max("name").alias("name"))


def _members(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """One row per document: doc_id, text_key, and keep_id and group_size of its group of identical texts."""
    named = saved(name_texts(docs, block_bytes))
    groups = named.groupBy("blocks", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, ["blocks", "name"])


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Which document of each group of identical texts stays: the one with the largest doc_id.

    ``docs`` needs the columns doc_id and text; others are ignored. Returns one row per document: doc_id,
    keep_id (the document that stays), group_size, kept, and text_sha256 (of the UTF-8 text, lower-case hex).

    A null text counts as empty, and empty texts are equal. A row that repeats both doc_id and text is the
    same document and is reported once. A null doc_id is smaller than any other. No rows give no rows.
    """
    digests = docs.select("doc_id", F.xxhash64(utf8()).alias("text_key"), F.sha2(utf8(), 256).alias("text_sha256")).distinct()
    return join_same(digests, _members(docs, block_bytes), _KEY).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text: that of the largest doc_id, or any if rows repeat both doc_id and text."""
    return keep_one_each(docs, saved(_members(docs).filter("not doc_id <=> keep_id").select(*_KEY)))
