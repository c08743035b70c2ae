"""Helpers shared by the text jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnforge.workspace import saved


def join_same(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``columns``, where null equals null; the result has them once, from the left side."""
    other = {name: f"{name} (right side)" for name in columns}
    condition = F.lit(True)
    for name, renamed in other.items():
        condition &= F.col(f"`{name}`").eqNullSafe(F.col(f"`{renamed}`"))
    return left.join(right.withColumnsRenamed(other), condition, how).drop(*other.values())


def utf8(text: str = "text") -> Column:
    """A text column's bytes; a null text counts as empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def text_pieces(data: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """Cut ``data`` at spaces into pieces of about ``size`` bytes, so that splitting a long text takes bounded memory."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end


def texts_of(docs: DataFrame, ids: DataFrame, broadcast_ids: int = 1_000_000, tasks: int | None = None) -> DataFrame:
    """doc_id and text of the documents named by ``ids`` (gathered in ``tasks`` tasks); if these are few, the other texts stay where they are."""
    ids = saved(ids.distinct().coalesce(tasks) if tasks else ids.distinct())
    return docs.select("doc_id", "text").join(F.broadcast(ids) if ids.count() <= broadcast_ids else ids, "doc_id")


def keep_one_each(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``dropped`` names by doc_id and text_key, and with one row of those that repeat both.

    ``text_key`` is the xxhash64 of the text's bytes.
    """
    key = ["doc_id", "text_key (of the row)"]
    rows = docs.withColumn(key[1], F.xxhash64(utf8()))
    dropped = dropped.select("doc_id", F.col("text_key").alias(key[1]))
    repeated = saved(rows.groupBy(*key).agg(F.count("*").alias("rows")).filter("rows > 1").select(*key))
    # Only repeated rows are gathered by their key; all others stay where they are if few are dropped.
    single = join_same(rows, dropped.union(repeated), key, "left_anti")
    first = join_same(join_same(rows, repeated, key, "left_semi").dropDuplicates(key), dropped, key, "left_anti")
    return single.union(first).drop(key[1])


def bounded_sample(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """At most ``rows`` rows of ``df``, chosen by a hash of ``key``; all of them if there are no more."""
    total = df.count()
    part = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30))
    return df if total <= rows else df.filter(part < int((1 << 30) * rows / total)).limit(rows)
