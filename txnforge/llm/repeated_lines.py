"""Removal of lines that recur across documents, also where some of their fields vary.

Lines are sorted into a tree of fixed depth: by their number of words, then by
their words in four runs, from the leading to the last ones. A number is a
variable field wherever it stands. Besides the branch of its own words, a line
follows branches that leave one of the four runs open, so names and other
variable words may stand there. Each leaf is thus a template of its own, however
much other text begins alike. Templates that enough documents follow are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnforge.llm.common import join_same, utf8
from txnforge.workspace import saved

_BLANK = " \t\r"
_RUNS = ["run0", "run1", "run2", "run3"]


def _lines(docs: DataFrame) -> DataFrame:
    """All lines but empty ones: doc_id, text_key, at, size (number of words) and the hashes of their four runs of words."""
    # The key is computed before the lines are parted, as it would else be computed again for each of them.
    texts = docs.select("doc_id", F.xxhash64(utf8()).alias("text_key"), F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    lines = texts.select("doc_id", "text_key", F.posexplode("lines").alias("at", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(_BLANK))).filter("line != ''")
    # A line of nothing but numbers has no words that could make a template; it recurs only as it is.
    fields = F.when(F.col("line").rlike(r"[^0-9 \t.,:;/()+-]"), F.regexp_replace("line", "[0-9]+", "0")).otherwise(F.col("line"))
    words = lines.select("doc_id", "text_key", "at", F.split(fields, " ").alias("words")).withColumn("size", F.size("words"))
    start = [F.floor(F.col("size") * i / 4).cast("int") for i in range(5)]
    runs = [F.xxhash64(F.slice("words", a + 1, b - a)).alias(name) for name, a, b in zip(_RUNS, start, start[1:])]
    return words.select("doc_id", "text_key", "at", "size", *runs)


def _leaves(lines: DataFrame, open_words: int) -> DataFrame:
    """A row for each leaf that a line reaches, with ``open`` telling whether the leaf leaves a run of words open."""
    exact = F.xxhash64("size", *_RUNS)
    opened = [F.xxhash64("size", F.lit(name), *(r for r in _RUNS if r != name)) for name in _RUNS]
    leaves = F.when(F.col("size") >= open_words, F.array(exact, *opened)).otherwise(F.array(exact))
    return lines.select("doc_id", "text_key", "at", "size", F.posexplode(leaves).alias("branch", "leaf")).withColumn("open", F.col("branch") > 0)


def _needed(min_documents: int, min_words: int, short_documents: int, long_words: int) -> Column:
    """How many texts must share a leaf for its lines to count as recurring."""
    fixed = F.when(F.col("open"), F.floor(F.col("size") * 3 / 4)).otherwise(F.col("size"))
    short = fixed < F.when(F.col("open"), 2 * min_words).otherwise(min_words)
    long = ~F.col("open") & (fixed >= long_words)
    return F.when(short, short_documents).when(long, min(2, min_documents)).otherwise(min_documents)


def drop_recurring_lines(docs: DataFrame, min_documents: int = 5, min_words: int = 4, short_documents: int = 50, long_words: int = 20,
                         open_words: int = 7, broadcast_leaves: int = 500_000) -> DataFrame:
    """Every document's text without the lines whose template recurs across documents.

    ``docs`` needs the columns doc_id and text; others are ignored. Returns one row per row of ``docs``: doc_id,
    text (what is left), n_lines and n_dropped. Empty lines always stay. Null counts as an empty text. Rows that
    repeat doc_id and text get the same result each. No rows give no rows.

    A template recurs if ``min_documents`` texts follow it; exact copies of a text count once. Lines of fewer than
    ``min_words`` words recur by chance more easily, so they need ``short_documents``, as do templates with an open
    run and fewer than twice as many fixed words. Lines of ``long_words`` words or more hardly do: two texts suffice
    if they agree in all words. Lines of fewer than ``open_words`` words have no open run.
    """
    lines = saved(_lines(docs))
    leaves = _leaves(lines, open_words)
    needed = _needed(min_documents, min_words, short_documents, long_words)
    followers = leaves.groupBy("leaf", "text_key").agg(F.first(needed).alias("needed"))
    recurring = saved(followers.groupBy("leaf").agg(F.count("*").alias("texts"), F.first("needed").alias("needed")).filter("texts >= needed").select("leaf"))
    # Few leaves recur as a rule: then the lines needn't cross the network to find out which are theirs.
    few = recurring.limit(broadcast_leaves + 1).count() <= broadcast_leaves
    hits = leaves.join(F.broadcast(recurring) if few else recurring, "leaf", "left_semi")
    dropped = hits.groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("dropped"))
    texts = docs.select("doc_id", F.xxhash64(utf8()).alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    joined = join_same(texts, dropped, ["doc_id", "text_key"], "left")
    lines_of = F.split("text", "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size(lines_of) - 1), "dropped")
    # As the only item of an array, the lines are split once, not again for each of them.
    once = F.array(F.struct(lines_of.alias("lines"), rest.alias("rest")))
    left = F.transform(once, lambda row: F.array_join(F.transform(row["rest"], lambda i: row["lines"][i]), "\n"))[0]
    return joined.select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(left).alias("text"), F.size(lines_of).alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"))
