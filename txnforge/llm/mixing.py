"""Sampling of documents such that sources, languages and topics reach target shares of the words.

Iterative proportional fitting (raking): the words of every combination of
source, language and topic are scaled to the target of each source, then of
each language, then of each topic, again and again, until all targets hold at
once. A combination can't give more words than it has, so its weight is capped
there and the others make up for it. The ratio of a combination's weight to its
words is the probability with which each of its documents is sampled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnforge.workspace import saved


DIMENSIONS = ("source", "lang", "topic")
_CELL = "cell (of the sample)"  # unlike any column of the documents

# The kind of content that a document's topic names: the first pattern found decides.
TOPICS = {
    "legal": r"(?i)licen[cs]e|copyright",
    "contact": r"@[a-z0-9-]+\.|\+[0-9]",
    "table": r" \| [^|]+ \| ",
}


def topic(text: str = "text", patterns: Mapping[str, str] = TOPICS) -> Column:
    """The topic of a text, ``prose`` where no pattern is found."""
    found = F.lit("prose")
    for name, pattern in reversed(patterns.items()):
        found = F.when(F.col(text).rlike(pattern), F.lit(name)).otherwise(found)
    return found


def word_count(text: str = "text") -> Column:
    """The number of words that white space parts; at least 1, so that an empty document can be sampled too."""
    return F.greatest(F.lit(1), F.size(F.split(F.trim(F.coalesce(F.col(text), F.lit(""))), r"\s+"))).cast("long")


def _targets(cells: DataFrame, dimension: str, shares: Mapping[str, float] | None, flatten: float) -> DataFrame:
    """Target share of every value of a dimension, adding up to 1."""
    values = cells.groupBy(dimension).agg(F.sum("words").alias("words"))
    if shares is None:
        share = F.pow("words", F.lit(flatten))
    else:
        share = sum((F.when(F.col(dimension) == value, float(s)).otherwise(0.0) for value, s in shares.items()), F.lit(0.0))
    values = values.select(F.col(dimension).alias("value"), share.alias("share"))
    total = values.agg(F.sum("share")).first()[0]
    return values.withColumn("share", F.col("share") / F.lit(total))


def calibrate(cells: DataFrame, keep: float = 0.8, shares: Mapping[str, Mapping[str, float]] | None = None,
              flatten: float = 0.9, tolerance: float = 1e-3, passes: int = 60, saved_every: int = 3) -> DataFrame:
    """Add the sampling ``probability`` to each combination of source, lang and topic with its number of ``words``.

    ``shares`` may name the target share of each value of a dimension. A dimension without an entry gets the shares
    it has, raised to the power ``flatten``, so that large sources give way to small ones. ``keep`` is the share of
    all words that the sample aims at.

    The fitting ends when a pass changes no probability by more than ``tolerance``: then the targets hold, or as nearly
    as the words at hand allow. If that takes more than ``passes`` passes, it raises a RuntimeError.
    """
    cells = saved(cells)  # they come from the texts, which are read only once that way
    kept = cells.agg(F.sum("words")).first()[0] or 0
    for dimension in DIMENSIONS:
        target = _targets(cells, dimension, (shares or {}).get(dimension), flatten).withColumnRenamed("share", f"{dimension}_share")
        cells = cells.join(target, cells[dimension].eqNullSafe(target["value"])).drop("value")
    cells = saved(cells.withColumn("weight", F.col("words") * F.lit(keep)))
    for i in range(1, passes + 1):
        cells = cells.withColumn("before", F.col("weight"))
        for dimension in DIMENSIONS:
            now = F.sum("weight").over(Window.partitionBy(dimension))
            raked = F.col("weight") * F.col(f"{dimension}_share") * F.lit(keep * kept) / now
            cells = cells.withColumn("weight", F.when(now > 0, F.least(F.col("words").cast("double"), raked)).otherwise(0.0))
        if i % saved_every == 0 or i == passes:
            cells = saved(cells)
            change = cells.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.col("words"))).first()[0] or 0
            if change <= tolerance:
                break
    else:
        raise RuntimeError(f"probabilities still change by {change:.2g} after {passes} passes; allow more passes or a larger tolerance")
    return cells.select(*DIMENSIONS, "words", (F.col("weight") / F.col("words")).alias("probability"))


def sampling(docs: DataFrame, seed: int = 0, broadcast_cells: int = 100_000, **targets) -> DataFrame:
    """``docs`` with the columns topic, n_words, probability and kept in a struct column named ``sampling``.

    Whether a document is kept depends on its doc_id (its text if it has none), ``seed`` and probability alone. Null sources and languages
    are values of their own; an empty or null text counts as one word; rows that repeat a doc_id are kept or left
    together. ``targets`` are those of :func:`calibrate`. No rows give no rows.
    """
    described = docs.withColumn("sampling", F.struct(topic().alias("topic"), word_count().alias("n_words")))
    counted = docs.select("source", "lang", topic().alias("topic"), word_count().alias("words"))
    cells = calibrate(counted.groupBy(*DIMENSIONS).agg(F.sum("words").alias("words")), **targets)
    cells = cells.select(F.col("source").alias("cell_source"), F.col("lang").alias("cell_lang"), F.col("topic").alias("cell_topic"), "probability")
    small = cells.limit(broadcast_cells + 1).count() <= broadcast_cells
    cells = cells.select(F.struct("cell_source", "cell_lang", "cell_topic", "probability").alias(_CELL))
    at = (described["source"].eqNullSafe(cells[_CELL]["cell_source"]) & described["lang"].eqNullSafe(cells[_CELL]["cell_lang"])
          & (described["sampling.topic"] == cells[_CELL]["cell_topic"]))
    own = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    draw = F.pmod(own, F.lit(1 << 53)) / F.lit(float(1 << 53))
    probability = F.col(_CELL)["probability"].alias("probability")
    joined = described.join(F.broadcast(cells) if small else cells, at)
    chosen = F.struct("sampling.topic", "sampling.n_words", probability, (draw < probability).alias("kept"))
    return joined.withColumn("sampling", chosen).drop(_CELL)


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The sampled documents, with the columns of ``docs``."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")  # keeps them apart from the columns added here
    return sampling(docs.select("doc_id", "source", "lang", "text", row), **options).filter("sampling.kept").select("row.*")
