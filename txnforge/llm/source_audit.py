"""How far the sources of a corpus diverge in the words they use.

Tasks fold whole documents into stripes: for each term, the number of documents
that hold it and its count in each source. Stripes are sent on when they fill up
and merged by term. The merged stripes give the terms that are kept, each source's
share of them, and from these the divergence of every two sources and the terms
that stand out most in each source.

All figures are integers, so a rerun gives exactly the same. A share is given in
billionths and smoothed, so that terms which a source lacks have one too. The
divergence of shares p and q is their triangular one, (p - q)^2 / (p + q).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnforge.llm.common import text_pieces
from txnforge.operators.joins import lookup_join
from txnforge.workspace import saved

# Terms are runs of ASCII letters, in lower case, and of all characters beyond ASCII.
_AS_TERMS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else ord(" ") for b in range(256))

def _stripes(docs: DataFrame, most_entries: int) -> DataFrame:
    """One row per term of a language: documents, lang_count and its count in each of the ``sources`` that use it."""

    def rows(stripes: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (documents, counts) in stripes.items():
            n = len(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(counts), pa.binary()).cast(pa.string()),
                 pa.array([documents[term] for term in counts], pa.int64()), pa.array(list(counts.values()), pa.int64())],
                names=["lang", "source", "term", "documents", "count"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes: dict = defaultdict(lambda: (Counter(), Counter()))
        entries = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                documents, counts = stripes[lang, source]
                entries -= len(counts)
                own: set[bytes] = set()
                for piece in text_pieces(text.encode("utf-8", "replace").translate(_AS_TERMS)):
                    terms = piece.split()
                    counts.update(terms)
                    own.update(terms)
                documents.update(own)
                entries += len(counts)
                if entries > most_entries:
                    yield from rows(stripes)
                    stripes.clear()
                    entries = 0
        yield from rows(stripes)

    folded = docs.mapInArrow(fold, "lang string, source string, term string, documents long, count long")
    by_source = folded.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"))
    return by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("lang_count"), F.collect_list(F.struct("source", "count")).alias("sources"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths: 1 + floor(10^9 (count + 2) / (total + 2 terms)); null if there are no terms."""
    billions = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")  # may exceed 64 bits
    return F.when(terms > 0, F.call_function("div", billions, (total + 2 * terms).cast("decimal(20,0)")) + 1)


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _groups(docs: DataFrame, stripes: DataFrame, entries: DataFrame) -> DataFrame:
    """Every language's sources: total count and number of terms they use, the language's, and the share of a term they lack."""
    used = entries.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("used"))
    langs = stripes.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    return groups.withColumn("absent", _share(F.lit(0), F.col("total"), F.col("terms")))


def _between_sources(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of every two sources of a language, summed over all its terms: lang, source, item, value.

    Only terms that both sources use are looked at pair by pair. For the others one of the shares is that of an
    absent term, so terms with the same share in the other source count together.
    """
    one, two = F.col("one"), F.col("two")
    stripes = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "absent")).alias("sources"))
    both = (
        stripes.select("lang", "sources", F.explode("sources").alias("one"))
        .select("lang", "one", F.explode(F.filter("sources", lambda two: two["source"] != F.col("one.source"))).alias("two"))
        .groupBy("lang", one["source"].alias("source"), two["source"].alias("item"))
        .agg(F.sum(_divergence(one["share"], two["share"]) - _divergence(one["share"], two["absent"])
                   - _divergence(one["absent"], two["share"]) + _divergence(one["absent"], two["absent"])).alias("both"))
    )
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"), F.col("used").alias("item_used"))
    alike = shares.groupBy("lang", "source", "share").agg(F.count("*").alias("n")).join(other, "lang").filter("source != item")
    alone = alike.groupBy("lang", "source", "item").agg(F.sum(F.col("n") * _divergence(F.col("share"), F.col("item_absent"))).alias("alone"))
    reverse = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("alone").alias("item_alone"))

    neither = (F.col("terms") - F.col("used") - F.col("item_used")) * _divergence(F.col("absent"), F.col("item_absent"))
    pairs = groups.join(other, "lang").filter("source != item").select("lang", "source", "item", F.coalesce(neither, F.lit(0)).alias("neither"))
    for part in (both, alone, reverse):
        pairs = pairs.join(part, ["lang", "source", "item"], "left")
    return pairs.fillna(0).select("lang", "source", "item", F.expr("neither + both + alone + item_alone").alias("value"))


def audit_sources(docs: DataFrame, min_documents: int = 10, top_terms: int = 10, most_entries: int = 1_000_000) -> DataFrame:
    """How far each source of a language diverges from its other sources, and by which terms from the language.

    ``docs`` needs the columns text, lang and source; others are ignored. Null counts as empty in all three. A term
    counts if at least ``min_documents`` documents of the language hold it. Returns lang, source, part, item, value and
    rank (from 1 per source and part, largest value first, then by item):

    - part "pair": item is each other source of the language, value the divergence summed over all terms;
    - part "term": item is a term that is commoner in the source than in the language, value its divergence; only
      the ``top_terms`` first.

    Sources without any counted term have pairs and no terms. Repeated rows count as documents of their own. No rows
    give no rows. A task's stripes hold about ``most_entries`` terms before they are sent on.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    stripes = saved(_stripes(docs, most_entries).filter(F.col("documents") >= min_documents))
    entries = stripes.select("lang", "term", "lang_count", F.inline("sources"))
    groups = saved(_groups(docs, stripes, entries))
    known = groups.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    shares = saved(lookup_join(entries, known, ["lang", "source"], ["_lang", "_source"]).select(
        "lang", "source", "term", "absent", _share(F.col("count"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("lang_share")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = _between_sources(shares, groups).withColumns({"part": F.lit("pair"), "rank": F.row_number().over(order)})
    above = shares.filter("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _divergence(F.col("share"), F.col("lang_share")).alias("value"))
    terms = above.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    return pairs.select(columns).union(terms.select(columns))
