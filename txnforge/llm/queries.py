"""Ready-made jobs over a folder of tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnforge.llm import bpe, personal_data, toxicity, vector_search
from txnforge.llm.exact_duplicates import find_exact_duplicates
from txnforge.llm.fill_in_middle import fill_in_middle, restored
from txnforge.llm.licenses import scan_licenses
from txnforge.llm.mixing import sampling
from txnforge.llm.near_duplicates import find_near_duplicates
from txnforge.llm.ngram_join import join_similar
from txnforge.llm.repeated_lines import drop_recurring_lines
from txnforge.llm.sharding import assign_shards
from txnforge.llm.source_audit import audit_sources


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether the label of a document is kept for evaluation, which holds for about a fifth."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.Toxicity:
    """The classifier trained on the labels that are not held out."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out()).select("doc_id", "toxic")
    return toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are near copies of one another."""
    return find_near_duplicates(documents(spark, tables_dir))


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names."""
    return scan_licenses(documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return vector_search.nearest(vectors, F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)), k=20)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, by a classifier that has not seen the held-out labels."""
    docs = documents(spark, tables_dir)
    scored = toxicity.score(docs, toxicity_model(spark, docs, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts and the document of each that stays."""
    return find_exact_duplicates(documents(spark, tables_dir))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text decoded from them."""
    return bpe.token_digests(documents(spark, tables_dir), bpe.Vocabulary.read())


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document."""
    docs = documents(spark, tables_dir)
    return personal_data.find_personal_data(docs, personal_data.train(docs))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the lines that recur across documents."""
    return drop_recurring_lines(documents(spark, tables_dir))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal size."""
    return assign_shards(documents(spark, tables_dir), shards=8)


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's sampling probability under flatter shares of sources, languages and topics, and whether it is kept."""
    return sampling(documents(spark, tables_dir)).select("doc_id", "source", "lang", "sampling.*")


def fill_in_middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each text is rearranged to train filling in its middle, and digests of the output and of the text restored from it."""
    digests = {f"{name}_sha256": F.sha2(text, 256) for name, text in (("output", F.col("output")), ("restored", restored()))}
    return fill_in_middle(documents(spark, tables_dir)).withColumns(digests).drop("output")


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language diverge, and the terms that stand out in each."""
    return audit_sources(documents(spark, tables_dir))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents connected by word 4-grams that they share almost entirely."""
    return join_similar(documents(spark, tables_dir))
