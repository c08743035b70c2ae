"""Prepare a corpus for language-model training, from raw documents to token ids.

Every stage takes the session, the documents that its predecessor kept and the
folder of tables, and is written to Parquet before the next one reads it::

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnforge.llm import bpe, toxicity
from txnforge.llm.exact_duplicates import drop_exact_duplicates
from txnforge.llm.mixing import mix_documents
from txnforge.llm.near_duplicates import drop_near_duplicates
from txnforge.llm.queries import documents, toxicity_model
from txnforge.workspace import new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier rates as toxic."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards flatter shares of sources, languages and topics."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts as token ids, and decode them again."""
    tokens = bpe.encode_documents(docs, bpe.Vocabulary.read())
    return tokens.select("doc_id", "ids", F.size("ids").alias("n_tokens"), "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the tokens of what is left."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        folder = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
