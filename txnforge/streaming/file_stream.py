"""Feed tables read as streams of arriving parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnforge.sources.scan import check_part_files, conform_frame, resolve_columns

FILE = "_file"


def table_stream(
    spark: SparkSession, source: str, schema: T.StructType, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the files under ``source``, bound to the schema of table ``name``, with each row's file in ``_file``.

    The schema of every file already present is checked first, so a missing
    column fails the query before it starts; with no file present yet the
    stream reads files under the fixed schema.
    """
    try:
        present = spark.read.parquet(source).schema
    except AnalysisException:
        present = schema
    else:
        check_part_files(spark, source, schema, name)
    resolve_columns(present, schema, source)
    reader = spark.readStream.schema(present)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform_frame(reader.parquet(source), schema, name, [F.col("_metadata.file_path").alias(FILE)])
