"""Writing transaction records to partitioned parquet folders and tables.

Writes use dynamic partition overwrite: the job stages its files and, at
commit, replaces exactly the ``processing_date`` partitions it produced.
Other dates are never touched, a rerun of a date leaves one copy of its
rows, and a run stopped part-way leaves only hidden staging files that
readers skip, so the next run of the same date still yields one copy.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnforge.schemas import TRANSACTION_RECORD

PARTITION_COLUMN = "processing_date"


def write_records(records: DataFrame, path: str, partition_column: str = PARTITION_COLUMN, open_files: int = 8) -> None:
    """Write records under ``path``, replacing only the partitions present in ``records``.

    A task keeps up to ``open_files`` dates' files open and writes each row as it comes. Only with more dates does it
    sort its rows by date, which takes a multiple of their size on disk. Small row groups bound the memory of open files.
    """
    spark, setting = records.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, open_files)
    try:
        (
            records.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .option("parquet.block.size", 32 << 20)
            .partitionBy(partition_column)
            .parquet(path)
        )
    finally:
        spark.conf.set(setting, before)


def _quoted(text: str) -> str:
    """The text as it stands between single quotes in a statement."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def clear_partitions(
    spark: SparkSession, path: str, days: Sequence[dt.date | str], partition_column: str = PARTITION_COLUMN
) -> None:
    """Replace the given dates' partitions under ``path`` with no rows.

    A run with no input rows writes no files, which dynamic overwrite cannot
    turn into an empty partition; this issues a static partition overwrite
    with an empty query through a temporary external table over the folder,
    so Spark itself replaces each date's files. The table is dropped after
    (its files stay).
    """
    fields = [f for f in TRANSACTION_RECORD.fields if f.name != partition_column]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    table = f"txnforge_clear_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE `{table}` ({columns}, `{partition_column}` date) USING parquet "
        f"PARTITIONED BY (`{partition_column}`) LOCATION '{_quoted(path)}'"
    )
    try:
        clear_table_partitions(spark, f"`{table}`", days, partition_column)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{table}`")


def clear_table_partitions(
    spark: SparkSession, table: str, days: Sequence[dt.date | str], partition_column: str = PARTITION_COLUMN
) -> None:
    """Replace the given dates' partitions of a partitioned record table with no rows."""
    fields = [f for f in spark.table(table).schema.fields if f.name != partition_column]
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields)
    for day in days:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_column}` = DATE'{day}') "
            f"SELECT {nothing} FROM VALUES (1) AS t(one) WHERE false"
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a record folder back under the contract schema (column order as stored)."""
    return spark.read.schema(TRANSACTION_RECORD).parquet(path)


def save_records_table(
    records: DataFrame, table: str, day: dt.date | str, partition_column: str = PARTITION_COLUMN
) -> None:
    """Save one date's records to a catalog table partitioned by date, replacing only that date.

    The table is created empty if it doesn't exist, so a run stopped part-way can be repeated. The date's old rows go
    when the new ones are complete: a run that fails leaves them. Whoever created the table, and with which options,
    other dates stay.
    """
    spark = records.sparkSession
    fields = [f for f in records.schema.fields if f.name != partition_column]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}, `{partition_column}` date) USING parquet "
        f"PARTITIONED BY (`{partition_column}`)"
    )
    view = f"txnforge_records_{uuid.uuid4().hex}"
    names = ", ".join(f"`{c}`" for c in spark.table(table).columns if c != partition_column)
    records.createTempView(view)
    # A date named in the statement would be emptied before the job starts; dynamic mode replaces what the job wrote.
    mode, before = "spark.sql.sources.partitionOverwriteMode", spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set(mode, "dynamic")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT {names}, DATE'{day}' FROM `{view}`")
    finally:
        spark.conf.set(mode, before)
        spark.catalog.dropTempView(view)
