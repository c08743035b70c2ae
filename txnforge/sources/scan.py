"""Typed scans: bind stored tables to their fixed schemas.

A scan resolves every schema column in the input by name without regard to
case, casts it to the schema type, lower-cases the name and drops columns
outside the schema. It checks the input's schema from file metadata only,
that of every part file included, so a missing column or a lossy type fails
the job before it reads any row; it never fills a missing column with NULLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnforge.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """The input lacks a required column or holds one of an unusable type."""


_TEXT_SOURCES = (
    T.StringType,
    T.CharType,
    T.VarcharType,
    T.BooleanType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.DecimalType,
    T.DateType,
    T.TimestampNTZType,
)
_DOUBLE_SOURCES = (T.DoubleType, T.FloatType, T.ByteType, T.ShortType, T.IntegerType)


def _convert(column: Column, source: T.DataType, target: T.DataType, where: str) -> Column:
    """Cast ``column`` from ``source`` to ``target`` when that loses nothing."""
    if source == target:
        return column
    if isinstance(target, T.StringType) and isinstance(source, _TEXT_SOURCES):
        return column.cast(target)
    if isinstance(target, T.DoubleType) and isinstance(source, _DOUBLE_SOURCES):
        return column.cast(target)
    if isinstance(target, T.TimestampNTZType) and isinstance(source, T.TimestampType):
        # An instant becomes its UTC wall-clock time, whatever the session zone.
        return F.timestamp_add(
            "MICROSECOND", F.unix_micros(column), F.lit("1970-01-01 00:00:00").cast(target)
        )
    if isinstance(target, T.TimestampNTZType) and isinstance(source, T.DateType):
        return column.cast(target)
    if isinstance(target, T.StructType) and isinstance(source, T.StructType):
        fields = resolve_columns(source, target, where)
        return F.when(
            column.isNotNull(),
            F.struct(
                *[
                    _convert(column.getField(actual.name), actual.dataType, wanted.dataType,
                             f"{where}.{wanted.name}").alias(wanted.name)
                    for wanted, actual in fields
                ]
            ),
        )
    raise SchemaMismatch(f"column {where} has type {source.simpleString()}, "
                         f"which does not cast to {target.simpleString()} without loss")


def resolve_columns(
    actual: T.StructType, wanted: T.StructType, where: str
) -> list[tuple[T.StructField, T.StructField]]:
    """Pair each wanted field with the one input field of the same name, any case.

    Raises ``SchemaMismatch`` when a field is missing or matched twice.
    """
    by_lower: dict[str, list[T.StructField]] = {}
    for f in actual.fields:
        by_lower.setdefault(f.name.lower(), []).append(f)
    pairs, missing = [], []
    for w in wanted.fields:
        found = by_lower.get(w.name.lower(), [])
        if not found:
            missing.append(w.name)
        elif len(found) > 1:
            raise SchemaMismatch(f"{where}: column {w.name} matches {[f.name for f in found]}")
        else:
            pairs.append((w, found[0]))
    if missing:
        raise SchemaMismatch(f"{where}: missing required column(s) {missing}")
    return pairs


def conform_frame(df: DataFrame, schema: T.StructType, name: str = "input", keep: Sequence[str] = ()) -> DataFrame:
    """Bind an already loaded frame to ``schema`` (see the module docstring); columns to ``keep`` stay beside it."""
    pairs = resolve_columns(df.schema, schema, name)
    cols = []
    for wanted, actual in pairs:
        if actual.name == wanted.name and actual.dataType == wanted.dataType:
            cols.append(f"`{wanted.name}`")
        else:
            expr = _convert(F.col(f"`{actual.name}`"), actual.dataType, wanted.dataType, f"{name}.{wanted.name}")
            cols.append(expr.alias(wanted.name))
    return df.select(*cols, *keep)


def _leaves(schema: T.StructType, prefix: str = "") -> Iterator[str]:
    """Lower-case dotted names of all columns that hold values."""
    for field in schema.fields:
        name = prefix + field.name.lower()
        if isinstance(field.dataType, T.StructType):
            yield from _leaves(field.dataType, f"{name}.")
        else:
            yield name


# Hadoop's names of object stores, and those that Arrow opens them by.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss", "gs": "gs"}


def arrow_uri(path: str) -> str:
    """The address by which Arrow opens a file that Spark names ``path``."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return "file://" + quote("/" + rest.lstrip("/"), safe="/")
    if scheme in ("wasb", "wasbs"):
        rest = rest.replace(".blob.", ".dfs.", 1)
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"


def check_files(files: DataFrame, schema: T.StructType, name: str = "input") -> None:
    """Raise ``SchemaMismatch`` if any of the parquet ``files`` (column path) lacks a column of ``schema``.

    Tasks read the footers. Those on storage that Arrow can't open are read through Spark, one after the other. A
    column that the folder names give (``name=value``) need not be in the files.
    """
    spark, wanted = files.sparkSession, set(_leaves(schema))

    def lacking(present: set[str], file: str) -> list[str]:
        folders = {part.split("=")[0].lower() for part in file.split("/")[:-1] if "=" in part}
        return sorted(wanted - present - folders)

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq
        from pyarrow import ArrowException, fs

        for frame in frames:
            rows = []
            for file in frame["path"]:
                try:
                    system, at = fs.FileSystem.from_uri(arrow_uri(file))
                    with system.open_input_file(at) as opened:
                        footer = pq.ParquetFile(opened).schema
                        rows.append((file, lacking({footer.column(i).path.lower() for i in range(len(footer))}, file)))
                except (ArrowException, OSError, ImportError):
                    rows.append((file, None))
            faulty = [(file, missing) for file, missing in rows if missing is None or missing]
            if faulty:
                yield pd.DataFrame(faulty, columns=["path", "missing"])

    for row in files.select("path").mapInPandas(check, "path string, missing array<string>").toLocalIterator():
        missing = row.missing
        if missing is None:
            missing = lacking(set(_leaves(spark.read.parquet(row.path).schema)), row.path)
        if missing:
            raise SchemaMismatch(f"{name}: {row.path} lacks required column(s) {missing}")


def check_part_files(spark: SparkSession, path: str, schema: T.StructType, name: str = "input") -> None:
    """``check_files`` on all files under ``path``. Spark takes a table's schema from one of them, so one needs no check."""
    files = spark.read.format("binaryFile").load(path).select("path")
    if files.limit(2).count() == 2:
        check_files(files, schema, name)


def typed_scan(spark: SparkSession, path: str, schema: T.StructType, name: str = "input") -> DataFrame:
    """Read the parquet table at ``path`` under ``schema``, which each of its files must have."""
    table = conform_frame(spark.read.parquet(path), schema, name)
    check_part_files(spark, path, schema, name)
    return table


def scan_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Typed scan of ``<tables_dir>/<table>.parquet`` under the table's fixed schema."""
    return typed_scan(spark, f"{tables_dir.rstrip('/')}/{table}.parquet", TABLE_SCHEMAS[table], table)


def read_catalog_table(spark: SparkSession, qualified_name: str, table: str) -> DataFrame:
    """Typed read of a catalog table such as ``db.name`` under ``table``'s schema, which each of its parquet files must have."""
    frame = conform_frame(spark.table(qualified_name), TABLE_SCHEMAS[table], qualified_name)
    details = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}").collect()}
    if (details.get("Provider") or "").lower() == "parquet" and details.get("Location"):
        check_part_files(spark, details["Location"], TABLE_SCHEMAS[table], qualified_name)
    return frame
