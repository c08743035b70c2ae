"""The command line runs the loads it names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from txnforge.__main__ import parser, run
from txnforge.sources.sink import read_records


def test_daily_and_backfill_commands(spark, data_root, tmp_path):
    tables, out = f"{data_root}/sf0.001", str(tmp_path / "records")
    run(parser().parse_args(["daily", "--tables", tables, "--output", out, "--date", "2024-06-30"]), spark)
    run(parser().parse_args(["backfill", "--tables", tables, "--output", out,
                             "--first", "2024-06-28", "--last", "2024-06-29"]), spark)
    dates = {r[0] for r in read_records(spark, out).select("processing_date").distinct().collect()}
    assert dates == {dt.date(2024, 6, 28), dt.date(2024, 6, 29), dt.date(2024, 6, 30)}


def test_stream_command_once(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run(parser().parse_args(["stream", "--tables", tables, "--source", f"{tables}/payments*.parquet",
                             "--output", out, "--checkpoint", ckpt, "--date", "2024-06-30", "--once"]), spark)
    got = spark.read.parquet(out)
    assert got.count() > 0
    assert got.where(F.col("processing_date") != F.lit(dt.date(2024, 6, 30))).count() == 0
