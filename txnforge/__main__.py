"""Command line for the scheduled loads.

    python -m txnforge daily    --tables /feed --output /aml/records --date 2024-06-30
    python -m txnforge backfill --tables /feed --output /aml/records --first 2024-06-24 --last 2024-06-30
    python -m txnforge stream   --tables /feed --source '/landing/payments*.parquet' \\
                                --output /aml/stream --checkpoint /aml/stream-checkpoint --date 2024-06-30
    python -m txnforge catalog  --date 2024-06-30

On a cluster, ship the package and submit this file with the same arguments:
``spark-submit --py-files txnforge.zip txnforge/__main__.py daily ...``.
Without ``--date`` the daily, streaming and catalog loads use the date the run starts.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from txnforge.plans import daily
from txnforge.session import configure
from txnforge.sources.scan import scan_table
from txnforge.streaming.enrich_stream import start_enrich_stream


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="txnforge", description=__doc__.split("\n")[0])
    sub = top.add_subparsers(dest="command", required=True)

    one = sub.add_parser("daily", help="write one processing date")
    one.add_argument("--tables", required=True, help="folder of the feed tables")
    one.add_argument("--output", required=True, help="record folder, partitioned by processing_date")
    one.add_argument("--date", type=_date, help="processing date (default: today)")

    many = sub.add_parser("backfill", help="write a range of processing dates in one job")
    many.add_argument("--tables", required=True)
    many.add_argument("--output", required=True)
    many.add_argument("--first", type=_date, required=True)
    many.add_argument("--last", type=_date, required=True)

    live = sub.add_parser("stream", help="enrich payment files as they arrive")
    live.add_argument("--tables", required=True, help="folder holding the ledger and reference codes")
    live.add_argument("--source", required=True, help="folder or glob of arriving payment files")
    live.add_argument("--output", required=True)
    live.add_argument("--checkpoint", required=True)
    live.add_argument("--date", type=_date, help="processing date (default: today)")
    live.add_argument("--once", action="store_true", help="process the files present, then stop")

    cat = sub.add_parser("catalog", help="daily load through catalog table names")
    cat.add_argument("--date", type=_date, help="processing date (default: today)")
    for field in daily.CatalogNames.__dataclass_fields__:
        cat.add_argument(f"--{field.replace('_', '-')}", dest=field)
    return top


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    today = dt.date.today()
    if args.command == "daily":
        daily.run_daily_load(spark, args.tables, args.output, args.date or today)
    elif args.command == "backfill":
        daily.run_backfill(spark, args.tables, args.output, daily.date_range(args.first, args.last))
    elif args.command == "stream":
        query = start_enrich_stream(
            spark, args.source, scan_table(spark, args.tables, "ledger"), scan_table(spark, args.tables, "ref_codes"),
            args.output, args.checkpoint, args.date or today, available_now=args.once,
        )
        query.awaitTermination()
    elif args.command == "catalog":
        given = {k: v for k, v in vars(args).items() if k in daily.CatalogNames.__dataclass_fields__ and v}
        daily.run_catalog_load(spark, daily.CatalogNames(**given), args.date or today)


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"txnforge-{args.command}")).getOrCreate()
    run(args, spark)


if __name__ == "__main__":
    main()
