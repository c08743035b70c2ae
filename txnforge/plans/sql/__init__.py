"""DuckDB statements of what each job returns, over the tables as views.

Each ``.sql`` file states a result in plain SQL with the join conditions
written literally (an OR across the two agents, a CASE between the id and
the servicer reference), so tests can check the Spark plans, and their
equi-join rewrites, against an independent engine. Jobs that return the
same rows share a file.
"""

from __future__ import annotations

from importlib import resources

# Job name -> the file stating its result, where the two differ.
SHARED_RESULTS = {
    "enrich_payments": "enriched_records",
    "enrich_stream": "enriched_records",
    "enrich_payments_by_role": "records_by_role",
    "enrich_payments_extended": "records_extended",
    "conform_schema": "transaction_records",
    "write_result": "transaction_records",
    "catalog_tables": "transaction_records",
    "backfill_processing_dates": "backfill_records",
}


def sql_text(name: str) -> str:
    """The SQL file ``<name>.sql`` of this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text stating its result."""
    files = {
        item.name[: -len(".sql")]
        for item in resources.files(__name__).iterdir()
        if item.name.endswith(".sql")
    }
    out = {name: sql_text(name) for name in files if name not in SHARED_RESULTS.values()}
    out.update({job: sql_text(file) for job, file in SHARED_RESULTS.items()})
    return dict(sorted(out.items()))
