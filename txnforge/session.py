"""Session settings the jobs are designed for.

* Adaptive execution on: it sizes post-shuffle partitions from measured
  data and splits partitions of hot keys in sort-merge joins.
* No broadcast from static size estimates (``autoBroadcastJoinThreshold``
  -1): a parquet estimate can be far below the in-memory size. Joins are
  broadcast either after an explicit row-count check (reference lookups) or
  by adaptive execution when a shuffle's measured size is under 10 MiB.
* The session time zone does not change any result; UTC is set only so that
  displayed timestamps read as stored.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, conf: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply the recommended settings (and ``conf`` overrides) to a session builder."""
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder
