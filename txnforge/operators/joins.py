"""Join building blocks that stay balanced at any scale.

* ``spread_missing_keys`` keeps rows whose join key is NULL (they can never
  match) from all hashing to one shuffle partition: it adds a second join
  column that is 0 on every matchable row and a deterministic hash bucket on
  unmatchable ones. Being deterministic, a retried task rebuilds exactly the
  same partitions after an executor loss.
* ``match_ledger`` also salts ledger ids held by very many ledger rows,
  since adaptive execution can only split the preserved side of a left outer
  join.
* ``lookup_join`` left-joins a large frame to a lookup table. The table is
  broadcast only after its rows and bytes are checked against bounds; above
  them it is a shuffle join, where adaptive execution splits partitions of
  hot keys (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnforge.config import DEFAULT_CONFIG, EnrichConfig
from txnforge.functions.columns import external_credit

SPREAD = "_spread"

# Columns that tell staged payments apart; rows whose join key is missing
# are spread over shuffle partitions by a hash of these. Hashing only these
# keeps the scan pruned to the columns a query needs.
PAYMENT_IDENTITY = ("src_txn_id", "account_servicer_reference", "transaction_id", "acceptance_date_time", "amount")
# The same for ledger rows.
LEDGER_IDENTITY = ("txn_id", "source_transaction_id", "account_key", "orig_curr_amount")


def fits_broadcast(df: DataFrame, config: EnrichConfig = DEFAULT_CONFIG, copies: int = 1) -> bool:
    """True when ``copies`` of ``df`` stay within the configured rows and bytes of a broadcast.

    One aggregation, combined in the tasks that read ``df``. A row's size is
    taken as that of its JSON text.
    """
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))).cast("long")
    rows, total = df.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    return rows * copies <= config.max_broadcast_rows and total * copies <= config.max_broadcast_bytes


def spread_missing_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_spread``: 0 when every key is present, else a 64-bit row hash.

    A row with a missing key never matches, so its ``_spread`` value only
    decides its shuffle partition; the raw hash of the payment identity
    or ledger identity columns (all columns when the frame has none of them)
    spreads such rows evenly over however many partitions the join uses.
    """
    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return df.withColumn(SPREAD, F.when(missing, row_hash(df)).otherwise(F.lit(0).cast("long")))


def row_hash(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A deterministic 64-bit hash of a row and the partition it is read in.

    Exact repeats read in different partitions (a file delivered twice) get
    different values; the value depends on which rows a partition holds, not
    on their order, so a recomputed partition gets the same values.
    """
    if columns is None:
        columns = [c for c in PAYMENT_IDENTITY + LEDGER_IDENTITY if c in df.columns] or df.columns
    return F.xxhash64(*[F.col(f"`{c}`") for c in columns], F.spark_partition_id())


def _matchable_marker(keys: list[str]) -> Column:
    """0 for a lookup row whose keys are all present; NULL (never equal) otherwise."""
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return F.when(present, F.lit(0).cast("long"))


def lookup_join(
    left: DataFrame,
    lookup: DataFrame,
    left_keys: list[str],
    lookup_keys: list[str],
    config: EnrichConfig = DEFAULT_CONFIG,
    broadcast: bool | None = None,
) -> DataFrame:
    """Left outer equi-join of ``left`` to ``lookup`` on the paired key columns.

    Keeps every left row; the key columns of ``lookup`` stay in the result.
    ``broadcast`` is the outcome of an earlier size check of ``lookup``;
    when None the check runs here.
    """
    cond = reduce(
        lambda a, b: a & b, [left[lk] == lookup[rk] for lk, rk in zip(left_keys, lookup_keys)]
    )
    if broadcast is None:
        broadcast = fits_broadcast(lookup, config)
    if broadcast:
        return left.join(F.broadcast(lookup), cond, "left")
    spread_left = spread_missing_keys(left, left_keys)
    marked = lookup.withColumn(SPREAD, _matchable_marker(lookup_keys))
    cond = reduce(
        lambda a, b: a & b,
        [spread_left[lk] == marked[rk] for lk, rk in zip(left_keys, lookup_keys)],
    ) & (spread_left[SPREAD] == marked[SPREAD])
    return spread_left.join(marked, cond, "left").drop(spread_left[SPREAD]).drop(marked[SPREAD])


def ledger_match_key(payments: DataFrame, config: EnrichConfig = DEFAULT_CONFIG) -> Column:
    """The ledger id a payment matches on.

    The staged transaction id when present; otherwise, for a credit instructed
    by another institution, the servicer reference; otherwise NULL (no match).
    An id that is present but unmatched never falls back.
    """
    fallback = F.when(
        external_credit(
            F.col("cr_dr_ind"), F.col("instructing_agent_fi"),
            config.match_credit_code, config.home_institution,
        ),
        F.col("account_servicer_reference"),
    )
    return F.coalesce(F.col("transaction_id"), fallback)


def hot_ledger_ids(ledger: DataFrame, config: EnrichConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ledger ids held by at least ``config.ledger_hot_key_rows`` rows, as column ``hot_id``.

    Found from a sample of the id column, so every id returned occurs in the
    ledger; an id sampled at half its expected count or more is taken. If more
    than ``config.max_hot_ids`` qualify, those with the most rows are returned.
    """
    fraction = config.hot_key_sample
    ids = ledger.select(F.col("source_transaction_id").alias("hot_id")).where(F.col("hot_id").isNotNull())
    sampled = ids if fraction >= 1.0 else ids.sample(fraction=fraction, seed=17)
    least = max(1, int(config.ledger_hot_key_rows * min(fraction, 1.0) / 2))
    return sampled.groupBy("hot_id").count().where(F.col("count") >= least).orderBy(
        F.desc("count"), "hot_id"
    ).limit(config.max_hot_ids).select("hot_id")


def match_ledger(
    payments: DataFrame, ledger: DataFrame, config: EnrichConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Left-join each staged payment to the ledger rows it matches.

    The match is an equi-join on ``ledger_match_key`` against
    ``source_transaction_id``, so it plans as a hash or sort-merge join rather
    than a nested loop. Each payment row appears once per matching ledger
    row, or once with NULL ledger columns; repeated rows multiply. The result
    has the payment columns under their names, then the ledger columns
    prefixed ``ledger_``.

    Ledger rows with a hot id (``hot_ledger_ids``) are dealt over
    ``hot_key_buckets`` salts and each payment with such an id is repeated for
    every salt, so no task holds more than a share of one id. Each pair still
    meets exactly once. A hot id always has ledger rows, so the repeats that
    meet none are dropped without losing a payment. Both inputs are read once,
    and a stream keeps its sources when ids become hot between two runs.
    """
    key, lkey, lspread = "_match_key", "ledger_source_transaction_id", "_ledger_spread"
    p = spread_missing_keys(payments.withColumn(key, ledger_match_key(payments, config)), [key])
    l = ledger.toDF(*[f"ledger_{c}" for c in ledger.columns]).withColumn(
        lspread, _matchable_marker([lkey])
    )
    out_cols = [*[f"`{c}`" for c in payments.columns], *[f"`ledger_{c}`" for c in ledger.columns]]
    match = (F.col(key) == F.col(lkey)) & (F.col(SPREAD) == F.col(lspread))
    # At most ``max_hot_ids`` values, which become constants of the plan.
    hot_ids = [row.hot_id for row in hot_ledger_ids(ledger, config).collect()]
    if not hot_ids:
        return p.join(l, match, "left").select(*out_cols)

    buckets = config.hot_key_buckets
    is_hot = F.coalesce(F.col(key).isin(hot_ids), F.lit(False))
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    p = p.withColumn("_hot", is_hot).withColumn("_salt", F.explode(salts))
    identity = [f"ledger_{c}" for c in LEDGER_IDENTITY if c in ledger.columns]
    salt = F.pmod(row_hash(l, identity), F.lit(buckets)).cast("int")
    l = l.withColumn("_ledger_salt", F.when(F.col(lkey).isin(hot_ids), salt).otherwise(F.lit(0)))
    joined = p.join(l, match & (F.col("_salt") == F.col("_ledger_salt")), "left")
    return joined.where(~F.col("_hot") | F.col(lspread).isNotNull()).select(*out_cols)
