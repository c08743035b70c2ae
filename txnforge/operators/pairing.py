"""Closer comparison of payments with the ledger: which values differ, which rows belong together, what may be missing.

``match_ledger`` joins on ids alone, so a repeated id multiplies rows and a wrong
one finds nothing. These jobs add amounts and times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnforge.config import DEFAULT_CONFIG, EnrichConfig
from txnforge.functions.columns import microseconds_apart, money, money_of_text
from txnforge.operators import rules
from txnforge.operators.joins import lookup_join, match_ledger
from txnforge.operators.reconcile import ledger_without_payment, unmatched_payments
from txnforge.workspace import saved

# What the ledger match needs of a payment.
_MATCHED_BY = ["transaction_id", "cr_dr_ind", "instructing_agent_fi", "account_servicer_reference"]


def match_discrepancies(payments: DataFrame, ledger: DataFrame, config: EnrichConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ledger matches whose record replaces the ledger's amount, currency or direction with another value.

    Amounts are equal if the ledger's text is a plain number that rounds to the same cents. Currency and direction
    compare exactly, and NULL equals only NULL.
    """
    matched = match_ledger(
        payments.select("src_txn_id", *_MATCHED_BY, "amount", "currency", "acceptance_date_time"),
        ledger.select("txn_id", "source_transaction_id", "orig_curr_amount", "orig_curr_cd", "cr_dr_code"), config,
    ).where(F.col("ledger_source_transaction_id").isNotNull())
    direction = rules.decode_direction(config)["cr_dr_code"]
    flags = {
        "amount_differs": ~money(F.col("amount")).eqNullSafe(money_of_text(F.col("ledger_orig_curr_amount"))) | money(F.col("amount")).isNull(),
        "currency_differs": ~F.col("currency").eqNullSafe(F.col("ledger_orig_curr_cd")),
        "direction_differs": ~direction.eqNullSafe(F.col("ledger_cr_dr_code")),
    }
    return matched.select(
        "src_txn_id", "ledger_txn_id", "amount", "ledger_orig_curr_amount", "currency", "ledger_orig_curr_cd",
        direction.alias("cr_dr_code"), "ledger_cr_dr_code", *rules.named(flags),
    ).where("amount_differs or currency_differs or direction_differs")


def _closest_pairs(matches: DataFrame) -> DataFrame:
    """Pairs (payment_row, ledger_row) taken closest first, each row at most once.

    A match is taken when it is the closest one of both its rows; then both leave, and the rest is looked at again.
    So each pass settles every place where rows don't compete, and only contested ids need several.
    """
    taken = []
    while True:
        by_payment, by_ledger = Window.partitionBy("payment_row"), Window.partitionBy("ledger_row")
        chosen = matches.withColumn("best_of_payment", F.min("closeness").over(by_payment)).withColumn(
            "taken", (F.col("closeness") == F.col("best_of_payment")) & (F.col("closeness") == F.min("closeness").over(by_ledger)))
        settled = saved(chosen.withColumn("gone", F.max("taken").over(by_ledger)).drop("best_of_payment"))
        taken.append(settled.where("taken").select("payment_row", "ledger_row"))
        left = settled.withColumn("gone", F.col("gone") | F.max("taken").over(by_payment)).where("not gone")
        matches = saved(left.drop("taken", "gone"))
        if matches.isEmpty():
            break
    pairs = taken[0]
    for more in taken[1:]:
        pairs = pairs.union(more)
    return pairs


def reconcile_ledger(payments: DataFrame, ledger: DataFrame, config: EnrichConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pair each payment with at most one of its ledger matches and the reverse, closest first.

    The smallest difference in amount comes first, then the smallest in time, then src_txn_id and the ledger's txn_id.
    Differences that can't be computed come last but don't prevent a pair. Rows that repeat are rows of their own.
    Returns one row per pair and per row without one, with ``status`` paired, payment_only or ledger_only.
    """
    # Rows get their numbers once and are stored, so that a task that runs again can't renumber them.
    p = saved(payments.select("src_txn_id", *_MATCHED_BY, "acceptance_date_time", "amount").withColumn("row", F.monotonically_increasing_id()))
    l = saved(ledger.select("txn_id", "source_transaction_id", "execution_local_date_time", "orig_curr_amount")
              .withColumn("row", F.monotonically_increasing_id()))
    apart = F.abs(F.try_subtract(money(F.col("amount")), money_of_text(F.col("ledger_orig_curr_amount"))))
    late = microseconds_apart(F.col("acceptance_date_time"), F.col("ledger_execution_local_date_time"))
    order = [apart, late, F.col("src_txn_id"), F.col("ledger_txn_id"), F.col("row"), F.col("ledger_row")]
    closeness = F.struct(*[part.alias(f"{name}{i}") for i, value in enumerate(order) for name, part in (("no", value.isNull()), ("by", value))])
    matches = match_ledger(p, l, config).where(F.col("ledger_row").isNotNull()).select(F.col("row").alias("payment_row"), "ledger_row", closeness.alias("closeness"))
    pairs = saved(_closest_pairs(matches))

    names = l.select(F.col("row").alias("ledger_row"), F.col("txn_id").alias("ledger_txn_id"))
    found = pairs.join(names, "ledger_row").select("payment_row", "ledger_txn_id")
    status = F.when(F.col("payment_row").isNull(), "payment_only").otherwise("paired").alias("status")
    paid = p.join(found, F.col("row") == F.col("payment_row"), "left").select("src_txn_id", "amount", "ledger_txn_id", status)
    unpaid = names.join(pairs, "ledger_row", "left_anti").select(
        F.lit(None).cast("string").alias("src_txn_id"), F.lit(None).cast("double").alias("amount"), "ledger_txn_id", F.lit("ledger_only").alias("status"))
    return paid.union(unpaid)


def _amount_step(amount: Column, share: float) -> Column:
    """Number of the range that an amount falls in; a range is about twice as wide as ``share`` of its amounts."""
    size = F.floor(F.log(1 + 2 * share, F.abs(amount)))
    return F.when(amount == 0, F.struct(F.lit(0).alias("sign"), F.lit(0).cast("long").alias("step"))).otherwise(
        F.struct(F.signum(amount).cast("int").alias("sign"), size.cast("long").alias("step")))


def suggest_ledger_matches(
    payments: DataFrame, ledger: DataFrame, config: EnrichConfig = DEFAULT_CONFIG, amount_percent: int = 1, days: int = 3
) -> DataFrame:
    """For each payment without a ledger row, the likeliest of the ledger rows without a payment.

    Both must name the same account, and differ by at most ``amount_percent`` in amount and ``days`` in time. The
    smallest difference in amount wins, then in time, then the smallest txn_id. Payments without such a row are left out.

    Amounts and times are cut into ranges as wide as the allowed difference, and rows meet only in the same or a
    neighbouring range. So a payroll account is not compared with all its own rows.
    """
    span, share = days * 86_400_000_000, amount_percent / 100
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = lambda time: F.timestamp_diff("MICROSECOND", epoch, F.col(time))

    # Repeated payments are looked up once.
    p = unmatched_payments(payments, ledger, config).groupBy("src_txn_id", "account_key", "amount", "acceptance_date_time").agg(F.count("*").alias("times"))
    p = p.withColumn("cents", money(F.col("amount"))).withColumn("at", micros("acceptance_date_time"))
    value = F.col("cents").cast("double")
    # The limits lie slightly further out, so that rounding in the logarithm loses nothing.
    steps = F.array_distinct(F.transform(F.array(F.lit(-1.000001), F.lit(0.0), F.lit(1.000001)), lambda side: _amount_step(value * (1 + side * share), share)))
    p = p.dropna(subset=["account_key", "cents", "at"]).withColumn("step", F.explode(steps)).withColumn(
        "window", F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda side: F.floor(F.col("at") / span) + side)))

    l = ledger_without_payment(payments, ledger, config, ["txn_id", "account_key", "orig_curr_amount", "execution_local_date_time"])
    l = l.select(F.col("txn_id").alias("ledger_txn_id"), F.col("account_key").alias("_account"), money_of_text(F.col("orig_curr_amount")).alias("_cents"),
                 micros("execution_local_date_time").alias("_at")).dropna(subset=["_account", "_cents", "_at"])
    l = l.withColumn("_step", _amount_step(F.col("_cents").cast("double"), share)).withColumn("_window", F.floor(F.col("_at") / span))

    met = lookup_join(p, l, ["account_key", "window", "step"], ["_account", "_window", "_step"], config, broadcast=False)
    difference, late = F.abs(F.try_subtract("cents", "_cents")), F.abs(F.col("at") - F.col("_at"))
    suits = (difference * 100 <= F.abs("cents") * amount_percent) & (late <= span)
    closest = F.min(F.struct(difference.alias("money"), late.alias("time"), F.col("ledger_txn_id").isNull(), "ledger_txn_id"))
    best = met.where(suits).groupBy("src_txn_id", "account_key", "amount", "acceptance_date_time", "times").agg(closest.alias("best"))
    return best.select(
        "src_txn_id", "account_key", "amount", F.col("best.ledger_txn_id"), F.col("best.money").cast("double").alias("amount_difference"),
        (F.col("best.time") / 1_000_000).alias("seconds_apart"), F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"),
    ).drop("copy")
