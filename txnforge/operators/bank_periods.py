"""Bank names over time: which name was in force on a day, and where a code had none or several."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnforge.config import DEFAULT_CONFIG, EnrichConfig
from txnforge.functions.columns import strict_date
from txnforge.operators import rules
from txnforge.operators.joins import fits_broadcast, lookup_join
from txnforge.operators.reference import bank_name_winners
from txnforge.schemas import REF_CODES
from txnforge.workspace import saved


def _bank_rows(ref: DataFrame, config: EnrichConfig) -> DataFrame:
    """Reference rows that name a code's bank over some days: fl_num, full_name, effective_from, first_day and last_day."""
    named = ref.where((F.col("typ") == config.bank_typ) & (F.col("source_id") == config.bank_source_id)).select(
        F.col("source_json.fl_num").alias("fl_num"), F.col("target_json.full_name").alias("full_name"), "effective_from",
        strict_date(F.col("effective_from")).alias("first_day"), strict_date(F.col("effective_to")).alias("last_day"),
        F.to_json(F.struct(*REF_CODES.fieldNames()), {"ignoreNullFields": "false"}).alias("row"))
    return named.where("fl_num is not null and first_day <= last_day").distinct()


def restated_bank_names(
    payments: DataFrame, ref: DataFrame, processing_date: dt.date | str, config: EnrichConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Payments whose record names another bank than the one in force on the payment's own posting date.

    An as-of lookup: the names are found once for each code and posting date that occur together, and payments then
    look up that table. Payments without a posting date are left out.
    """
    agents = ["instructing_agent_fi", "instructed_agent_fi"]
    dated = payments.select("src_txn_id", *agents, *rules.named(rules.posting_date(config))).where("posting_date is not null")
    needed = dated.select(F.explode(F.array_compact(F.array(*agents))).alias("code"), "posting_date").distinct()

    rows = _bank_rows(ref, config).withColumnRenamed("fl_num", "_code")
    valid = lookup_join(needed, rows, ["code"], ["_code"], config).where("posting_date between first_day and last_day")
    # The name that lookup_by_role would choose on that day.
    winner = F.max(F.struct("first_day", "full_name", "effective_from"))["full_name"]
    then = valid.groupBy(F.col("code").alias("_then_code"), F.col("posting_date").alias("_then_day")).agg(winner.alias("then"))
    now = bank_name_winners(ref, processing_date, config).select(F.col("fl_num").alias("_now_code"), F.col("full_name").alias("now"))
    known = lookup_join(lookup_join(needed, then, ["code", "posting_date"], ["_then_code", "_then_day"], config, False), now, ["code"], ["_now_code"], config)
    known = saved(known.select("code", F.col("posting_date").alias("day"), "now", "then"))

    small, names = fits_broadcast(known, config), {}
    for i, agent in enumerate(agents, 1):
        dated = lookup_join(dated, known.toDF(*[f"_{i}_{c}" for c in known.columns]), [agent, "posting_date"], [f"_{i}_code", f"_{i}_day"], config, small)
        names |= {f"cust{i}_bank_name": f"_{i}_now", f"cust{i}_name_at_posting": f"_{i}_then"}
    found = dated.select("src_txn_id", *agents, "posting_date", *[F.coalesce(c, F.lit(config.unknown)).alias(name) for name, c in names.items()])
    return found.where("cust1_bank_name != cust1_name_at_posting or cust2_bank_name != cust2_name_at_posting")


def bank_code_gaps(payments: DataFrame, ref: DataFrame, config: EnrichConfig = DEFAULT_CONFIG) -> DataFrame:
    """Periods in which an institution code has no valid bank name ("gap") or several ("overlap"), and the payments affected.

    Looked for between a code's first and last covered day. The number of names changes only where a validity begins
    or has ended, so days are never listed one by one.
    """
    rows = _bank_rows(ref, config)
    changes = rows.select("fl_num", F.col("first_day").alias("day"), F.lit(1).alias("change")).union(
        rows.select("fl_num", F.date_add("last_day", 1), F.lit(-1)))
    by_code = Window.partitionBy("fl_num").orderBy("day")
    spells = changes.groupBy("fl_num", "day").agg(F.sum("change").alias("change")).select(
        "fl_num", "day", F.date_sub(F.lead("day").over(by_code), 1).alias("last"), F.sum("change").over(by_code).alias("names"))
    spells = spells.where("last is not null").withColumn("issue", F.when(F.col("names") == 0, "gap").when(F.col("names") > 1, "overlap").otherwise(""))
    # Neighbouring spells with the same issue are one run.
    starts = F.coalesce(F.col("issue") != F.lag("issue").over(by_code), F.lit(True)).cast("int")
    numbered = spells.withColumn("starts", starts).withColumn("run", F.sum("starts").over(by_code)).where("issue != ''")
    runs = numbered.groupBy("fl_num", "run", "issue").agg(F.min("day").alias("from_date"), F.max("last").alias("to_date")).drop("run")

    codes = F.array_distinct(F.array_compact(F.array("instructing_agent_fi", "instructed_agent_fi")))
    daily = payments.select(F.explode(codes).alias("_code"), *rules.named(rules.posting_date(config))).groupBy("_code", "posting_date").agg(F.count("*").alias("n"))
    met = lookup_join(runs, daily, ["fl_num"], ["_code"], config, broadcast=False)
    within = F.when(F.col("posting_date").between(F.col("from_date"), F.col("to_date")), F.col("n"))
    return met.groupBy("fl_num", "issue", "from_date", "to_date").agg(F.coalesce(F.sum(within), F.lit(0)).alias("payment_count"))
