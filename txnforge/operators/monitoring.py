"""Patterns that anti-money-laundering monitoring looks for, across the payments of customers and accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnforge.config import DEFAULT_CONFIG, EnrichConfig
from txnforge.functions.columns import account_segment, money
from txnforge.operators import rules
from txnforge.operators.components import components
from txnforge.operators.party import INDEX_KEYS, lookup_party, register_rows
from txnforge.workspace import saved

DAY = 86_400_000_000  # microseconds


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time))


def _customer_payments(payments: DataFrame, party_products: DataFrame, account_open: DataFrame, config: EnrichConfig) -> DataFrame:
    """Payments of known customers with ``money`` (the rounded amount). Rows equal in every column are one payment.

    Equal rows are found by two hashes of all columns, so that whole rows needn't cross the network.
    """
    cols = [F.col(f"`{c}`") for c in payments.columns]
    present = F.concat(*[F.col(f"`{c}`").isNull().cast("int").cast("string") for c in payments.columns])
    hashed = payments.select(*INDEX_KEYS, "cr_dr_ind", "acceptance_date_time", money(F.col("amount")).alias("money"),
                             *[F.xxhash64(F.lit(i), present, *cols).alias(f"_row{i}") for i in (0, 1)])
    once = hashed.where("money > 0").dropDuplicates(["_row0", "_row1"])
    return lookup_party(once, party_products, account_open, config).where("ecif_composite_key is not null")


def linked_customers(party_products: DataFrame, account_open: DataFrame) -> DataFrame:
    """Groups of customers connected by accounts that they share, directly or through others.

    Each customer of an account is linked to its first one, so an account with many customers has as many links.
    """
    rows = register_rows(party_products, account_open).where("ecif_composite_key is not null")
    first = rows.dropna(subset=list(INDEX_KEYS)).groupBy(*INDEX_KEYS).agg(F.min("ecif_composite_key").alias("first"))
    links = rows.join(first, list(INDEX_KEYS)).select("ecif_composite_key", "first")
    roots = components(links)
    customers = rows.select("ecif_composite_key").distinct().join(roots, F.col("ecif_composite_key") == F.col("node"), "left")
    groups = saved(customers.select("ecif_composite_key", F.coalesce("root", "ecif_composite_key").alias("group_key")))
    return groups.join(groups.groupBy("group_key").agg(F.count("*").alias("group_size")), "group_key").select(
        "ecif_composite_key", "group_key", "group_size")


def unusual_activity(
    payments: DataFrame, party_products: DataFrame, account_open: DataFrame, config: EnrichConfig = DEFAULT_CONFIG,
    factor: int = 10, days: int = 30,
) -> DataFrame:
    """Days on which a customer moves more than ``factor`` times as much as on any of the ``days`` before.

    Days without any earlier payment in that time are not listed.
    """
    own = _customer_payments(payments, party_products, account_open, config)
    daily = own.groupBy("ecif_composite_key", *rules.named(rules.posting_date(config))).agg(
        F.sum("money").alias("total"), F.count("*").alias("payment_count")).where("posting_date is not null")
    before = Window.partitionBy("ecif_composite_key").orderBy(F.unix_date("posting_date")).rangeBetween(-days, -1)
    compared = daily.withColumn("previous", F.max("total").over(before)).where(F.col("total") > factor * F.col("previous"))
    return compared.select("ecif_composite_key", "posting_date", F.col("total").cast("double").alias("total_amount"),
                           F.col("previous").cast("double").alias("previous_highest"), "payment_count")


def _merged(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans (first, last) of the same ``keys`` that touch or overlap as one."""
    before = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("starts", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
    return starts.withColumn("span", F.sum("starts").over(before)).groupBy(*keys, "span").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).drop("span")


def split_payments(
    payments: DataFrame, party_products: DataFrame, account_open: DataFrame, config: EnrichConfig = DEFAULT_CONFIG,
    limit: int = 10_000, hours: int = 24,
) -> DataFrame:
    """Customers who keep payments below ``limit`` but reach it within ``hours``: one row per case.

    Windows that end with each payment are looked at, and those that share a payment are one case. Payments are
    grouped by customer, direction and a time range of ``hours``, each also in the range after its own, so a task holds
    two ranges of a customer's payments rather than all.
    """
    length, series = hours * 3_600_000_000, ["ecif_composite_key", "cr_dr_code"]
    own = _customer_payments(payments, party_products, account_open, config).where(F.col("money") < limit)
    own = own.select("ecif_composite_key", *rules.named(rules.decode_direction(config)), "money", "acceptance_date_time", _micros("acceptance_date_time").alias("at"))
    own = saved(own.dropna(subset=["cr_dr_code", "at"]).withColumn("range", F.floor(F.col("at") / length)))
    around = own.withColumn("place", F.explode(F.array(F.col("range"), F.col("range") + 1)))
    window = Window.partitionBy(*series, "place").orderBy("at").rangeBetween(1 - length, 0)
    ends = around.withColumns({"total": F.sum("money").over(window), "first": F.min("at").over(window)}).where("place = range")
    suspicious = ends.where(F.col("total") >= limit).select(*series, "range", "first", F.col("at").alias("last"))
    cases = _merged(_merged(suspicious, [*series, "range"]).drop("range"), series)

    # Every payment between a case's first and last one lies in one of its windows.
    ranges = cases.withColumn("range", F.explode(F.sequence(F.floor(F.col("first") / length), F.floor(F.col("last") / length))))
    counted = own.join(ranges, [*series, "range"]).where("at between first and last")
    return counted.groupBy(*series, "first").agg(
        F.min("acceptance_date_time").alias("started_at"), F.max("acceptance_date_time").alias("ended_at"),
        F.count("*").alias("payment_count"), F.sum("money").cast("double").alias("total_amount")).drop("first")


def round_trips(payments: DataFrame, most_payments: int = 4, days: int = 7) -> DataFrame:
    """Payments whose money returns to the paying account within ``days``, through at most ``most_payments`` payments.

    Each payment of a trip leaves the account that the one before reached, later than that one, and no account is
    reached twice. Returns each payment that starts a trip with the fewest payments it takes, and when the earliest of
    these trips ends. Only accounts that both pay and are paid can lie on a trip, so all others leave first. Of the
    ways to reach an account through the same ones, only the earliest goes on.
    """
    account = lambda c: F.when(account_segment(F.col(c), 2) != "", F.col(c))
    moves = payments.select(account("debtor_account").alias("source"), account("creditor_account").alias("target"), "acceptance_date_time", "src_txn_id",
                            _micros("acceptance_date_time").alias("at")).dropna(subset=["source", "target", "at"]).where("source != target")
    for _ in range(2):
        paid, paying = moves.select(F.col("target").alias("source")).distinct(), moves.select(F.col("source").alias("target")).distinct()
        moves = saved(moves.join(paid, "source", "left_semi").join(paying, "target", "left_semi"))
    starts = moves.groupBy("source", "target", "at").agg(F.count("*").alias("rows")).drop("rows")

    span = days * DAY
    later = starts.select(F.col("source").alias("_from"), F.col("target").alias("_to"), F.col("at").alias("_at"), F.floor(F.col("at") / span).alias("_range"))
    paths = starts.select("source", F.col("target").alias("first_stop"), F.col("at").alias("started"), F.array("target").alias("stops"), "at")
    trips = []
    for n in range(2, most_payments + 1):
        ranges = F.array(F.floor(F.col("at") / span), F.floor(F.col("at") / span) + 1)
        onward = paths.withColumn("_range", F.explode(ranges)).withColumn("_from", F.element_at("stops", -1)).join(later, ["_from", "_range"])
        onward = onward.where((F.col("_at") > F.col("at")) & (F.col("_at") <= F.col("started") + span) & ~F.array_contains("stops", F.col("_to")))
        start = ["source", "first_stop", "started"]
        onward = saved(onward.groupBy(*start, "stops", "_to").agg(F.min("_at").alias("at")))
        back = onward.where("_to = source").groupBy(*start).agg(F.min("at").alias("returned"))
        trips.append(back.withColumn("payments_in_trip", F.lit(n)))
        # A payment that has returned needs no longer trips.
        paths = onward.where("_to != source").join(back, start, "left_anti").select(*start, F.concat("stops", F.array("_to")).alias("stops"), "at")
    found = trips[0]
    for more in trips[1:]:
        found = found.union(more)
    found = found.toDF("source", "target", "at", "returned", "payments_in_trip")
    returned = F.timestamp_add("MICROSECOND", F.col("returned"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return moves.join(found, ["source", "target", "at"]).select(
        "src_txn_id", F.col("source").alias("debtor_account"), "acceptance_date_time", "payments_in_trip", returned.alias("returned_at"))


def name_variants(payments: DataFrame) -> DataFrame:
    """Party names that differ by one slip: a character more, less or another, or two neighbours swapped.

    Names compare in lower case, with single spaces. Two such names become the same when each loses at most one
    character, so names meet on what is left, and only there. There are as many cut names as characters, but few that
    two names share. Hashes sort these out first, and neither step broadcasts names, however small they are estimated.
    """
    compared = lambda c: F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " "))
    names = F.array_distinct(F.array_compact(F.array(compared("debtor_name"), compared("creditor_name"))))
    counted = payments.select(F.explode(names).alias("name")).where("name != ''").groupBy("name").agg(F.count("*").alias("payments"))
    rest = F.when(F.col("place") == 0, F.col("name")).otherwise(F.concat(
        F.substring("name", F.lit(1), F.col("place") - 1), F.substring("name", F.col("place") + 1, F.length("name"))))
    places = F.explode(F.sequence(F.lit(0), F.length("name"))).alias("place")  # 0: nothing is left out
    same = Window.partitionBy("key")
    cut = counted.select("name", "payments", places).withColumn("key", F.xxhash64(rest))
    shared = saved(cut.withColumns({"low": F.min("name").over(same), "high": F.max("name").over(same)}).where("low < high").select(
        "name", "payments", "place", F.substring("name", F.col("place"), F.lit(1)).alias("lost"), rest.alias("rest")))
    other = shared.toDF("name_b", "payments_b", "place_b", "lost_b", "rest")
    slip = (F.col("place") == 0) | (F.col("place_b") == 0) | (F.col("place") == F.col("place_b")) | (
        (F.abs(F.col("place") - F.col("place_b")) == 1) & (F.col("lost") == F.col("lost_b")))
    met = shared.join(other.hint("merge"), "rest").where((F.col("name") < F.col("name_b")) & slip)
    return met.select(F.col("name").alias("name_a"), "name_b", F.col("payments").alias("payments_a"), "payments_b").distinct()
