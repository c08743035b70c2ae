"""Lookups against the effective-dated reference codes.

The reference table is small and does not grow with the payment volume, but
nothing here assumes so: every broadcast goes through a size check
(``fits_broadcast``) with a shuffle join beyond it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnforge.config import DEFAULT_CONFIG, EnrichConfig
from txnforge.functions.columns import as_day, is_within, strict_date
from txnforge.operators.joins import fits_broadcast, lookup_join
from txnforge.schemas import REF_CODES

REF_PREFIX = "ref_"

# Values computed once per reference row for a given day: day -> {name: expression}.
Derived = Callable[[Column], dict[str, Column]]


def effective_flag(processing_date: dt.date | str | Column) -> Column:
    """True when a reference row is valid on the date; both bounds inclusive.

    Unreadable or missing bounds mean not valid. ``effectibve_to`` is ignored.
    """
    return is_within(as_day(processing_date), F.col("effective_from"), F.col("effective_to"))


def effective_rows(ref: DataFrame, processing_date: dt.date | str | Column) -> DataFrame:
    """Every reference row, unchanged, plus ``is_effective`` on the date."""
    return ref.withColumn("is_effective", effective_flag(processing_date))


def bank_guard(config: EnrichConfig, processing_date) -> Column:
    """True for bank rows of the configured source that are valid on the date."""
    return (
        (F.col("source_id") == F.lit(config.bank_source_id))
        & (F.col("typ") == F.lit(config.bank_typ))
        & effective_flag(processing_date)
    )


def _prefixed_entry(derived: dict[str, Column] | None = None) -> Column:
    fields = [F.col(c).alias(REF_PREFIX + c) for c in REF_CODES.fieldNames()]
    fields += [expr.alias(name) for name, expr in (derived or {}).items()]
    return F.struct(*fields)


def _coded_rows(ref: DataFrame, processing_date, config: EnrichConfig, days, derived: Derived | None) -> DataFrame:
    """Reference rows that carry an institution code: ``code``, ``guarded`` and ``entry`` (the row's values).

    ``guarded`` holds for rows of the bank type and source valid on the date.
    With ``days``, each row comes once per ``day``, guarded on that day.
    ``derived(day)`` may return extra ``{name: expression}`` values computed
    once per reference row and day and carried in each entry.
    """
    keyed = ref.where(F.col("source_json.fl_num").isNotNull())
    keys = [F.col("source_json.fl_num").alias("code")]
    day = processing_date
    if days is not None:
        keyed = keyed.withColumn("day", F.explode(F.array(*[as_day(d) for d in days])))
        keys = [F.col("day"), *keys]
        day = F.col("day")
    entry = _prefixed_entry(derived(day) if derived else None)
    guarded = F.coalesce(bank_guard(config, day), F.lit(False))
    return keyed.select(*keys, guarded.alias("guarded"), entry.alias("entry"))


def _probe(df: DataFrame, table: DataFrame, keys: list[str], agent: str, day_column: str | None, config: EnrichConfig,
           small: bool, prefix: str) -> DataFrame:
    """Left-join ``table`` on the agent's code, and the day if there is one; its columns get ``prefix``."""
    renamed = table.toDF(*[prefix + c for c in table.columns])
    probe = [day_column, agent] if day_column else [agent]
    return lookup_join(df, renamed, probe, [prefix + k for k in keys], config, small)


def lookup_institution(
    df: DataFrame,
    ref: DataFrame,
    processing_date,
    config: EnrichConfig = DEFAULT_CONFIG,
    instructing: str = "instructing_agent_fi",
    instructed: str = "instructed_agent_fi",
    days: Sequence[dt.date | str] | None = None,
    day_column: str | None = None,
    derived: Derived | None = None,
) -> DataFrame:
    """Attach the reference rows each payment reaches through either agent.

    A reference row matches when (a) it is a bank row of the configured
    source, valid on the date, whose code equals the instructing agent, or
    (b) its code equals the instructed agent, whatever its type, source or
    dates. A row reached both ways counts once. Each input row comes out once
    per match, or once with NULL ``ref_`` columns when nothing matches.

    Rather than a nested-loop join on the OR condition, payments are probed by
    equality, once per agent. If the reference rows fit a broadcast, they are
    grouped per code and the matches of both agents exploded. Beyond that only
    the number of matches per code is looked up; each payment then gets an
    entry per agent that has any, and the entries join the reference rows
    themselves, so no code's rows are gathered in one value. When the two
    agents are equal the guarded rows are a subset of the instructed agent's
    rows, so only the latter are kept.

    For several processing dates at once, pass ``days`` and the name of the
    ``df`` column holding each row's date as ``day_column``. ``derived`` adds
    per-reference-row values (see ``_coded_rows``), NULL on rows without a
    match, so rules that depend only on the reference row run on the small
    table rather than on every output row.
    """
    coded = _coded_rows(ref, processing_date, config, days, derived)
    keys = ["code"] if days is None else ["day", "code"]
    own = [f"`{c}`" for c in df.columns]
    same_agent = F.coalesce(F.col(instructing) == F.col(instructed), F.lit(False))
    # Each reference row that carries a code comes once per day, so the size of those rows bounds that of ``coded``.
    small = fits_broadcast(ref.where(F.col("source_json.fl_num").isNotNull()), config, max(1, len(days or ())))
    if small:
        guarded = coded.where("guarded").groupBy(*keys).agg(F.collect_list("entry").alias("rows"))
        every = coded.groupBy(*keys).agg(F.collect_list("entry").alias("rows"))
        probed = _probe(df, guarded, keys, instructing, day_column, config, small, "_a_")
        probed = _probe(probed, every, keys, instructed, day_column, config, small, "_b_")
        empty = F.array().cast(every.schema["rows"].dataType)
        matches = F.concat(
            F.when(same_agent, empty).otherwise(F.coalesce(F.col("_a_rows"), empty)),
            F.coalesce(F.col("_b_rows"), empty),
        )
        return probed.select(*own, F.explode_outer(matches).alias("_ref")).select(*own, "_ref.*")

    guarded = coded.where("guarded").groupBy(*keys).agg(F.count("*").alias("n"))
    every = coded.groupBy(*keys).agg(F.count("*").alias("n"))
    probed = _probe(df, guarded, keys, instructing, day_column, config, small, "_a_")
    probed = _probe(probed, every, keys, instructed, day_column, config, small, "_b_")
    agents = F.array_compact(F.array(
        F.when(F.col("_a_n").isNotNull() & ~same_agent, F.struct(F.col(instructing).alias("code"), F.lit(True).alias("guarded"))),
        F.when(F.col("_b_n").isNotNull(), F.struct(F.col(instructed).alias("code"), F.lit(False).alias("guarded"))),
    ))
    entries = probed.select(*own, F.explode_outer(agents).alias("_agent"))
    entries = entries.select(*own, F.col("_agent.code").alias("_code"), F.col("_agent.guarded").alias("_only_guarded"))
    joined = _probe(entries, coded, keys, "_code", day_column, config, small, "_r_")
    # An entry has at least one match that stays, so no payment is lost here.
    kept = joined.where(F.coalesce(~F.col("_only_guarded") | F.col("_r_guarded"), F.lit(True)))
    return kept.select(*own, "_r_entry.*")


def source_system_flag(config: EnrichConfig = DEFAULT_CONFIG) -> Derived:
    """``derived`` rule: whether a reference row is a valid source-system row on the day."""

    def rule(day: Column) -> dict[str, Column]:
        return {
            "ref_is_source_system": (
                (F.col("typ") == F.lit(config.source_system_typ))
                & (F.col("source_id") == F.lit(config.source_system_source_id))
                & (F.col("source_cd") == F.lit(config.source_system_source_cd))
                & effective_flag(day)
            )
        }

    return rule


def bank_name_winners(
    ref: DataFrame, processing_date, config: EnrichConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The bank name in force on the date for every institution code.

    Candidates are bank rows of the configured source, valid on the date,
    with a code. Per code the winner has the latest ``effective_from`` date,
    then the greatest name (NULL lowest), then the greatest ``effective_from``
    text. ``versions`` counts distinct candidate rows; exact repeats count once.
    """
    candidates = ref.where(bank_guard(config, processing_date) & F.col("source_json.fl_num").isNotNull())
    best = F.max(
        F.struct(
            strict_date(F.col("effective_from")).alias("from_day"),
            F.col("target_json.full_name").alias("full_name"),
            F.col("effective_from").alias("effective_from"),
        )
    )
    return (
        candidates.groupBy(F.col("source_json.fl_num").alias("fl_num"))
        .agg(best.alias("_w"), F.count_distinct(F.struct(*REF_CODES.fieldNames())).alias("versions"))
        .select(
            "fl_num",
            F.col("_w.full_name").alias("full_name"),
            F.col("_w.effective_from").alias("effective_from"),
            "versions",
        )
    )


def source_system_code(
    ref: DataFrame, processing_date, config: EnrichConfig = DEFAULT_CONFIG
) -> Column:
    """Scalar column: the source-system code in force on the date.

    Among valid rows of the source-system type, source id and source code,
    the latest ``effective_from`` wins, then the greatest ``target_cd`` (NULL
    lowest). The winner's code is kept even when NULL; with no such row the
    result is the unknown marker. Evaluated once as a scalar subquery.
    """
    rows = ref.where(
        (F.col("typ") == F.lit(config.source_system_typ))
        & (F.col("source_id") == F.lit(config.source_system_source_id))
        & (F.col("source_cd") == F.lit(config.source_system_source_cd))
        & effective_flag(processing_date)
    )
    winner = rows.agg(
        F.max(F.struct(strict_date(F.col("effective_from")).alias("d"), F.col("target_cd").alias("cd"))).alias("w")
    ).select(F.when(F.col("w").isNull(), F.lit(config.unknown)).otherwise(F.col("w.cd")).alias("cd"))
    return winner.scalar()


def lookup_by_role(
    df: DataFrame,
    ref: DataFrame,
    processing_date,
    config: EnrichConfig = DEFAULT_CONFIG,
    instructing: str = "instructing_agent_fi",
    instructed: str = "instructed_agent_fi",
) -> DataFrame:
    """Per-role names that never add rows.

    Adds ``cust1_bank_name`` (instructing agent's bank), ``cust2_bank_name``
    (instructed agent's bank) and ``source_system_cd``. A code with no
    candidate, or whose winner has no name, gives the unknown marker.
    """
    winners = bank_name_winners(ref, processing_date, config).select("fl_num", "full_name")
    one = winners.select(F.col("fl_num").alias("_c1_code"), F.col("full_name").alias("_c1_name"))
    two = winners.select(F.col("fl_num").alias("_c2_code"), F.col("full_name").alias("_c2_name"))
    small = fits_broadcast(ref.where(F.col("source_json.fl_num").isNotNull()), config)
    out = lookup_join(df, one, [instructing], ["_c1_code"], config, small)
    out = lookup_join(out, two, [instructed], ["_c2_code"], config, small)
    unknown = F.lit(config.unknown)
    return out.select(
        *[f"`{c}`" for c in df.columns],
        F.coalesce(F.col("_c1_name"), unknown).alias("cust1_bank_name"),
        F.coalesce(F.col("_c2_name"), unknown).alias("cust2_bank_name"),
        source_system_code(ref, processing_date, config).alias("source_system_cd"),
    )


__all__ = [
    "REF_PREFIX",
    "bank_guard",
    "bank_name_winners",
    "effective_flag",
    "effective_rows",
    "lookup_by_role",
    "lookup_institution",
    "source_system_code",
]
