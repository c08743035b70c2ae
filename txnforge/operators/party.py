"""Customer keys from the party-to-account links and the account register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnforge.config import DEFAULT_CONFIG, EnrichConfig
from txnforge.operators.joins import lookup_join

INDEX_KEYS = ("account_number", "holding_branch_key", "product_type_code")


def register_rows(party_products: DataFrame, account_open: DataFrame) -> DataFrame:
    """The rows of both registers as account, branch, product and customer key."""
    register = account_open.select("curr_plc_acc_num", "holding_branch_key_source", "product_type_code", "ecif_composite_key")
    return party_products.select(*INDEX_KEYS, "ecif_composite_key").union(register)


def party_account_index(party_products: DataFrame, account_open: DataFrame) -> DataFrame:
    """One customer key per (account, branch, product).

    The key is the greatest non-NULL ``ecif_composite_key`` among the
    triple's party links, else the greatest among its register rows, else
    NULL; ``source`` names where it came from. Triples with a NULL part are
    ignored and text compares exactly. One aggregation, combined map-side,
    so a party with many rows costs no more than its distinct triples.
    """
    links = party_products.select(
        *[F.col(k) for k in INDEX_KEYS],
        F.col("ecif_composite_key").alias("_pp_key"),
        F.lit(None).cast("string").alias("_ao_key"),
    )
    register = account_open.select(
        F.col("curr_plc_acc_num").alias("account_number"),
        F.col("holding_branch_key_source").alias("holding_branch_key"),
        F.col("product_type_code"),
        F.lit(None).cast("string").alias("_pp_key"),
        F.col("ecif_composite_key").alias("_ao_key"),
    )
    keyed = links.unionByName(register).where(
        F.col("account_number").isNotNull()
        & F.col("holding_branch_key").isNotNull()
        & F.col("product_type_code").isNotNull()
    )
    best = keyed.groupBy(*INDEX_KEYS).agg(F.max("_pp_key").alias("_pp"), F.max("_ao_key").alias("_ao"))
    return best.select(
        *INDEX_KEYS,
        F.coalesce("_pp", "_ao").alias("ecif_composite_key"),
        F.when(F.col("_pp").isNotNull(), F.lit("party_products"))
        .when(F.col("_ao").isNotNull(), F.lit("account_open"))
        .alias("source"),
    )


def lookup_party(
    payments: DataFrame,
    party_products: DataFrame,
    account_open: DataFrame,
    config: EnrichConfig = DEFAULT_CONFIG,
    output: str = "ecif_composite_key",
) -> DataFrame:
    """Add each payment's customer key for its staged account, branch and product.

    The index holds one row per triple, so the join never adds rows. The
    index grows with the registers, so it is planned as a shuffle join with
    payments whose key has a NULL part spread over all partitions; adaptive
    execution turns it into a broadcast join when the built index turns out
    small, and splits partitions of hot keys (a payroll account) otherwise.
    """
    index = party_account_index(party_products, account_open).select(
        *[F.col(k).alias(f"_ix_{k}") for k in INDEX_KEYS], F.col("ecif_composite_key").alias("_ix_key")
    )
    joined = lookup_join(
        payments, index, list(INDEX_KEYS), [f"_ix_{k}" for k in INDEX_KEYS], config, broadcast=False
    )
    return joined.select(*[f"`{c}`" for c in payments.columns], F.col("_ix_key").alias(output))
