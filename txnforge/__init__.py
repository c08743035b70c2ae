"""Payment enrichment for AML transaction reporting, as Spark DataFrame jobs.

Staged payments are matched to the transaction ledger, enriched from
effective-dated reference codes and the customer registers, bound to the
64-column transaction contract and written per processing date.
"""

__version__ = "0.1.0"
