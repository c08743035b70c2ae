"""Small helpers for plain versions of the reports, which tests compare with the Spark jobs."""

from __future__ import annotations

import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from tests.compare import norm


def cents(amount):
    """A float as whole cents, rounded half away from zero from its shortest decimal form."""
    return int((Decimal(repr(amount)) * 100).quantize(Decimal(1), ROUND_HALF_UP))


def cents_of_text(text):
    text = (text or "").strip(" ")
    return int((Decimal(text) * 100).quantize(Decimal(1), ROUND_HALF_UP)) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def matches(p, l, home="CA000010"):
    """Whether a payment matches a ledger row, by the literal rule."""
    if p["transaction_id"] is not None:
        return p["transaction_id"] == l["source_transaction_id"]
    external = p["cr_dr_ind"] == "C" and p["instructing_agent_fi"] not in (None, home)
    return external and p["account_servicer_reference"] is not None and p["account_servicer_reference"] == l["source_transaction_id"]


def all_matches(payments, ledger):
    """Pairs of row numbers that match."""
    by_id: dict = {}
    for j, l in enumerate(ledger):
        by_id.setdefault(l["source_transaction_id"], []).append(j)
    return [(i, j) for i, p in enumerate(payments) for key in {p["transaction_id"], p["account_servicer_reference"]} - {None}
            for j in by_id.get(key, ()) if matches(p, ledger[j])]


def dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_rows(df, expected, columns):
    """``df`` holds exactly the ``expected`` tuples of ``columns``."""
    assert sorted(df.columns) == sorted(columns)
    found = Counter(tuple(norm(v) for v in row) for row in df.select(*columns).collect())
    wanted = Counter(tuple(norm(v) for v in row) for row in expected)
    assert found == wanted, (list((found - wanted).items())[:3], list((wanted - found).items())[:3])
