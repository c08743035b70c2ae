"""Moving the middle of texts to the end, against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

from txnforge.llm.fill_in_middle import fill_in_middle, restored

TEXTS = [None, "", "one", "it's 12 é🎉 of\x00 the\n\nrest " * 5, "holds <M> already", "a" * 50_000, "日本 語 " * 9000, "<S", "M><P", "x y z", "x y z", " <"]


def plain(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return len(units), "plain", None, None, text
    if d % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_those_of_a_plain_version_and_restore_the_text(spark):
    rows = [(100 * k + i, text, "other") for k in range(8) for i, text in enumerate(TEXTS)] + [(None, "without an id", "x"), (3, TEXTS[3], "twice")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n string")
    found = fill_in_middle(frame).withColumn("restored", restored()).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    key = lambda row: (row[0] is None, row[0] or 0, row[-1])
    expected = sorted(((i, *plain(i, t), t or "") for i, t, _ in rows), key=key)
    assert sorted(map(tuple, found), key=key) == expected
    assert fill_in_middle(frame.limit(0)).count() == 0
