"""Divergence of sources, against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from txnforge.llm.source_audit import audit_sources


def plain(rows, least):
    langs = defaultdict(lambda: defaultdict(Counter))
    documents = defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        langs[lang][source].update(terms)
        documents[lang].update(set(terms))
    diverge = lambda p, q: (p - q) ** 2 // (p + q)
    result = []
    for lang, sources in langs.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        own = {source: shares(counts) for source, counts in sources.items()}
        for source, p in own.items():
            parts = {
                "pair": [(sum(diverge(p[t], q[t]) for t in kept), other) for other, q in own.items() if other != source],
                "term": [(diverge(p[t], whole[t]), t) for t in kept if sources[source][t] and p[t] > whole[t]],
            }
            for part, items in parts.items():
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                result += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(items) if part == "pair" or i < 10]
    return result


def test_figures_equal_those_of_a_plain_version(spark):
    local = random.Random(3)
    words = [w + end for w in ("Apple", "été", "ÉTÉ", "x", "日本", "don't", "a_b") for end in ("", "s", "1t", "-")]
    rows = [(" ".join(local.choices(words[: 4 + 5 * (i % 5)], k=30)), local.choice(["en", "fr", None]), f"s{i % 5}") for i in range(200)]
    rows += [(None, "en", None), ("", "en", "empty"), ("rare words only", "de", "s0"), (None, "de", "s1"), (rows[0]), ("word " * 400_000, "en", "long")]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, source string, term string, count int")
    for entries in (20, 1_000_000):
        assert sorted(map(tuple, audit_sources(frame, min_documents=5, most_entries=entries).collect())) == sorted(plain(rows, 5))
    assert audit_sources(frame.limit(0)).count() == 0
