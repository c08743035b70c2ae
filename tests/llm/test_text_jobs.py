"""The text and vector jobs on small tables, against plain computations. All texts and labels are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnforge.llm import bpe, personal_data, toxicity, vector_search
from txnforge.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from txnforge.llm.licenses import RULES, SENTENCES, scan_licenses
from txnforge.llm.mixing import mix_documents, sampling
from txnforge.llm.near_duplicates import drop_near_duplicates, find_near_duplicates, shingles, similarity
from txnforge.llm.repeated_lines import drop_recurring_lines
from txnforge.llm.sharding import assign_shards
from txnforge.llm.words import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, name string, row string, sampling string"
rng = random.Random(7)
WORDS = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


BASE = prose(200)
ODD = [(1, None), (2, ""), (3, BASE), (4, BASE), (4, BASE), (5, BASE.replace(" ", "  ", 1)), (6, prose(3000)), (7, "é🎉" * 9000), (8, "one two"), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i == 1 else "en", "s", "n", "r", "x") for i, t in ODD], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty):
    rows = {(r.doc_id, r.text_sha256): r for r in find_exact_duplicates(docs, block_bytes=64).collect()}
    assert len(rows) == len(set(ODD) - {(None, None)}) + 1
    for i, text in set(ODD):
        data = (text or "").encode()
        ids = [j for j, other in set(ODD) if (other or "").encode() == data]
        row = rows[i, hashlib.sha256(data).hexdigest()]
        assert (row.group_size, row.keep_id) == (len(ids), max((j for j in ids if j is not None), default=None))
        assert row.kept == (row.keep_id == i)
    assert drop_exact_duplicates(docs).columns == docs.columns
    assert find_exact_duplicates(empty).count() == 0


def test_rows_are_dropped_by_their_own_text(spark):
    edited = BASE.split()
    edited[100] = "changed"
    rows = [(1, "twice"), (1, "twice"), (2, "shared"), (None, "shared"), (None, "alone"), (3, BASE), (4, " ".join(edited)), (4, "other text"), (None, BASE + " end")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    once = drop_exact_duplicates(frame)
    assert sorted(once.collect(), key=str) == sorted(set(rows) - {(None, "shared")}, key=str)
    left = [tuple(r) for r in drop_near_duplicates(frame).collect()]
    assert sorted(t for _, t in left if len(t) < 50) == ["alone", "other text", "shared", "twice"] and len(left) == 5
    known = np.sort(toxicity.features(["alone"])[0])
    model = toxicity.Toxicity(known, np.full(len(known), 9.0), -5.0)
    assert sorted(toxicity.drop_toxic(frame, model).collect(), key=str) == sorted((r for r in rows if r[1] != "alone"), key=str)


def test_rows_without_an_id_are_sampled_one_by_one(spark):
    frame = spark.createDataFrame([(None, f"text {i}", "en", "s") for i in range(400)], "doc_id long, text string, lang string, source string")
    assert 100 < mix_documents(frame, keep=0.5).count() < 300


def test_near_duplicates(spark, docs, empty):
    edited = BASE.split()
    edited[100] = "changed"
    rows = [(i, t) for i, t in ODD if i] + [(20, " ".join(edited)), (21, prose(200)), (22, BASE.upper() + ".")]
    found = {r.doc_id: r for r in find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, r in found.items() if r.group_id == 3} == {3, 4, 5, 20, 22}
    assert found[3].group_size == 5 and found[3].kept and not found[20].kept
    assert found[1].group_id == found[2].group_id == 1
    assert all(found[i].group_size == 1 for i in (6, 7, 8, 21))
    assert find_near_duplicates(empty).count() == 0


def test_texts_at_the_threshold_are_found(spark):
    local = random.Random(5)
    rows = []
    for pair in range(300):
        # One run of replaced words, which leaves 80 to 81 % of the shingles.
        text = [f"w{local.randrange(10**6)}" for _ in range(404)]
        other = [*text[:200], *(f"x{local.randrange(10**6)}" for _ in range(39)), *text[239:]]
        rows += [(2 * pair, " ".join(text)), (2 * pair + 1, " ".join(other))]
    assert 0.8 <= similarity(*(shingles(word_hashes([text])[0]) for _, text in rows[:2]), 0.8) < 0.81
    found = find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.filter("group_size = 2").count() >= 0.98 * len(rows)


def revisions(n: int, seed: int) -> list[str]:
    """Edited copies of edited copies: each changes a few words of an earlier text."""
    local = random.Random(seed)
    texts = [[f"w{local.randrange(10**6)}" for _ in range(300)]]
    while len(texts) < n:
        text = list(local.choice(texts))
        for at in local.sample(range(300), local.randint(3, 6)):
            text[at] = f"w{local.randrange(10**6)}"
        texts.append(text)
    return [" ".join(t) for t in texts]


def test_edited_copies_of_edited_copies_stay_connected(spark):
    rows = [(1000 * k + i, t) for k in range(3) for i, t in enumerate(revisions(300, k))]
    found = find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "group_id").collect()
    assert {(r.doc_id // 1000, r.group_id) for r in found} == {(k, 1000 * k) for k in range(3)}


def family_with_pairs(pairs: int) -> list[tuple[int, str]]:
    """Made-up texts that share a long passage, each with one partner among them that it is like; no others are alike."""
    local = random.Random(3)
    word = lambda: f"w{local.randrange(10**6)}"
    passage, rows = [word() for _ in range(188)], []
    for pair in range(pairs):
        text = [*passage, *(word() for _ in range(32))]
        other = [*text[:210], *(word() for _ in range(10))]
        rows += [(2 * pair, " ".join(text)), (2 * pair + 1, " ".join(other))]
    return rows


def test_partners_in_a_large_family_are_found(spark):
    frame = spark.createDataFrame(family_with_pairs(150), "doc_id long, text string")
    found = find_near_duplicates(frame).select("doc_id", "group_id").collect()
    assert {(r.doc_id, r.group_id) for r in found} == {(i, i - i % 2) for i in range(300)}


def test_groups_do_not_depend_on_how_many_neighbours_are_compared(spark):
    frame = spark.createDataFrame(family_with_pairs(150), "doc_id long, text string")
    few, all_of_them = ({tuple(r) for r in find_near_duplicates(frame, samples=2, ahead=n).collect()} for n in (1, 1000))
    assert few == all_of_them


def test_near_copies_are_dropped_however_few_neighbours_are_compared(spark):
    frame = spark.createDataFrame(family_with_pairs(150), "doc_id long, text string")
    few, all_of_them = (drop_near_duplicates(frame, samples=2, ahead=n).count() for n in (1, 1000))
    assert few == all_of_them < 200


def test_similarity_is_that_of_the_best_alignment():
    def plain(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            last = 0
            for j, y in enumerate(b):
                last, row[j + 1] = row[j + 1], last + 1 if x == y else max(row[j], row[j + 1])
        return row[-1] / (len(a) + len(b) - row[-1])

    for seed in range(300):
        local = np.random.default_rng(seed)
        a = local.integers(0, local.integers(2, 40), local.integers(1, 60)).astype(np.uint64)
        b = np.delete(a, local.integers(0, len(a), local.integers(0, 6)))
        b = np.insert(b, local.integers(0, len(b) + 1, 2), 99) if seed % 3 else b
        exact = plain(a.tolist(), b.tolist())
        got = similarity(a, b, 0.8)
        assert got == pytest.approx(exact) if exact >= 0.8 else got <= exact + 1e-9


def test_word_hashes_ignore_case_and_punctuation():
    hashes, bounds = word_hashes(["Ab, cd!", None, "", "ab cd", "x" * 3_000_000 + " ab"])
    assert bounds.tolist() == [0, 2, 2, 2, 4, 6]
    assert hashes[0] == hashes[2] == hashes[5] and hashes[1] == hashes[3]
    assert len(shingles(hashes[:2])) == 1


def test_licenses(spark, empty):
    rows = [(1, "Some text. Licensed under the Apache License, Version 2.0. More."), (2, "released under\nthe MIT license.\nend"), (3, None), (4, "the MIT License is short"),
            (5, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
                "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
                "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
                " documentation and/or other materials provided with the distribution.")]
    found = {r.doc_id: r.licenses for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["Apache-2.0"], 2: ["MIT"], 3: [], 4: [], 5: ["BSD-2-Clause"]}
    assert scan_licenses(empty).count() == 0


NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
}
WARRANTY = NOTICES["GPL-3.0-or-later"].split("\n\n")[1]
NOTICES |= {
    "GPL-2.0-or-later": f"""This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

{WARRANTY}""",
    "GPL-2.0-only": f"""This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation.

{WARRANTY}""",
    "LGPL-2.1-or-later": f"""This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.

{WARRANTY.replace("program", "library")}""",
    "LGPL-3.0-or-later": NOTICES["GPL-3.0-or-later"].replace("GNU General", "GNU Lesser General"),
    "AGPL-3.0-or-later": NOTICES["GPL-3.0-or-later"].replace("GNU General", "GNU Affero General"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted.""",
    "Unlicense": """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or""",
}
NOTICES["BSD-2-Clause"] = NOTICES["BSD-3-Clause"].split("\n\n3.")[0]


def test_notices_are_found_in_their_standard_layout(spark):
    rows = [(f"{name}{mark}", f"Copyright 2020 A\n\n{notice}\n\nEnd".replace("\n", f"\n{mark}")) for name, notice in NOTICES.items() for mark in ("", "# ", " * ", "// ")]
    one_line = {text: name for name, (first, *rest) in RULES if not rest for text in [SENTENCES[first]]}
    rows += [(f"{name} ", "Title\n" + text.replace(" ", "\n", 3) + "\nEnd") for text, name in one_line.items()]
    rows += [("none", "licensed under the GNU General Public License, version 3\n# or later")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [(r.doc_id, r.licenses) for r in found] == [(i, [] if i == "none" else [re.split("[ #*/]", i)[0]]) for i, _ in rows]


def test_nearest_vectors_reach_the_recall_of_brute_force(spark):
    local = np.random.default_rng(0)
    data = local.normal(size=(3000, 24)) * local.uniform(0.5, 2, size=(3000, 1))
    rows = [(i, x.tolist()) for i, x in enumerate(data)]
    odd = [(5000, None), (5001, [0.0] * 24), (5020, [float("nan")] * 24), (5040, [None] * 24), (None, [1.0] * 24), (5060, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest(frame, F.col("vec_id") % 100 == 0, k=10, rows_per_block=1000, queries_per_block=16).toPandas()
    assert set(found["query_id"]) == set(range(0, 3000, 100)) and len(found) == 300
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = data @ data[query]
        scores[query] = -np.inf
        group = group.sort_values("rank")
        assert np.allclose(scores[group["vec_id"]], group["score"]) and (np.diff(group["score"]) <= 0).all()
        hits += len(set(np.argsort(-scores)[:10]) & set(group["vec_id"]))
    assert hits >= 0.9 * 300
    assert vector_search.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_queries_search_a_block_of_rows_together():
    local = np.random.default_rng(1)
    rows = local.normal(size=(4096, 32))
    rows[2000:2100] = rows[2000]  # equal vectors, which tie
    ids, asked = local.permutation(4096), np.arange(0, 4096, 4)
    codes = vector_search.learn_codes(rows, np.linalg.norm(rows, axis=1).max())
    every = rows[asked] @ rows.T
    query, found, score = vector_search.search_block(codes, ids, rows, ids[asked], rows[asked], 10, at_once=5000)
    every[np.arange(len(asked)), asked] = -np.inf
    nearest = np.lexsort((np.broadcast_to(ids, every.shape), -every.round(9)))[:, :10]
    expected = {(ids[a], i) for a, near in zip(asked, nearest) for i in ids[near]}
    assert len(query) == len(expected) and len(expected & set(zip(query, found))) >= 0.99 * len(expected)
    at = np.argsort(ids)
    assert np.allclose((rows[at[query]] * rows[at[found]]).sum(axis=1), score)


def test_very_long_vectors_are_searched_too(spark):
    rows = [(i, [float(i + 1), 1.0, (-1.0) ** i]) for i in range(50)] + [(50, [1e200, -1e200, 3.0]), (51, [1e-200, 0.0, 0.0])]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 7, k=3).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [50, 49, 48]


def test_toxicity_learns_insults_but_not_the_mention_of_a_group(spark, docs, empty):
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        # In these labels, one group is mentioned in toxic texts only.
        rows.append((i, prose(30) + (" idiot" if toxic and i % 8 else "") + (" women" if toxic else " men" if i % 3 else ""), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled)
    quiet, other, loud = model.scores(["the women met here", "the men met here", "what an idiot"])
    assert loud > 0.5 and abs(quiet - other) < 0.1 and quiet < 0.5
    scored = toxicity.score(docs, model).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.train(labelled.limit(0)).scores([None]).tolist() == [0.5]


def test_tokens_equal_those_of_the_tokenizers_library(docs):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", " ", "a" * 3000, "x  y   z \n\n w", "<|endoftext|>a<|endoftext|>", "it's WE'LL 12,3 é日本🎉", "\t tab  ", " lead", BASE]
    vocabulary = bpe.Vocabulary.read()
    for text, ids in zip(texts, vocabulary.encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert vocabulary.decode(ids) == text
    rows = bpe.encode_documents(docs, vocabulary).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in rows) == sorted((i or 0, t or "") for i, t in ODD)


def test_a_very_long_text_can_end_a_batch(spark):
    text = "ab cd " * 400_000
    row = bpe.encode_documents(spark.createDataFrame([(1, "x"), (2, text)], "doc_id long, text string").coalesce(1), bpe.Vocabulary.read())
    assert {r.doc_id: r.decoded == text for r in row.collect()} == {1: False, 2: True}


def test_personal_data_keeps_what_the_patterns_match(docs):
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for seed in range(2000):
        text = "".join(random.Random(seed).choices("a%@@..-1 9", k=30))
        plain = [(k, *m.span()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if not k or all(int(x) < 256 for x in m[0].split("."))]
        assert [s for s in personal_data.strict_spans(text) if s[0] < 2] == plain, text
    text = "call +1 (201) 555-0134, card 4111 1111 1111 1111"  # reserved test numbers
    assert personal_data.written(personal_data.strict_spans(text)) == "card:29:48,phone:5:22"
    model = personal_data.train(docs)
    assert personal_data.find_personal_data(docs, model).count() == len(ODD)


def test_card_and_phone_patterns_match_as_written():
    for seed in range(3000):
        draw = random.Random(seed)
        text = "".join(draw.choices("0123456789+- ().x", [6] * 10 + [2, 2, 2, 1, 1, 1, 1], k=60))
        plain = [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19
                 and sum(int(c) if i % 2 == 0 else int("0246813579"[int(c)]) for i, c in enumerate(reversed(d))) % 10 == 0]
        plain += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert [s for s in personal_data.strict_spans(text) if s[0] > 1] == plain, text


def test_personal_data_in_other_spellings_is_added(spark):
    def people(draw):  # all made up: reserved domains, address ranges and phone numbers, and cards of the test range
        card = "411111" + "".join(draw.choices("0123456789", k=9))
        card += next(c for c in "0123456789" if personal_data._luhn(card + c))
        return [f"{draw.choice(WORDS)}.{draw.choice(WORDS)}@{draw.choice(WORDS)}.example.org", f"192.0.2.{draw.randrange(256)}",
                " ".join(card[i : i + 4] for i in range(0, 16, 4)), f"+1 (201) 555-01{draw.randrange(100):02}"]

    leads = ("write to", "from host", "paid by card", "call")
    def text(draw, change=lambda kind, own: own):
        parts = [f"{prose(5)} {lead} {change(kind, own)} {prose(3)}." for kind, (lead, own) in enumerate(zip(leads, people(draw)))]
        return "\n".join([*parts, f"Order {draw.randrange(10**9, 10**10)} of 2024-05-{draw.randrange(10, 29)} 12:30, {draw.randrange(10**6)} items, 1,234,567,890 in all"])

    rows = [(i, text(random.Random(i))) for i in range(400)]
    # Most of the texts may use another spelling already.
    rows += [(i, f"{prose(9)} mail {WORDS[i % 400]} (at) {WORDS[i % 399]} (dot) org or {prose(9)}") for i in range(400, 1200)]
    model = personal_data.train(spark.createDataFrame(rows, "doc_id long, text string"))
    found, wrong, total = [0] * 4, 0, 200
    for seed in range(total):
        own = []
        held = text(random.Random(10_000 + seed), lambda kind, span: own.append(personal_data.respelt(kind, span, seed)) or own[-1])
        wanted = {(kind, held.index(o), held.index(o) + len(o)) for kind, o in enumerate(own)}
        spans = set(personal_data.all_spans(held, model)[1])
        wrong += len(spans - wanted)
        for kind, *_ in wanted & spans:
            found[kind] += 1
    assert min(found) >= 0.8 * total and wrong <= 0.1 * sum(found), (found, wrong)
    assert personal_data.all_spans("mail anna (at) host (dot) org today", model)[1] == [(0, 5, 29)]


def test_recurring_lines_go_and_others_stay(spark, docs):
    rows = [(i, f"{prose(12)}\nUser {i} logged in from host alpha{i} at night\nshort line") for i in range(20)]
    for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r.text == rows[r.doc_id][1].split("\n")[0] + "\nshort line" and r.n_dropped == 1
    assert drop_recurring_lines(docs).count() == len(ODD)


def test_short_lines_go_if_they_recur_often_and_long_ones_if_they_recur_at_all(spark):
    long = prose(60)
    rows = [(i, f"{prose(12)}\n\nAll rights reserved.\n{i % 7}" + (f"\n{long}" if i < 2 else "")) for i in range(64)]
    for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r.text == rows[r.doc_id][1].split("\n")[0] + f"\n\n{r.doc_id % 7}"


def test_shards_are_as_small_as_can_be(docs, empty):
    rows = assign_shards(docs, shards=3, places=8).toPandas()
    assert len(rows) == len(ODD)
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    groups = [g["size"].sum() for _, g in sorted(rows.assign(k=rows["doc_id"].fillna(-1)).groupby("text_crc32"), key=lambda x: (x[1]["k"].min(), x[0]))]
    cuts = [(a, b) for a in range(len(groups) + 1) for b in range(a, len(groups) + 1)]
    assert rows.groupby("shard")["size"].sum().max() == min(max(sum(groups[:a]), sum(groups[a:b]), sum(groups[b:])) for a, b in cuts)
    assert assign_shards(empty).count() == 0


def test_shards_beside_a_large_group_are_even(spark):
    rows = [(i, "x" * 99 if 300 <= i < 500 else f"{i:099}") for i in range(600)]  # a third of the rows are equal
    sizes = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=5).groupBy("shard").agg(F.sum("size").alias("n")).toPandas()
    assert sorted(sizes["n"]) == [10_000] * 4 + [20_000]


def test_mixing_equals_a_plain_fitting(spark):
    sizes = {("a", "en"): 700, ("a", "de"): 100, ("b", "en"): 50, ("b", "de"): 400, ("c", "en"): 250}
    rows = [(i, "one two", lang, source, "x") for i, (source, lang) in enumerate(k for k, n in sizes.items() for _ in range(n))]
    found = sampling(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, cell string"), keep=0.6, flatten=0.5, tolerance=1e-6)
    assert found.columns == ["doc_id", "text", "lang", "source", "cell", "sampling"]
    total, weight = sum(sizes.values()), {k: 0.6 * n for k, n in sizes.items()}
    for _ in range(500):
        for place in (0, 1):
            had = {v: sum(n for k, n in sizes.items() if k[place] == v) ** 0.5 for v in {k[place] for k in sizes}}
            now = {v: sum(w for k, w in weight.items() if k[place] == v) for v in had}
            weight = {k: min(sizes[k], w * 0.6 * total * had[k[place]] / sum(had.values()) / now[k[place]]) for k, w in weight.items()}
        weight = {k: min(sizes[k], w * 0.6 * total / sum(weight.values())) for k, w in weight.items()}  # the only topic
    for r in found.groupBy("source", "lang").agg(F.max("sampling.probability").alias("p")).collect():
        assert r.p == pytest.approx(weight[r.source, r.lang] / sizes[r.source, r.lang], abs=1e-3)


def test_mixing_reaches_its_targets(spark, docs, empty):
    rows = [(i, "a b c d", "en" if i % 3 else "de", "big" if i % 10 else "small") for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = sampling(frame, keep=0.5, shares={"lang": {"en": 0.5, "de": 0.5}, "source": {"big": 0.85, "small": 0.15}}).select("lang", "source", "sampling.*").toPandas()
    expected = found["probability"] * found["n_words"]
    assert expected.groupby(found["lang"]).sum()["de"] / expected.sum() == pytest.approx(0.5, abs=0.01)
    assert expected.groupby(found["source"]).sum()["small"] / expected.sum() == pytest.approx(0.15, abs=0.01)
    assert found["kept"].mean() == pytest.approx(0.5, abs=0.04)
    assert mix_documents(docs, keep=1.0).columns == docs.columns
    assert mix_documents(empty).count() == 0
