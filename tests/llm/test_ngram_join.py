"""Links between documents by shared word n-grams, against all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from txnforge.llm.ngram_join import _bands, _entries, join_similar, shingle_set


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def plain(rows):
    """Row (doc_id, text) -> (doc_id, set size, smallest doc_id reachable)."""
    sets = [plain_set(text) for _, text in rows]
    root = {i: i for i, _ in rows if i is not None}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, (i, _) in enumerate(rows):
        for b, (j, _) in enumerate(rows[:a]):
            if None not in (i, j) and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and sets[b]:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [(i, len(s), None if i is None else find(i)) for (i, _), s in zip(rows, sets)]


def edited(text, local, edits):
    words = text.split(" ")
    for at in local.sample(range(len(words)), edits):
        words[at] = f"x{local.randrange(10**6)}"
    return " ".join(words)


def corpus(seed):
    local = random.Random(seed)
    word = lambda: f"w{local.randrange(3000)}"
    texts = []
    for length in (4, 9, 10, 11, 14, 22, 40, 90, 150, 400):
        family = [" ".join(word() for _ in range(length))]
        # Edited copies of edited copies, some of them beyond the threshold.
        while len(family) < 25:
            family.append(edited(local.choice(family), local, local.randint(0, max(1, length // 25))))
        line = " ".join(word() for _ in range(12))
        texts += family + [line + " " + " ".join(word() for _ in range(length)) for _ in range(10)]
    return texts


ODD = [(10_001, None), (10_002, ""), (10_003, " \n"), (10_004, "One two"), (10_005, "one\ttwo "), (10_006, "É one two three"), (10_007, "é one two three"),
       (10_008, "a " * 300_000), (10_008, "another text of the same document"), (10_009, "Another text of  the same document"), (None, "one two"), (None, None)]


@pytest.mark.parametrize("crowd", [64, 8, 2])
def test_components_equal_those_of_all_pairs(spark, crowd):
    local = random.Random(crowd)
    texts = corpus(crowd)
    rows = list(enumerate(texts + local.choices(texts, k=20))) + ODD + ODD[3:5]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, key string, n int")
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, join_similar(frame, crowd=crowd).collect()), key=key) == sorted(plain(rows), key=key)


def test_no_rows(spark):
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_alike_sets_share_an_entry():
    local = np.random.default_rng(1)
    for _ in range(3000):
        n = int(local.choice([6, 7, 8, 11, 12, 13, 20, 50, 147, 600]))
        common = int(np.ceil(0.85 * n))
        more = int(local.integers(0, n - common + 1))
        base = local.integers(0, 2**63, n + 200).astype(np.uint64)
        a = base[: common + more]
        rest = int((common / 0.85) - len(a))  # shingles that only the other set has
        b = np.concatenate([base[:common], base[n : n + rest]])
        assert 100 * common >= 85 * (len(a) + rest)
        bands = set(_bands(len(a), 85)) & set(_bands(len(b), 85)) - {-1}
        if len(a) != common or rest:
            assert any(np.intersect1d(_entries(np.unique(a), i, 85)[0], _entries(np.unique(b), i, 85)[0]).size for i in bands)


def test_words_are_split_at_white_space_only():
    assert len(shingle_set("a b c d e")) == 2 and len(shingle_set("a-b c")) == 1 and not len(shingle_set(None))
