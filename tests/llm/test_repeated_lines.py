"""Lines that recur across documents, against a plain count of templates. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from txnforge.llm.repeated_lines import drop_recurring_lines

SCHEMA = "doc_id long, text string"
rng = random.Random(11)
NAMES = ["".join(rng.choices("abcdefghij", k=6)).title() for _ in range(400)]


def leaves(line: str) -> dict[tuple, int]:
    """The templates of a line, each with the number of texts that must follow it."""
    line = line.strip(" \t\r")
    if not line:
        return {}
    words = (re.sub("[0-9]+", "0", line) if re.search(r"[^0-9 \t.,:;/()+-]", line) else line).split(" ")
    n = len(words)
    found = {tuple(words): 50 if n < 4 else 2 if n >= 20 else 5}
    if n >= 7:
        for i in range(4):
            a, b = n * i // 4, n * (i + 1) // 4
            found[(i, *words[:a], *[None] * (b - a), *words[b:])] = 50 if n * 3 // 4 < 8 else 5
    return found


def plain(rows: list[tuple[int, str | None]]) -> list[tuple[int, str]]:
    texts = defaultdict(set)
    for _, text in rows:
        for line in (text or "").split("\n"):
            for leaf in leaves(line):
                texts[leaf].add(text)
    stays = lambda line: all(len(texts[leaf]) < needed for leaf, needed in leaves(line).items())
    return [(i, "\n".join(filter(stays, (text or "").split("\n")))) for i, text in rows]


def test_lines_go_as_in_a_plain_count(spark):
    words = ["red", "blue", "12", "7", "(3)", "tree", "a", ""]
    line = lambda: " ".join(rng.choices(words[: rng.choice([2, 3, 8])], k=rng.choice([1, 2, 4, 7, 8, 11, 12, 21])))
    pool = [line() for _ in range(150)]
    rows = [(i, "\n".join(rng.choice(pool) if rng.random() < 0.5 else line() for _ in range(rng.randrange(12)))) for i in range(400)]
    rows += [(400, None), (401, ""), (402, "\n \n\t\r\n"), rows[5], (403, rows[5][1])]
    found = [(r.doc_id, r.text) for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found) == sorted(plain(rows)) != sorted((i, t or "") for i, t in rows)


def test_templates_with_names_go_although_they_begin_alike(spark):
    rows = []
    for i in range(300):
        a, b, c = rng.sample(NAMES, 3)
        end = "in our weekly letter to members" if i % 2 else "on the pages of this archive"
        rows.append((i, f"{a} met {b} near {c} and {i} others\nPosted by {a} {b} on the community board\nRead more stories about {c} {end}"))
    for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect():
        assert r.text == rows[r.doc_id][1].split("\n")[0] and (r.n_lines, r.n_dropped) == (3, 2)


def test_a_text_of_very_many_lines(spark):
    lines = [f"{rng.choice(NAMES)} {rng.choice(NAMES)} {rng.choice(NAMES)} {i}" for i in range(100_000)]
    shared = "This same line of text stands in each of them"
    rows = [(0, "\n".join(x for line in lines for x in (line, shared)))] + [(i, f"{shared}\n{NAMES[i]}") for i in range(1, 6)]
    found = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0].text == "\n".join(lines) and found[0].n_dropped == 100_000 and found[3].text == NAMES[3]
    assert drop_recurring_lines(spark.createDataFrame([], SCHEMA)).count() == 0
