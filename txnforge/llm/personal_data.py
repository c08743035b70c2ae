"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Strict patterns find what is certainly personal data. Beyond them, generous
patterns propose further spans, which may overlap: addresses with the marks
spelt out, numbers grouped in other ways. Gradient-boosted trees rate each
proposal by its format and its surroundings, and those that reach the calibrated
threshold of their kind are added.

The trees learn from the texts themselves. Strict spans, rewritten in other
spellings where they stand, are the positive examples; proposals in the texts as
they are, outside all strict spans, are the negative ones. Of the latter, those
that may well be personal data count as positive if their marks are spelt out,
and are left out of the training otherwise.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnforge.llm.common import bounded_sample
from txnforge.llm.words import text_batches

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # index of the kind, start and end in characters

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+$")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number can't begin within a run of digits that has failed as a whole, so only whole runs are tried.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT, _DOT = r"(?: ?(?:@|\(at\)|\[at\]) ?)", r"(?:\.| ?(?:\(dot\)|\[dot\]|\[\.\]) ?)"
# Numbers are limited only by the digits that an address, card or phone number can have.
_PROPOSALS = (
    re.compile(rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)+", re.I),
    re.compile(rf"(?<![0-9.])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])", re.I),
    re.compile(r"(?<![0-9])[0-9](?:[ ./_-]?[0-9]){15,18}(?![0-9])"),
    re.compile(r"(?<![\w+])[+(]?[0-9](?:[ ()./-]{0,3}[0-9]){7,14}(?![0-9])"),
)
# Other spellings of strict spans: of the @ and the host's dots, of an IP address's dots, of a card's gaps, and of a phone number's + and gaps.
_SPELLINGS = (
    ((" (at) ", " (dot) "), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" [at] ", ".")),
    ("[.]", "[dot]", " (dot) "),
    (".", "/", "_"),
    (("00", " "), ("", " "), ("", "."), ("", "/"), ("", "-")),
)
_CUES = (r"mail|contact|write|adresse|correo", r"\bip\b|host|server|addr", r"card|visa|karte|carte|tarjeta|iban", r"tel|phone|call|mobil|fax|ruf")
_CUES = tuple(re.compile(c, re.I) for c in _CUES)


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, found from each @ outwards, which takes time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done:  # in pieces, since the local part may be long
            piece = _LOCAL.search(text[max(done, start - 64) : start])
            if not piece:
                break
            length = len(piece[0])
            start -= length
            if length < 64:
                break
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def strict_spans(text: str) -> list[Span]:
    """Spans that follow the strict patterns, by kind and then start."""
    spans = [(0, a, b) for a, b in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return spans


def proposals(text: str) -> list[Span]:
    """Spans that may be personal data; they may overlap."""
    found = []
    for kind, pattern in enumerate(_PROPOSALS):
        if kind or re.search(r"@|[(\[]at[)\]]", text, re.I):
            found += [(kind, *m.span()) for m in pattern.finditer(text)]
    return found


def _plain(kind: int, own: str) -> str:
    """A proposal in the spelling of the strict patterns."""
    if kind == 0:
        return re.sub(_DOT, ".", re.sub(_AT, "@", own, flags=re.I), flags=re.I)
    if kind == 1:
        return re.sub(_DOT, ".", own, flags=re.I)
    digits = re.sub("[^0-9]", "", own)
    return digits if kind == 2 else "+" + digits


def respelt(kind: int, own: str, choice: int) -> str:
    """A strict span in one of the other spellings of its kind."""
    spelling = _SPELLINGS[kind][choice % len(_SPELLINGS[kind])]
    if kind == 0:
        name, host = own.split("@")
        return name + spelling[0] + host.replace(".", spelling[1])
    if kind == 1:
        return own.replace(".", spelling)
    if kind == 2:
        return spelling.join(re.findall("[0-9]{1,4}", re.sub("[^0-9]", "", own)))
    return spelling[0] + spelling[1].join(re.findall("[0-9]+", own))


def describe(text: str, span: Span) -> list[float]:
    """What the trees see of a span: its kind, format and surroundings."""
    kind, start, end = span
    own, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 2]
    groups = re.findall("[0-9]+", own)
    digits = sum(map(len, groups))
    return [
        kind, end - start, digits, len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        max((int(g) for g in groups if len(g) < 5), default=0), sum(c.isalpha() for c in own), own.count("."), own.count("-"), own.count(" "),
        len(re.findall(r"[()\[\]/,_]", own)), own.startswith("+"), own.count("@"), bool(before[-1:].strip()), bool(after[:1].strip()),
        bool(re.match(r"[.,-]?[0-9A-Za-z]", after)), *(bool(c.search(before)) for c in _CUES),
    ]


@dataclass
class Trees:
    """Boosted regression trees of depth 2 and the threshold of each kind (above 1: nothing is added)."""

    splits: np.ndarray  # for each tree: feature and limit of the root, and of its left and right child
    values: np.ndarray  # for each tree: the values of its four leaves
    base: float
    thresholds: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for (f, limit, left, left_limit, right, right_limit), leaves in zip(self.splits, self.values):
            low = x[:, int(f)] <= limit
            inner = np.where(low, x[:, int(left)] <= left_limit, x[:, int(right)] <= right_limit)
            total += leaves[np.where(low, 0, 2) + np.where(inner, 0, 1)]
        return 1 / (1 + np.exp(-total))


def _best_split(x: np.ndarray, gradient: np.ndarray, hessian: np.ndarray) -> tuple[int, float]:
    """The feature and limit that part the rows with the largest gain."""
    best = (0.0, 0, np.inf)
    whole = gradient.sum() ** 2 / (hessian.sum() + 1)
    for feature in range(x.shape[1]):
        for limit in np.unique(np.quantile(x[:, feature], np.linspace(0, 0.95, 20), method="lower")) if len(x) else ():
            low = x[:, feature] <= limit
            g, h = gradient[low].sum(), hessian[low].sum()
            gain = g**2 / (h + 1) + (gradient.sum() - g) ** 2 / (hessian.sum() - h + 1) - whole
            best = max(best, (gain, feature, float(limit)))
    return best[1], best[2]


def boost(x: np.ndarray, y: np.ndarray, trees: int = 30, rate: float = 0.3, precision: float = 0.9) -> Trees:
    """Fit trees on four fifths of the rows; the rest sets, for each kind, the lowest threshold with ``precision``."""
    held = np.arange(len(x)) % 5 == 0
    a, b = x[~held], y[~held]
    base = float(np.log((b.sum() + 1) / (len(b) - b.sum() + 1)))
    model = Trees(np.empty((0, 6)), np.empty((0, 4)), base, np.full(len(KINDS), 2.0))
    for _ in range(trees if len(a) else 0):
        p = model.probability(a)
        gradient, hessian = b - p, p * (1 - p)
        feature, limit = _best_split(a, gradient, hessian)
        low = a[:, feature] <= limit
        split, leaves = [feature, limit], []
        for side in (low, ~low):
            f, v = _best_split(a[side], gradient[side], hessian[side])
            split += [f, v]
            leaves += [rate * gradient[s].sum() / (hessian[s].sum() + 1) for s in (side & (a[:, f] <= v), side & (a[:, f] > v))]
        model.splits, model.values = np.vstack([model.splits, split]), np.vstack([model.values, leaves])
    p = model.probability(x[held])
    for kind in range(len(KINDS)):
        own = x[held][:, 0] == kind if held.any() else held[:0]
        order = np.argsort(-p[own], kind="stable")
        right = np.cumsum(y[held][own][order]) / np.arange(1, own.sum() + 1)
        enough = np.flatnonzero((right >= precision) & (p[own][order] >= 0.5))
        if len(enough):
            lower = np.append(p[own][order], 0.0)[enough[-1] : enough[-1] + 2]  # the last accepted score and the next one
            model.thresholds[kind] = max(0.5, lower.mean())
    return model


def _merged(spans: Sequence[Span]) -> list[tuple[int, int]]:
    """The stretches of text that the spans cover, in order."""
    stretches: list[tuple[int, int]] = []
    for start, end in sorted((a, b) for _, a, b in spans):
        if stretches and start < stretches[-1][1]:
            stretches[-1] = (stretches[-1][0], max(end, stretches[-1][1]))
        else:
            stretches.append((start, end))
    return stretches


def _touches(stretches: list[tuple[int, int]], span: Span) -> bool:
    """Whether a span overlaps one of the ordered, separate stretches: if any, it is the last that begins before its end."""
    place = bisect_left(stretches, (span[2],))
    return place > 0 and stretches[place - 1][1] > span[1]


def _candidates(text: str, strict: Sequence[Span]) -> list[Span]:
    """The proposals that overlap no strict span."""
    stretches = _merged(strict)
    return [s for s in proposals(text) if not _touches(stretches, s)]


def examples(text: str) -> Iterator[tuple[list[float], bool]]:
    """What the trees learn from a text: descriptions of spans, and whether these are personal data."""
    strict = strict_spans(text)
    for kind, start, end in strict:
        own = respelt(kind, text[start:end], crc32(text[start:end].encode()))
        before = text[max(0, start - 32) : start]
        changed, span = before + own + text[end : end + 32], (kind, len(before), len(before) + len(own))
        for other in proposals(changed):
            if _touches([span[1:]], other):
                yield describe(changed, other), other == span
    for span in _candidates(text, strict):
        kind, own = span[0], text[span[1] : span[2]]
        plain = _plain(kind, own)
        likely = (kind, 0, len(plain)) in strict_spans(plain) and (kind < 3 or bool(_CUES[3].search(text[max(0, span[1] - 24) : span[1]])))
        spelt_out = bool(re.search(r"[(\[](?:at|dot|\.)[)\]]", own, re.I))
        if spelt_out or not likely:
            yield describe(text, span), likely


def train(docs: DataFrame, max_texts: int = 20_000, max_examples: int = 100_000) -> Trees:
    """Train on at most ``max_examples`` spans, chosen by hash, of at most ``max_texts`` texts that hold an @, (at), [at] or three digits in a row."""
    def found_in(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text in frame["text"]:
                yield pd.DataFrame(examples(text), columns=["x", "y"])

    sample = bounded_sample(docs.select("doc_id", "text").filter(r"text rlike '(?i)@|[(\\[]at[)\\]]|[0-9]{3}'"), max_texts)
    found = sample.mapInPandas(found_in, "x array<double>, y boolean")
    found = found.orderBy(F.xxhash64("x"), "x", "y").limit(max_examples).toPandas()  # the same whatever the order of tasks
    width = len(describe(" ", (0, 0, 1)))
    return boost(np.array(found["x"].tolist(), dtype=float).reshape(len(found), width), found["y"].to_numpy(dtype=float))


def all_spans(text: str, model: Trees) -> tuple[list[Span], list[Span]]:
    """The strict spans, and these together with the proposals that the model accepts and that overlap none of them.

    Of accepted proposals that overlap, the likeliest is taken.
    """
    strict = strict_spans(text)
    added: list[Span] = []
    candidates = _candidates(text, strict)
    if candidates:
        scores = model.probability(np.array([describe(text, s) for s in candidates], dtype=float))
        taken: list[tuple[int, int]] = []
        for score, span in sorted(zip(-scores, candidates)):
            if -score >= model.thresholds[span[0]] and not _touches(taken, span):
                insort(taken, span[1:])
                added.append(span)
    return strict, sorted(strict + added)


def written(spans: Sequence[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, model: Trees) -> DataFrame:
    """Personal data in every whole text.

    ``docs`` needs the columns doc_id and text; others are ignored. Returns one row per row of ``docs``: doc_id, the
    numbers of strict spans n_email, n_ip, n_card and n_phone, base_sha256 (of the strict spans, written like
    ``spans``) and spans: all spans as kind:start:end, counted in characters, joined with commas. A null or empty
    text has none.
    """
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in text_batches(frame["text"]):
                rows = []
                for text in frame["text"].iloc[part].fillna(""):
                    strict, spans = all_spans(text, model)
                    rows.append((*np.bincount([k for k, _, _ in strict], minlength=len(KINDS)).tolist(),
                                 hashlib.sha256(written(strict).encode()).hexdigest(), written(spans)))
                columns = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
                yield pd.DataFrame(rows, columns=columns).assign(doc_id=frame["doc_id"].iloc[part].array)

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id {kind}, {counts}, base_sha256 string, spans string")
