"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` file.

A text is split into words by the byte-level pattern. Within a word, a segment
tree holds the rank of every adjacent pair of tokens: its root yields the
leftmost pair of lowest rank. Merging that pair changes a few leaves, and each
change climbs the tree in a logarithmic number of steps, until the root shows
that no pair can be merged. The trees of all new words of a batch are kept as
rows of one numpy array and advance together.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WIDE_GAP = re.compile(r"\s ")
_NONE = np.int64(1) << 62


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file, as character: byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Merges and tokens of a byte-level BPE file, given as the file's JSON text."""

    def __init__(self, source: str, cached_words: int = 600_000):
        self.source, self.cached_words = source, cached_words

    def __reduce__(self):
        return _vocabulary, (self.source, self.cached_words)

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Read ``path``, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
            return cls(file.read())

    @cached_property
    def _parsed(self) -> dict:
        return json.loads(self.source)

    @cached_property
    def tokens(self) -> list[bytes]:
        """The bytes of each token id; added tokens stand for their own text."""
        byte_of, vocab = printable_bytes(), self._parsed["model"]["vocab"]
        tokens = [b""] * (1 + max([*vocab.values(), *self.added.values()]))
        for token, i in vocab.items():
            tokens[i] = bytes(byte_of[c] for c in token)
        for token, i in self.added.items():
            tokens[i] = token.encode()
        return tokens

    @cached_property
    def added(self) -> dict[str, int]:
        return {x["content"]: x["id"] for x in self._parsed["added_tokens"]}

    @cached_property
    def _added_pattern(self) -> regex.Pattern | None:
        longest_first = sorted(self.added, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    @cached_property
    def byte_ids(self) -> np.ndarray:
        vocab = self._parsed["model"]["vocab"]
        return np.array([vocab[c] for c, _ in sorted(printable_bytes().items(), key=lambda x: x[1])], dtype=np.int64)

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted pairs (left id * 2**32 + right id), the rank of each, and the token id by rank."""
        vocab = self._parsed["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in self._parsed["model"]["merges"]]
        pairs = np.array([(vocab[a] << 32) + vocab[b] for a, b in merges], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs, kind="stable")
        return pairs[order], order, made

    @cached_property
    def _known(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def _spaced(self) -> dict[str, bytes]:
        return {}

    def _keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """The tree keys of pairs of token ids at positions ``at``; _NONE where they cannot be merged."""
        pairs, ranks, _ = self.merges
        wanted = (left << 32) + right
        found = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        return np.where((pairs[found] == wanted) & (right >= 0), ranks[found] * width + at, _NONE)

    def _merge_all(self, words: list[bytes], width: int) -> list[bytes]:
        """Encode words of at most ``width`` bytes, a power of two; returns each word's ids as 32-bit integers."""
        n, place = len(words), np.arange(width)
        inside = place < np.array([len(w) for w in words])[:, None]
        ids = np.full((n, width + 1), -1, dtype=np.int64)  # the last column stands for "no token"
        ids[:, :width][inside] = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        after = np.tile(np.append(place + 1, width), (n, 1))  # positions of the next and the previous token
        before = np.tile(np.append(place - 1, width), (n, 1))
        before[:, 0] = width
        # Node 1 is the root, nodes from width on are the leaves; each inner node holds the smaller key below it.
        # A key is the rank followed by the position, so the smallest is the leftmost pair of lowest rank.
        tree = np.empty((n, 2 * width), dtype=np.int64)
        tree[:, width:] = self._keys(ids[:, :-1], ids[:, 1:], place, width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        ids_, after_, before_, tree_ = ids.ravel(), after.ravel(), before.ravel(), tree.ravel()
        rows = np.flatnonzero((tree[:, 1] < _NONE) & (width > 1))
        while len(rows):
            cells, trees = rows * (width + 1), rows * (2 * width)
            rank, at = np.divmod(tree_[trees + 1], width)
            gone = after_[cells + at]
            right, left = after_[cells + gone], before_[cells + at]
            ids_[cells + at], ids_[cells + gone] = self.merges[2][rank], -1
            after_[cells + at], before_[cells + right] = right, at
            merged = ids_[cells + at]
            tree_[trees + width + gone] = _NONE
            tree_[trees + width + at] = self._keys(merged, ids_[cells + right], at, width)
            has_left = left < width
            tree_[(trees + width + left)[has_left]] = self._keys(ids_[cells + left], merged, left, width)[has_left]
            node = np.concatenate([gone, at, left[has_left]]) + width
            trees = np.concatenate([trees, trees, trees[has_left]])
            for _ in range(width.bit_length() - 1):  # climb from the leaves to the root
                node >>= 1
                below = trees + 2 * node
                tree_[trees + node] = np.minimum(tree_[below], tree_[below + 1])
            rows = rows[tree_[rows * (2 * width) + 1] < _NONE]
        kept = ids >= 0
        flat, ends = ids[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(axis=1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _learn(self, words: Iterable[str]) -> None:
        """Encode new words of the split pattern and keep their ids."""
        by_width: dict[int, list[bytes]] = {}
        names: dict[int, list[str]] = {}
        for word in words:
            data = word.encode()
            width = 1 << (len(data) - 1).bit_length()
            by_width.setdefault(width, []).append(data)
            names.setdefault(width, []).append(word)
        for width, group in by_width.items():
            step = max(1, (1 << 16) // width)
            for i in range(0, len(group), step):
                self._known.update(zip(names[width][i : i + step], self._merge_all(group[i : i + step], width)))

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The token ids of each text. The strings of added tokens become those tokens."""
        if len(self._known) + len(self._spaced) > self.cached_words:
            self._known.clear()
            self._spaced.clear()
        pieces = [self._added_pattern.split(t) if self._added_pattern else [t] for t in texts]
        # A space between two other characters always begins a word. So most texts are cut at their spaces, which is
        # fast, and the pattern sees each distinct part once. Each piece becomes its first words, and parts that follow a space.
        cut: list[list[tuple[list[str], list[str]]]] = []
        for ps in pieces:
            cut.append([])
            for i, piece in enumerate(ps):
                first, *parts = piece.split(" ") if i % 2 == 0 and not _WIDE_GAP.search(piece) else [piece]
                cut[-1].append(([first] if i % 2 else SPLIT.findall(first), parts))
        spaced = {w: SPLIT.findall(" " + w) for w in set().union(*(parts for ps in cut for _, parts in ps)).difference(self._spaced)}
        self._known.update({t: np.array([i], dtype="<u4").tobytes() for t, i in self.added.items()})
        self._learn(set().union(*spaced.values(), *(first for ps in cut for first, _ in ps)).difference(self._known))
        known, after_space, join = self._known.__getitem__, self._spaced.__getitem__, b"".join
        self._spaced.update({w: join(map(known, ws)) for w, ws in spaced.items()})
        return [np.frombuffer(join([join(map(known, first)) + join(map(after_space, parts)) for first, parts in ps]), dtype="<u4") for ps in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _vocabulary(source: str, cached_words: int) -> Vocabulary:
    """One vocabulary for all tasks that run in the same Python worker, so that known words stay known."""
    return Vocabulary(source, cached_words)


def _groups(texts: Sequence[str], characters: int = 1 << 21) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``characters``, so that memory stays bounded."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= characters:
            yield group
            group, held = [], 0
    if group:
        yield group


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every whole text and decode it again; returns doc_id, ids (array of int) and decoded.

    ``docs`` needs the columns doc_id and text; others are ignored. Each row gives one row, repeated rows and
    null doc_ids included. A null text counts as empty; an empty text has no ids.
    """
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            start = 0
            for texts in _groups(frame["text"].fillna("").tolist()):
                ids = vocabulary.encode(texts)
                part = frame["doc_id"].iloc[start : start + len(texts)]
                start += len(texts)
                yield pd.DataFrame({"doc_id": part.array, "ids": [x.astype(np.int32) for x in ids], "decoded": [vocabulary.decode(x) for x in ids]})

    return docs.select("doc_id", "text").mapInPandas(encode, _schema(docs, "ids array<int>, decoded string"))


def token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every whole text and decode it again, reporting counts and digests in place of ids and text.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers) and
    decoded_sha256 (of the decoded text in UTF-8), for the rows that :func:`encode_documents` returns.
    """
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for frame in frames:
            ids = [x for texts in _groups(frame["text"].fillna("").tolist())
                   for x in ((len(i), sha(i.tobytes()), sha(vocabulary.decode(i).encode())) for i in vocabulary.encode(texts))]
            counts, encoded, decoded = zip(*ids) if ids else ((), (), ())
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_tokens": counts, "ids_sha256": encoded, "decoded_sha256": decoded})

    return docs.select("doc_id", "text").mapInPandas(digest, _schema(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string"))


def _schema(docs: DataFrame, more: str) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {more}"
