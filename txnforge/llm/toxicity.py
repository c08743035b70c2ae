"""A toxicity classifier that doesn't hold the mention of a group of people against a text.

Logistic regression on the words of labelled texts. For each labelled text that
mentions a group, a counterfactual is made by swapping the term for another one
of its kind ("women" for "men"). Training penalises the difference between the
scores of both, so that a term that happens to occur in toxic texts more often
gains no weight of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnforge.llm.common import bounded_sample
from txnforge.llm.words import text_batches, word_hashes
from txnforge.workspace import saved

# Terms for groups of people; each line lists terms that can stand for one another.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "old", "young"),
)
PREFIX_BYTES = 7


def features(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Two features for each word, its hash and that of its first bytes, and the index of the text of each."""
    words, bounds = word_hashes(texts)
    stems, _ = word_hashes(texts, PREFIX_BYTES)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return np.concatenate([words, ~stems]).view(np.int64), np.concatenate([rows, rows])


def _distinct(docs: DataFrame) -> DataFrame:
    """Each labelled text's distinct features: doc_id, toxic and feature."""
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in text_batches(frame["text"]):
                found, rows = features(frame["text"].iloc[part].tolist())
                pairs = pd.DataFrame({"row": rows, "feature": found}).drop_duplicates()
                own = frame.iloc[part].reset_index(drop=True).loc[pairs["row"], ["doc_id", "toxic"]]
                yield own.assign(feature=pairs["feature"].array)

    return docs.select("doc_id", "toxic", "text").mapInPandas(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, toxic int, feature long")


@dataclass
class Toxicity:
    """Weights by feature, in the order of ``known`` (sorted), and the score of a text without any, as log odds."""

    known: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """The probability that each text is toxic. Each known feature counts once."""
        found, rows = features(texts)
        total = np.full(len(texts), self.bias)
        if len(self.known) and len(found):
            at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
            hit = self.known[at] == found
            pairs = np.unique(rows[hit] * len(self.known) + at[hit])
            total += np.bincount(pairs // len(self.known), self.weights[pairs % len(self.known)], len(texts))
        return 1 / (1 + np.exp(-total))


def _swaps() -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For the hash of each identity term, its features and those of the term that replaces it."""
    own = {term: features([term])[0] for group in IDENTITY_TERMS for term in group}
    return {int(own[a][0]): (own[a], own[b]) for group in IDENTITY_TERMS for a, b in zip(group, group[1:] + group[:1])}


def fit(rows: np.ndarray, found: np.ndarray, toxic: np.ndarray, fairness: float = 10.0, ridge: float = 0.3, steps: int = 400) -> Toxicity:
    """Fit weights to texts given as pairs of a row and one of its features, and the label of each row.

    ``fairness`` weighs the squared differences of log odds between texts and their counterfactuals.
    """
    n, swaps = len(toxic), _swaps()
    mentions = np.isin(found, np.array(list(swaps), dtype=np.int64))
    held = np.unique(np.column_stack([rows, found])[mentions], axis=0).tolist()
    changed = [(row, *swaps[f]) for row, f in held]
    known = np.unique(np.concatenate([found, *(x for _, old, new in changed for x in (old, new))]))
    column = np.searchsorted(known, found)
    # The counterfactual differs from its text by the features that the swap takes away and those that it adds.
    delta = [(row, f, sign) for row, old, new in changed for fs, sign in ((old, -1.0), (new, 1.0)) for f in fs.tolist()]
    d_row = np.array([x[0] for x in delta], dtype=np.int64)
    d_column = np.searchsorted(known, np.array([x[1] for x in delta], dtype=np.int64))
    d_sign = np.array([x[2] for x in delta])
    weights, bias = np.zeros(len(known)), float(np.log((toxic.sum() + 1) / (n - toxic.sum() + 1)))
    mean, spread, rate = np.zeros(len(known) + 1), np.zeros(len(known) + 1), 0.05
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-bias - np.bincount(rows, weights[column], n))) - toxic
        gradient = np.bincount(column, error[rows], len(known)) + ridge * weights
        if delta:
            gap = np.bincount(d_row, weights[d_column] * d_sign, n)
            gradient += 2 * fairness * np.bincount(d_column, gap[d_row] * d_sign, len(known))
        gradient = np.append(gradient, error.sum())
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2  # Adam
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8) * (1 - step / (steps + 1))
        weights, bias = weights - move[:-1], bias - move[-1]
    return Toxicity(known, weights, float(bias))


def train(labelled: DataFrame, max_texts: int = 20_000, max_features: int = 5_000, least_z: float = 4.0) -> Toxicity:
    """Train on rows with doc_id, text and toxic (1 or 0; rows with other labels are left out).

    At most ``max_texts`` rows are used, chosen by a hash of doc_id. Of their features, those take part that occur
    in toxic texts more or less often than by chance (by ``least_z`` standard deviations), at most ``max_features``.
    Without labelled rows, every text scores 0.5.
    """
    labelled = bounded_sample(labelled.filter("toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")), max_texts)
    pairs = saved(_distinct(labelled))
    texts = pairs.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, toxic = texts.agg(F.count("*"), F.sum("toxic")).first()
    rate = min(max((toxic or 0) / max(total, 1), 1e-6), 1 - 1e-6)
    counts = pairs.groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).filter("n >= 3")
    strength = F.abs(F.col("t") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    terms = [int(f) for f in _swaps()]
    chosen = counts.select("feature", strength.alias("z")).filter((F.col("z") >= least_z) | F.col("feature").isin(terms))
    chosen = chosen.orderBy(F.desc("z"), "feature").limit(max_features).select("feature")
    # At most max_texts rows with max_features features each, gathered as Arrow columns rather than Python rows.
    labels = texts.toArrow().to_pandas().drop_duplicates("doc_id")
    kept = pairs.join(F.broadcast(chosen), "feature").select("doc_id", "feature").toArrow().to_pandas()
    rows = pd.Index(labels["doc_id"]).get_indexer(kept["doc_id"])
    return fit(rows, kept["feature"].to_numpy(dtype=np.int64), labels["toxic"].to_numpy(dtype=np.float64))


def drop_toxic(docs: DataFrame, model: Toxicity) -> DataFrame:
    """``docs`` without the rows whose own text is rated as toxic (a score of 0.5 or more)."""
    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.empty(0), *(model.scores(texts.iloc[part].tolist()) for part in text_batches(texts))]))

    return docs.filter(rate("text") < 0.5)


def score(docs: DataFrame, model: Toxicity) -> DataFrame:
    """The toxicity of every whole text.

    ``docs`` needs the columns doc_id and text; others are ignored. Returns one row per row of ``docs``: doc_id, score
    (0 to 1) and predicted (1 from a score of 0.5 on, else 0). A null or empty text gets the score of no evidence.
    """
    def rate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in text_batches(frame["text"]):
                scores = model.scores(frame["text"].iloc[part].tolist())
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[part].array, "score": scores, "predicted": (scores >= 0.5).astype(np.int32)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(rate, f"doc_id {kind}, score double, predicted int")
