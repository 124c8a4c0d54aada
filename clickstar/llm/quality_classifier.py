"""Quality classifier by attention-based multiple-instance learning.

Labels belong to documents, but what spoils a document may be one passage.  So
every passage is encoded on its own, gated attention learns from the document
labels which passages matter, and the weighted sum of the encodings is scored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.common import ready, text_or_empty

PASSAGE_CHARS = 600
TRAINING_DOCUMENTS = 8000  # labelled documents the model is fitted on, at most
KEEP_FROM = 0.3
# Kinds of characters whose shares describe a passage; the rest are letters beyond ASCII.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "|<>",
         "#*$%&", "\"'()[]{}", "@/\\=+_-~^`")


@lru_cache(maxsize=1)
def _kinds():
    """Kind of each byte."""
    import numpy as np
    kinds = np.full(256, len(KINDS), dtype=np.int64)
    for i, chars in enumerate(KINDS):
        kinds[[ord(c) for c in chars]] = i
    return kinds


def passage_features(text: str):
    """One row of features per passage: shares of character kinds, word length and variety."""
    import numpy as np
    kinds, rows = _kinds(), []
    for at in range(0, max(len(text), 1), PASSAGE_CHARS):
        part = text[at:at + PASSAGE_CHARS]
        data = np.frombuffer(part.encode(), dtype=np.uint8)
        words = part.split()
        shares = np.bincount(kinds[data], minlength=len(KINDS) + 1) / max(len(data), 1)
        rows.append([*np.sqrt(shares), len(set(words)) / max(len(words), 1),
                     min(len(part) / (len(words) + 1), 30) / 10, len(part) / PASSAGE_CHARS])
    return np.array(rows)


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the score."""
    weights: dict

    @staticmethod
    def _forward(w: dict, x, starts, owner):
        import numpy as np
        h = np.tanh(x @ w["encode"] + w["encode_0"])
        t, g = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-h @ w["gate"]))
        e = (t * g) @ w["weigh"]
        a = np.exp(e - np.maximum.reduceat(e, starts)[owner])
        a /= np.add.reduceat(a, starts)[owner]
        z = np.add.reduceat(a[:, None] * h, starts)
        return h, t, g, a, z, 1 / (1 + np.exp(-(z @ w["score"] + w["score_0"])))

    @staticmethod
    def _joined(bags: list):
        import numpy as np
        sizes = np.array([len(b) for b in bags])
        return np.concatenate(bags), np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)

    def scores(self, bags: list):
        return self._forward(self.weights, *self._joined(bags))[-1]

    @classmethod
    def fit(cls, bags: list, labels: list, hidden: int = 16, steps: int = 400, rate: float = 0.02, decay: float = 1e-4):
        """Fit by Adam on all bags at once; the start is seeded, so refits agree."""
        import numpy as np
        x, starts, owner = cls._joined(bags)
        y, rng = np.asarray(labels, dtype=float), np.random.default_rng(7)
        shapes = {"encode": (x.shape[1], hidden), "attend": (hidden, hidden), "gate": (hidden, hidden),
                  "weigh": (hidden,), "score": (hidden,)}
        w = {k: rng.normal(0, 0.3, s) for k, s in shapes.items()} | {"encode_0": np.zeros(hidden), "score_0": np.zeros(1)}
        mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            h, t, g, a, z, p = cls._forward(w, x, starts, owner)
            ds = (p - y) / len(y)
            dz = (ds[:, None] * w["score"])[owner]
            da = (h * dz).sum(1)
            de = a * (da - np.add.reduceat(a * da, starts)[owner])
            dtg = de[:, None] * w["weigh"]
            dt, dg = dtg * g * (1 - t * t), dtg * t * g * (1 - g)
            dh = (a[:, None] * dz + dt @ w["attend"].T + dg @ w["gate"].T) * (1 - h * h)
            slope = {"encode": x.T @ dh, "encode_0": dh.sum(0), "attend": h.T @ dt, "gate": h.T @ dg,
                     "weigh": (t * g).T @ de, "score": z.T @ ds, "score_0": ds.sum(keepdims=True)}
            for k, d in slope.items():
                d = d + decay * w[k]
                mean[k] = 0.9 * mean[k] + 0.1 * d
                square[k] = 0.999 * square[k] + 0.001 * d * d
                w[k] = w[k] - rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
        return cls(w)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the CRC-32 of their id as text, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> AttentionModel | None:
    """A model of ``labels.quality``, fitted on at most ``most`` labelled documents.

    The sample is drawn by a hash of the id from all labelled documents that are
    not held out.  Without labels of both kinds there is no model.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = (known.select(F.col("doc_id").alias("_id"), "quality").orderBy(F.xxhash64("_id"), "_id", "quality").limit(most))
    rows = (docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
            .select("doc_id", "quality", _features()("text").alias("features")).collect())
    rows.sort(key=lambda r: (r["doc_id"], r["quality"]))
    if len({r["quality"] for r in rows}) < 2:
        return None
    import numpy as np
    return AttentionModel.fit([np.array(r["features"]) for r in rows], [r["quality"] for r in rows])


def _features():
    @F.pandas_udf("array<array<double>>")
    def features(text: pd.Series) -> pd.Series:
        return text.map(lambda t: passage_features(t).tolist())
    return features


def quality_score(text: Column, model: AttentionModel | None) -> Column:
    """Score from 0 to 1, higher for better texts; 0.5 without a model.  NULL counts as empty."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(model.scores([passage_features(t) for t in texts]))
    return score(text_or_empty(text))


def classify_quality(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Score of every document from its whole text.

    Repeated rows are scored each; columns besides ``doc_id`` and ``text`` are no
    inputs; an empty table gives an empty result.  Returns doc_id, held_out, score,
    predicted.
    """
    ready(docs.sparkSession)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), fit_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= keep_from).cast("int"))
