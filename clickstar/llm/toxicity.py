"""Toxic texts by a support vector machine over a gap-weighted subsequence kernel.

Two strings are alike if they share subsequences of four characters; each counts less
the more characters are skipped in between.  So an insult is still known with signs or
letters put into it.  Texts are judged by short spans, since one insult makes a long
text toxic, and a text is as toxic as its worst span.

The machine learns in the space that a few landmark spans open (Nystroem's method).  It
is linear in the subsequences of the landmarks, so scoring a text takes one look-up per
subsequence, whatever the number of landmarks.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.common import ready, text_or_empty
from clickstar.llm.quality_classifier import held_out

REACH = 5  # characters after the first within which a subsequence ends
SKIP = 0.7  # weight for each character skipped
SPAN = 20  # places at which the subsequences of a span start
LANDMARKS = 200
TRAINING_DOCUMENTS = 1500  # labelled documents of each kind the machine is fitted on, at most
TRAINING_CHARS = 20_000  # longer labelled documents are not used for fitting
TOXIC_FROM = 0.5
CHUNK_CHARS = 1_000_000

SIGNS = 30  # white space, 26 letters, digits, other ASCII, characters beyond ASCII
GAPS = [(a, b, c, SKIP ** (c - 3)) for a, b, c in combinations(range(1, REACH + 1), 3)]


@lru_cache(maxsize=1)
def _signs():
    """Sign of each ASCII character, and of all others at the end."""
    import numpy as np
    signs = np.full(129, 28, np.uint32)
    signs[[9, 10, 11, 12, 13, 32]] = 0
    signs[48:58] = 27
    signs[65:91] = signs[97:123] = np.arange(1, 27)
    signs[128] = 29
    return signs


def _text_signs(text: str):
    import numpy as np
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.concatenate([np.zeros(1, np.uint32), _signs()[np.minimum(points, 128)], np.zeros(REACH + SPAN, np.uint32)])


def _subsequences(signs):
    """(code at each place, weight) for each way to skip characters."""
    places = len(signs) - REACH
    at = [signs[i:i + places] for i in range(REACH + 1)]
    first = [None, *((at[0] * SIGNS + at[i]) * SIGNS ** 2 for i in range(1, REACH + 1))]
    for a, b, c, weight in GAPS:
        yield first[a] + at[b] * SIGNS + at[c], weight


class SubsequenceMachine:
    """Weights of subsequences, and the line that turns the worst span's sum into a probability."""

    def __init__(self, codes, weights, slope: float = 1.0, offset: float = 0.0):
        self.codes, self.weights, self.slope, self.offset = codes, weights, slope, offset

    @staticmethod
    @lru_cache(maxsize=4)
    def _spread(codes: bytes, weights: bytes):
        import numpy as np
        table = np.zeros(SIGNS ** 4, np.float32)
        table[np.frombuffer(codes, np.uint32)] = np.frombuffer(weights, np.float32)
        return table

    def span_sums(self, text: str):
        """Sum of each span, by the place where it starts."""
        import numpy as np
        table = self._spread(self.codes.tobytes(), self.weights.tobytes())
        signs = _text_signs(text)
        worth = np.zeros(len(signs) - REACH, np.float32)
        for code, weight in _subsequences(signs):
            worth += np.float32(weight) * table[code]
        total = np.concatenate([np.zeros(1), np.cumsum(worth, dtype=np.float64)])
        return total[SPAN:] - total[:-SPAN]

    def worst(self, text: str) -> float:
        """Sum of the worst span; long texts are read in overlapping chunks."""
        starts = range(0, max(len(text), 1), CHUNK_CHARS)
        return max(float(self.span_sums(text[i:i + CHUNK_CHARS + SPAN + REACH]).max()) for i in starts)

    def scores(self, texts: list[str]):
        import numpy as np
        return 1 / (1 + np.exp(-np.clip(self.slope * np.array([self.worst(t) for t in texts]) + self.offset, -40, 40)))

    @staticmethod
    def _span_codes(text: str, starts):
        """Codes of the subsequences of each span, one row a span."""
        import numpy as np
        codes = np.stack([code for code, _ in _subsequences(_text_signs(text))], axis=1)
        return codes[np.asarray(starts)[:, None] + np.arange(SPAN)].reshape(len(starts), -1)

    @classmethod
    def _first_guess(cls, texts: list[str], toxic):
        """Weights from how much more often toxic texts hold four characters in a row."""
        import numpy as np
        held = np.zeros((2, SIGNS ** 4), np.float32)
        for text, y in zip(texts, toxic):
            held[int(y), np.unique(next(_subsequences(_text_signs(text)))[0])] += 1
        n = np.bincount(np.asarray(toxic, int), minlength=2)
        odds = np.log((held[1] + 0.5) / (n[1] + 1)) - np.log((held[0] + 0.5) / (n[0] + 1))
        codes = np.flatnonzero((held[1] >= 3) & (odds > 1))
        return cls(codes.astype(np.uint32), odds[codes].astype(np.float32))

    @classmethod
    def fit(cls, texts: list[str], toxic: list[int], rounds: int = 3, landmarks: int = LANDMARKS):
        """Fit on whole labelled texts.

        Which span makes a text toxic is not labelled.  Each round takes the worst
        span of every toxic text, by the machine so far, against the worst and some
        other spans of the others.
        """
        import numpy as np
        toxic, rng = np.asarray(toxic, int), np.random.default_rng(5)
        machine = cls._first_guess(texts, toxic)
        weight = np.tile(np.array([w for *_, w in GAPS], np.float32), SPAN)
        for _ in range(rounds):
            spans, y = [], []
            for text, kind in zip(texts, toxic):
                sums = machine.span_sums(text)
                starts = [int(sums.argmax()), *([] if kind else rng.integers(0, len(sums), 3))]
                spans.append(cls._span_codes(text, starts))
                y += [1 if kind else -1] * len(starts)
                if kind:  # the same insult with a sign put into it
                    at = max(starts[0] - 1, 0)
                    span, cut = text[at:at + SPAN + REACH], int(rng.integers(SPAN // 4, SPAN))
                    spans.append(cls._span_codes(span[:cut] + "*" + span[cut:], [1]))
                    y.append(1)
            spans, y = np.concatenate(spans), np.array(y, float)
            chosen = np.concatenate([rng.permutation(np.flatnonzero(y == s))[:landmarks // 2] for s in (1, -1)])
            known, where = np.unique(spans[chosen], return_inverse=True)
            marks = np.zeros((len(known) + 1, len(chosen)), np.float32)  # the last row: codes no landmark has
            np.add.at(marks, (where.reshape(len(chosen), -1), np.arange(len(chosen))[:, None]), weight)
            at = np.minimum(np.searchsorted(known, spans), len(known) - 1)
            at = np.where(known[at] == spans, at, len(known))
            alike = np.zeros((len(spans), len(chosen)), np.float32)
            for column, w in zip(at.T, weight):
                alike += w * marks[column]
            values, vectors = np.linalg.eigh(alike[chosen].astype(float))
            good = values > values[-1] * 1e-6
            root = vectors[:, good] / np.sqrt(values[good])
            line = cls._squared_hinge(alike @ root, y)
            weights = marks[:-1] @ (root @ line[:-1])
            machine = cls(known.astype(np.uint32), weights.astype(np.float32))
        machine.slope, machine.offset = cls._as_probability(np.array([machine.worst(t) for t in texts]), toxic)
        return machine

    @staticmethod
    def _squared_hinge(x, y, cost: float = 1.0, steps: int = 30):
        """Linear support vector machine by Newton steps; the last weight is the constant."""
        import numpy as np
        x = np.column_stack([x, np.ones(len(x))])
        share = cost / np.where(y > 0, (y > 0).mean(), (y < 0).mean())  # both kinds weigh the same
        w = np.zeros(x.shape[1])
        for _ in range(steps):
            inside = y * (x @ w) < 1
            a, s = x[inside], share[inside]
            new = np.linalg.solve(np.eye(len(w)) + 2 * (a.T * s) @ a, 2 * (a.T * s) @ y[inside])
            if np.allclose(new, w, atol=1e-6):
                break
            w = new
        return w

    @staticmethod
    def _as_probability(worst, toxic, steps: int = 50):
        """Slope and offset of the logistic curve through the worst spans of the texts."""
        import numpy as np
        scale = max(float(worst.std()), 1e-9)
        x = np.column_stack([(worst - worst.mean()) / scale, np.ones(len(worst))])
        w = np.array([1.0, 0.0])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
            w = w - np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(2) * 0.01, x.T @ (p - toxic) + 0.01 * w)
        return float(w[0] / scale), float(w[1] - w[0] * worst.mean() / scale)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS,
                 most_chars: int = TRAINING_CHARS) -> SubsequenceMachine | None:
    """A machine that knows ``labels.toxic``, fitted on at most ``most`` documents of each kind.

    The sample is drawn by a hash of the id from all labelled documents that are not
    held out and have at most ``most_chars`` characters.  Without labels of both kinds
    there is no machine.
    """
    known = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .select(F.col("doc_id").alias("_id"), "toxic"))
    short = docs.filter(F.length(text_or_empty()) <= most_chars).select("doc_id")
    known = known.join(short, F.col("_id") == F.col("doc_id"), "left_semi")
    order = (F.xxhash64("_id"), F.col("_id"))
    sample = known.filter("toxic = 0").orderBy(*order).limit(most).union(known.filter("toxic = 1").orderBy(*order).limit(most))
    rows = (docs.select("doc_id", text_or_empty().alias("text")).filter(F.length("text") <= most_chars)
            .join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("doc_id", "toxic", "text").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"], r["text"]))
    if len({r["toxic"] for r in rows}) < 2:
        return None
    return SubsequenceMachine.fit([r["text"] for r in rows], [r["toxic"] for r in rows])


def toxicity_score(text: Column, machine: SubsequenceMachine | None) -> Column:
    """Score from 0 to 1, higher for more toxic texts; 0 without a machine.  NULL counts as empty."""
    if machine is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(machine.scores(texts.tolist()), dtype="float64")
    return score(text_or_empty(text))


def classify_toxicity(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """Toxicity of every document from its whole text.

    Repeated rows are scored each; columns besides ``doc_id`` and ``text`` are no
    inputs; a NULL text counts as empty, which is scored as any other; an empty table
    gives an empty result.  Returns doc_id, held_out, score, predicted.
    """
    ready(docs.sparkSession)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(F.col("text"), fit_toxicity(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxic_from).cast("int"))
