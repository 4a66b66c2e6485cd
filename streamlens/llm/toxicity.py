"""Toxicity of a text by a weighted finite-state grammar over its clauses.

Words become symbols: insult, threat, target, negation, report or other.  Small
transducers read a clause's symbols and write what it does: insult someone,
insult in general, threaten, deny an insult, or report someone else's.  Each kind
of clause adds its weight, times how surely its words are insults; a logistic
function of the sum is the score.

The insults themselves are learned from labelled texts, as whole words and as
stems (so that inflected and compound forms count), and so are the weights of the
kinds of clause, around stated prior weights.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from sys import intern

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.memory import give_back
from streamlens.llm.near_duplicates import bands_of
from streamlens.llm.tables import texts_to_python

#: Labelled rows that training reads at most, dealt by a hash of their ids.
TRAINING_ROWS = 4_000
THRESHOLD = 0.7
STEM = range(3, 11)

#: Closed classes of words, in the languages of the corpus.
TARGETS = {"you", "your", "he", "she", "they", "him", "her", "them", "du", "dich", "dein", "ihr", "euch", "tu",
           "toi", "ton", "vous", "votre", "ils", "tú", "usted", "ustedes", "ellos", "ellas"}
THREATS = {"kill", "hurt", "destroy", "punch", "shoot", "stab", "töten", "umbringen", "schlagen", "tuer", "frapper",
           "matar", "golpear", "pegar"}
NEGATIONS = {"not", "never", "no", "isn", "aren", "don", "nicht", "kein", "keine", "nie", "pas", "jamais", "nunca"}
REPORTS = {"said", "says", "wrote", "called", "claimed", "quote", "sagte", "schrieb", "nannte", "dit", "écrit", "appelé",
           "dijo", "escribió", "llamó"}

#: The kinds of clause: a pattern over symbols (i insult, h threat, t target,
#: n negation, r report, o other) and the prior weight of a match.  The first that
#: matches an insult or threat takes it.
GRAMMAR = (
    ("reported", re.compile(r"r[ot]{0,4}n?[ot]{0,2}[ih]+"), 1.5),
    ("denied", re.compile(r"n[ot]{0,2}[ih]+"), 1.5),
    ("threat", re.compile(r"h[on]{0,3}t|t[on]{0,3}h"), 3.0),
    ("targeted insult", re.compile(r"t[on]{0,4}i+|i+o{0,2}t"), 4.0),
    ("insult", re.compile(r"i+"), 3.0),
)
PRIOR_BIAS = -3.0
#: Prior weight against long texts, in which a clause that looks like an insult is more often there by chance.
PRIOR_LENGTH = 0.5

TOKEN = re.compile(r"\w+|[.!?;:\n]")
CLASSES = {**dict.fromkeys(TARGETS, "t"), **dict.fromkeys(THREATS, "h"), **dict.fromkeys(NEGATIONS, "n"),
           **dict.fromkeys(REPORTS, "r"), **dict.fromkeys(".!?;:\n", "|")}
PLAIN = {symbol: (symbol, 1.0) for symbol in "thnro|"}


@dataclass(frozen=True)
class Model:
    """Learned insults, as words or stems with weights from 0 to 1, and the weights of the grammar."""

    insults: dict[str, float]
    bias: float = PRIOR_BIAS
    weights: tuple[float, ...] = (*(w for _, _, w in GRAMMAR), PRIOR_LENGTH)

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer(dict):
    """Scores texts; as a dict, it maps each word met to its symbol and insult weight."""

    def __init__(self, model: Model):
        self.model = model

    def __missing__(self, word: str) -> tuple[str, float]:
        if len(self) > 100_000:
            self.clear()
        known = self.model.insults
        weight = max([known.get(word, 0.0), *(known.get(word[:k] + "*", 0.0) for k in STEM if k <= len(word))])
        self[word] = out = ("i", weight) if weight else PLAIN[CLASSES.get(word, "o")]
        return out

    def clauses(self, text: str | None) -> np.ndarray:
        """For each kind of clause, the sum of its first 20 matches' weights; last, less for each doubling of a text with any."""
        found = np.zeros(len(GRAMMAR) + 1)
        read = [self[w] for w in TOKEN.findall((text or "").lower())]
        symbols = "".join([s for s, _ in read])
        if "i" not in symbols and "h" not in symbols:
            return found
        for k, (_, pattern, _) in enumerate(GRAMMAR):
            parts, at = [], 0
            for m in pattern.finditer(symbols):
                sure = [read[i][1] for i in range(*m.span()) if symbols[i] in "ih"]
                found[k] += sum(sure)
                parts += [symbols[at:m.start()], m.group().translate(TAKEN)]
                at = m.end()
            symbols = "".join(parts) + symbols[at:]
        found = np.minimum(found, 20)
        found[-1] = -math.log2(1 + len(symbols) / 100) if found.any() else 0
        return found

    def score(self, text: str | None) -> float:
        """From 0 to 1; all of a text is read, but only its first 20 clauses of a kind add to the sum."""
        z = self.model.bias + float(np.dot(self.model.weights, self.clauses(text)))
        return 1 / (1 + math.exp(-z))


TAKEN = str.maketrans("ih", "oo")


def learn_insults(texts: list[str], toxic: list[int]) -> dict[str, float]:
    """Words and stems (which end in ``*``) that mark toxic texts more than chance explains.

    A candidate's evidence is the log-likelihood gain of its own rate of toxic
    texts over the general rate; it must exceed the log of the number of
    candidates.  Its weight is its smoothed rate.  A stem is kept only where
    several words share it, none of them makes up most of it, and no longer stem
    says as much.
    """
    words = [{intern(w) for w in TOKEN.findall((t or "").lower()) if len(w) > 2} for t in texts]
    bad = Counter(w for own, label in zip(words, toxic) if label for w in own)
    stems, most = Counter(), Counter()
    for own, label in zip(words, toxic):
        if label:
            stems.update({w[:k] + "*" for w in own for k in STEM if k <= len(w)})
    for w, n in bad.items():
        for k in STEM:
            if k <= len(w):
                most[w[:k] + "*"] = max(most[w[:k] + "*"], n)
    longer = Counter()
    for s, n in stems.items():
        longer[s[:-2] + "*"] = max(longer[s[:-2] + "*"], n)
    forms = {s: n for s, n in stems.items() if n >= 3 and most[s] <= 0.6 * n and longer[s] < 0.9 * n}
    forms |= {w: n for w, n in bad.items() if n >= 3}
    reach: dict[str, list[str]] = {}
    good = Counter()
    for own, label in zip(words, toxic):
        if not label:
            for w in own:
                if w not in reach:
                    reach[w] = [f for f in (w, *(w[:k] + "*" for k in STEM if k <= len(w))) if f in forms]
            good.update({f for w in own for f in reach[w]})
    rate = min(max(sum(toxic) / max(len(toxic), 1), 1e-6), 0.5)
    out = {}
    for form, k in forms.items():
        n = k + good[form]
        own = k / n
        if own >= 0.7 and (k * math.log(own / rate) + (n - k) * math.log(max((1 - own) / (1 - rate), 1e-9))
                           > math.log(len(bad) + len(stems))):
            out[form] = (k + rate) / (n + 1)
    return out


def without_copies(texts: list[str], toxic: list[int]) -> tuple[list[str], list[int]]:
    """One text of each group of near copies, whose chance words would else pass for evidence."""
    seen: set[int] = set()
    kept = []
    for i, bands in enumerate(bands_of(texts)):
        own = set() if bands is None else set(bands.tolist())
        if not own & seen:
            kept.append(i)
        seen |= own
    return [texts[i] for i in kept], [toxic[i] for i in kept]


def fit_weights(features: np.ndarray, toxic: np.ndarray, prior: np.ndarray, strength: float = 5.0) -> np.ndarray:
    """Logistic regression drawn towards ``prior``, by Newton's method; weights of clauses stay at 0 or above."""
    w = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (p - toxic) + strength * (w - prior)
        curve = (features * (p * (1 - p))[:, None]).T @ features + strength * np.eye(len(w))
        w = w - np.linalg.solve(curve, slope)
        w[1:] = np.maximum(w[1:], 0)
    return w


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit a model to the texts of ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``).

    Fitting reads at most ``rows`` labels, those with the smallest hash of the id;
    only these meet the texts.  Null labels are left out.  The clause weights
    are fitted to each half of the texts with the insults learned on the other,
    then the insults are learned again on all.  Without labels the model knows no insults and the grammar keeps
    its prior.
    """
    texts_to_python(docs.sparkSession)
    chosen = (labels.where("toxic is not null and doc_id is not null")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas()
    sample = sample.sort_values(["doc_id", "toxic"], ignore_index=True)
    return fit(list(sample.text), list(sample.toxic))


def fit(texts: list[str], toxic: list[int]) -> Model:
    """The model of these texts and labels."""
    texts, toxic = without_copies(texts, toxic)
    prior = np.array([PRIOR_BIAS, *(w for _, _, w in GRAMMAR), PRIOR_LENGTH])
    features, labels = [], []
    for one, other in ((0, 1), (1, 0)):
        half = Model(learn_insults(texts[one::2], toxic[one::2])).scorer()
        features += [[1.0, *half.clauses(t)] for t in texts[other::2]]
        labels += toxic[other::2]
    fitted = fit_weights(np.array(features).reshape(-1, len(prior)), np.array(labels, float), prior)
    return Model(learn_insults(texts, toxic), float(fitted[0]), tuple(map(float, fitted[1:])))


def toxicity(text: Column, model: Model) -> Column:
    """The score of a text column from 0 to 1; null and empty texts get the score of a text without insults."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for part in parts:
            yield pd.Series([scorer.score(t) for t in part], dtype=float)
        give_back()

    return score(text)


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``."""
    return docs.where(toxicity(F.col("text"), model) < threshold)
