"""Document quality from overlapping heuristics, without hand-made labels.

Several heuristic labellers each vote good, bad or nothing on every document. Expectation
maximisation over the counts of all vote patterns estimates how often each labeller is right and
how common good documents and each fault are. The posterior of a document's votes is its weak label. A linear
model over hashed character triples, repetition and insults learns from weak labels, so that it also
judges documents on which the heuristics are silent.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import stored
from revlens.session import ship_package

BUCKETS = 2048
STEP = 1 << 20  # bytes hashed at once
LABELLERS = ("symbols", "capitals", "exclamations", "table_bars", "word_length", "sentence_length", "repetition",
             "insults")
# Words that only insult, in English, German, French and Spanish.
INSULTS = frozenset(w.encode() for w in """
    arsehole arseholes asshole assholes bastard bastards bitch bitches cretin cunt cunts dickhead dimwit douchebag dumbass fucker
    fuckers halfwit idiot idiots imbecile imbeciles jackass moron morons moronic motherfucker prick retard retards scum scumbag
    shithead slut sluts twat wanker whore whores
    abschaum arschloch arschlöcher depp deppen drecksau dummkopf fotze hurensohn idioten missgeburt miststück schlampe trottel
    vollidiot wichser
    abruti abrutis connard connards connasse crétin crétins enculé enculés enfoiré idiote idiotes imbécile imbéciles ordures pétasse
    pute putes salaud salope
    cabrón cabrones estúpida estúpido estúpidos gilipollas idiota idiotas imbécil imbéciles malnacido pendejo pendejos puta putas
    """.split())
# Words that also have harmless uses; they count only beside another word of either list.
HARSH = frozenset(w.encode() for w in """
    clown clowns crap disgusting dumb filth fuck fucking garbage loser losers pathetic shit stupid trash vermin worthless
    dumm erbärmlich ekelhaft scheiße scheisse widerlich wertlos dégoûtant merde minable pathétique stupide asqueroso basura escoria
    mierda patético
    """.split())
# ASCII letters in lower case, other ASCII characters as spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))


def repetition(data: bytes) -> float:
    """Share of words that repeat the word before them, or of lines that occur again if larger."""
    lines, words = data.split(b"\n"), data.split()
    again = 1 - len(set(lines)) / len(lines) if len(lines) > 3 else 0.0
    return max(again, sum(map(eq, words, words[1:])) / max(1, len(words)))


def insults(data: bytes) -> float:
    """Share of words that insult."""
    words = data.translate(_PLAIN).split()
    known = set(words)
    found = known & INSULTS
    harsh = known & HARSH
    if len(found) + len(harsh) > 1:
        found |= harsh
    return sum(map(found.__contains__, words)) / len(words) if found else 0.0


def votes(text: str | None) -> list[int]:
    """One vote a labeller: 1 good, -1 bad, 0 none. An empty text is bad for repetition only."""
    data = (text or "").encode("utf-8", "replace")
    count = lambda chars: len(data) - len(data.translate(None, chars))
    words = data.count(b" ") + data.count(b"\n") + 1

    def judge(value: float, good: float, bad: float) -> int:
        return 1 if value <= good else -1 if value >= bad else 0

    insulting = judge(insults(data), 0.002, 0.01)
    if words < 5:
        return [0, 0, 0, 0, 0, 0, 0 if data.strip() else -1, min(0, insulting)]

    upper, lower = count(_UPPER), count(_LOWER)
    ends = count(b".!?") or 1
    length = (len(data) - words + 1) / words
    return [judge(count(_SYMBOLS) / words, 0.05, 0.3), judge(upper / max(1, upper + lower), 0.2, 0.5),
            judge(data.count(b"!") / words, 0.05, 0.3), judge(data.count(b" | ") / words, 0.02, 0.2),
            judge(abs(length - 6.5), 3, 6), judge(words / ends, 40, 100) if words > 40 else 0,
            judge(repetition(data), 0.1, 0.4), insulting]


def features_of(text: str | None) -> np.ndarray:
    """Share of each bucket among the hashed byte triples of the whole text, its repetition and its insults."""
    raw = (text or "").encode("utf-8", "replace")
    data = np.frombuffer(raw, dtype=np.uint8)
    total = np.zeros(BUCKETS)
    for start in range(0, len(data) - 2, STEP):
        part = data[start:start + STEP + 2].astype(np.uint32)
        mixed = part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA77) + part[2:] * np.uint32(0xC2B2AE3D)
        total += np.bincount(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    return np.append(total / max(1, len(data) - 2), [repetition(raw), min(1.0, 50 * insults(raw))])


@dataclass
class LabelModel:
    """``chance[c, l, v]``: how likely a vote of labeller l on a document of class c is bad (0) or good (1).

    Class 0 holds good documents; each labeller has a further class for the fault it looks for.
    Heuristics for different faults rarely agree on a bad document, so one class of bad documents
    would fit only the most frequent fault.
    """

    share: np.ndarray
    chance: np.ndarray

    def classes(self, patterns: np.ndarray) -> np.ndarray:
        """Probability of each class (columns) for each row of votes; a missing vote says nothing."""
        logs = np.tile(np.log(self.share), (len(patterns), 1))
        for k in range(patterns.shape[1]):
            logs += np.where(patterns[:, k, None] != 0, np.log(self.chance[:, k, (patterns[:, k] + 1) // 2]).T, 0)
        odds = np.exp(logs - logs.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def good(self, patterns: np.ndarray) -> np.ndarray:
        return self.classes(patterns)[:, 0]


def fit_labels(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> LabelModel:
    """Expectation maximisation over distinct vote patterns and their counts.

    Starts from labellers that find nine in ten documents with their fault and wrongly accuse one
    good document in a hundred. These beliefs weigh as much as the votes of each class, so that a
    common fault cannot pass for a property of good documents.
    """
    labellers = patterns.shape[1]
    belief = np.tile([0.1, 0.9], (labellers + 1, labellers, 1))
    belief[0] = 0.01, 0.99
    belief[np.arange(1, labellers + 1), np.arange(labellers)] = 0.9, 0.1
    share = np.full(labellers + 1, 0.2 / labellers)
    share[0] = 0.8
    model = LabelModel(share, belief)
    cast = np.stack([patterns == -1, patterns == 1], axis=2).astype(float)
    for _ in range(rounds):
        weight = model.classes(patterns) * counts[:, None]
        seen = np.einsum("pc,plv->clv", weight, cast)
        chance = seen + belief * (seen.sum(axis=2, keepdims=True) + 1)
        total = weight.sum(axis=0) + share
        model = LabelModel(total / total.sum(), chance / chance.sum(axis=2, keepdims=True))
    return model


def score_quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", train_rows: int = 6000,
                  threshold: float = 0.5, reject_insults: bool = False) -> DataFrame:
    """``(id, score, keep)`` for every document; ``keep`` says that the score reaches ``threshold``.

    Votes of all documents go into the label model; only their pattern counts, at most three to
    the power of the labellers, reach the driver. The linear model is fitted on about
    ``train_rows`` documents, chosen by id and text hash. With ``reject_insults``, insulting documents
    count as bad, however good their form; otherwise form alone is judged. Null and empty texts score 0. If the
    weak labels are all alike, every other document gets their common label. Equal rows get equal
    scores.
    """
    ship_package(documents.sparkSession)
    labellers, width = len(LABELLERS) - (not reject_insults), BUCKETS + 1 + reject_insults

    @F.pandas_udf("array<tinyint>")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(t)[:labellers] for t in texts])

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([features_of(t)[:width] for t in texts])

    counted = documents.select(vote(text_col).alias("votes")).groupBy("votes").count().toPandas()
    if counted.empty:
        return documents.select(id_col, F.lit(0.0).alias("score"), F.lit(False).alias("keep"))
    patterns = np.stack(counted["votes"].to_numpy())
    model = fit_labels(patterns, counted["count"].to_numpy(dtype=float))

    chance = F.shiftrightunsigned(F.xxhash64(id_col, text_col, F.lit("train")), 11) / F.lit(float(1 << 53))
    drawn = documents.where((chance * int(counted["count"].sum()) < train_rows) & (F.length(F.trim(text_col)) > 0))

    @F.pandas_udf("double")
    def weak(given: pd.Series) -> pd.Series:
        return pd.Series(model.good(np.stack(given.to_numpy()))) if len(given) else pd.Series([], dtype=float)

    training = stored(drawn.select(weak(vote(text_col)).alias("good"), features(text_col).alias("x")), "quality-training")
    training = training.select(array_to_vector("x").alias("features"), F.round("good").alias("label"),
                               F.abs(F.col("good") * 2 - 1).alias("weight")).where("weight > 0")
    classes = [r[0] for r in training.select("label").distinct().collect()]
    if len(classes) == 2:
        fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(training)
        weights, bias = fitted.coefficients.toArray(), float(fitted.intercept)
    else:
        weights, bias = np.zeros(width), 10.0 if classes in ([], [1.0]) else -10.0

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds = np.array([features_of(t)[:width] @ weights + bias if t and t.strip() else -np.inf for t in texts])
        return pd.Series(1 / (1 + np.exp(-odds)))

    return (documents.select(id_col, score(text_col).alias("score"))
            .withColumn("keep", F.col("score") >= threshold))
