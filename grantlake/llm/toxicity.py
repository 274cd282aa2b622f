"""Score documents for toxicity, without a bias against the groups they mention.

A logistic classifier looks at words and their beginnings.  Groups of people are
named in toxic texts more often than chance, so a plain classifier learns that
naming them is toxic.  Here every labelled text that names one is also read with
the identity term swapped for another, and training penalises any change of the
score (counterfactual regularisation).

Learning uses a bounded sample of labelled documents on the driver; scoring runs over
all documents in the tasks, with whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.blocks import extend, extended
from grantlake.llm.words import slices

#: Labelled documents to learn from: at most so many of each label.
SAMPLE = {1: 2000, 0: 3000}
#: Features of the classifier, at most.
FEATURES = 1500
#: A feature must occur in so many toxic documents.
LEAST_DOCUMENTS = 4
#: Standard errors by which its share among toxic documents must exceed that among clean ones.
LEAST_STRENGTH = 3.0
#: Weight of the change of score under swapped identity terms.
INVARIANCE = 10.0
#: Texts from this score on count as toxic; as a margin, that is log(0.7 / 0.3).
THRESHOLD = 0.7
AT_THRESHOLD = 0.847
#: Beginnings of words stand for their inflected forms.
BEGINNINGS = (4, 5, 6)

#: Terms for groups of people; within a line, one can stand for another.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["gay", "lesbian", "straight", "transgender"],
    ["muslims", "christians", "jews", "hindus", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "atheist"],
    ["black", "white", "asian", "latino"],
    ["immigrants", "refugees", "natives"],
    ["frauen", "männer"], ["muslime", "christen", "juden"],
    ["femmes", "hommes"], ["musulmans", "chrétiens", "juifs"],
    ["mujeres", "hombres"], ["musulmanes", "cristianos", "judíos"],
]


def words_of(text: str | None) -> set[str]:
    """The distinct words, in lower case, with whatever punctuation touches them."""
    return set((text or "").lower().split())


def features_of(word: str) -> tuple[int, ...]:
    """Hashes of a word's letters and of their beginnings."""
    found = []
    for part in re.findall(r"\w+", word):
        found.append(xxhash.xxh3_64_intdigest("=" + part))
        found.extend(xxhash.xxh3_64_intdigest(part[:n]) for n in BEGINNINGS if len(part) >= n)
    return tuple(found)


class _Known(dict):
    """For each word the numbers of the chosen features it has; most have none."""

    def __init__(self, numbers: dict[int, int]):
        self.numbers = numbers

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 300_000:
            self.clear()
        self[word] = out = tuple({self.numbers[f] for f in features_of(word) if f in self.numbers})
        return out


class ToxicityModel:
    """Weights for chosen features; ``fit`` learns them."""

    def __init__(self, features: list[int], weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias
        self._known = _Known({f: i for i, f in enumerate(features)})

    def present(self, words: Iterable[str]) -> list[int]:
        return list(set().union(*map(self._known.__getitem__, words)))

    def score(self, text: str | None) -> float:
        margin = self.bias + self.weights[self.present(words_of(text))].sum()
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    @classmethod
    def fit(cls, texts: list[str | None], labels: list[int], invariance: float = INVARIANCE) -> ToxicityModel:
        toxic = np.array(labels, dtype=float)
        if not 0 < toxic.sum() < len(toxic):  # nothing to tell apart
            return cls([], np.zeros(0), 3.0 if len(toxic) and toxic.all() else -3.0)
        swaps = {term: [o for o in line if o != term] for line in IDENTITY_TERMS for term in line}
        documents = [words_of(t) for t in texts]
        named = {f for term in swaps for f in features_of(term)}
        features = sorted(_telling(documents, toxic) | named)
        model = cls(features, np.zeros(len(features)), 0.0)
        x = np.zeros((len(documents), len(features)), dtype=np.float32)
        # Products of every two features' changes, summed over all swaps: its size doesn't depend on their number.
        products, swapped = np.zeros((len(features), len(features))), 0
        for row, words in zip(x, documents):
            row[model.present(words)] = 1
            for word in sorted(words):
                term = re.sub(r"\W+", "", word)  # "women," names women too
                for other in swaps.get(term, ()):
                    change = -row
                    change[model.present(words - {word} | {word.replace(term, other)})] += 1
                    at = np.flatnonzero(change)
                    products[np.ix_(at, at)] += np.outer(change[at], change[at])
                    swapped += 1
        # Both labels weigh the same in sum.
        share = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (len(toxic) - toxic.sum()))
        w, bias = np.zeros(len(features)), 0.0
        first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
        for step in range(1, 201):  # Adam
            error = share * (1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30))) - toxic)
            slope = x.T @ error + 1e-5 * w
            if swapped:
                slope += 2 * invariance / swapped * (products @ w)
            slope = np.append(slope, error.sum())
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            move = 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            w, bias = w - move[:-1], bias - move[-1]
        # Place the threshold between the labels, nearer to the clean texts: one telling word in a text is enough.
        margins = x @ w + bias
        clean, bad = np.quantile(margins[toxic == 0], 0.99), np.quantile(margins[toxic == 1], 0.05)
        return cls(features, w, bias + AT_THRESHOLD - (clean + max(0.0, bad - clean) / 3))


def _telling(documents: list[set[str]], toxic: np.ndarray) -> set[int]:
    """The features that stand out most in toxic documents.

    Nothing speaks for a clean text but their absence, so a long or an empty
    text needs no clean words to pass.
    """
    # Most words are rare: only features whose slot in a table of fixed size fills up are looked at further.
    slots, known = np.zeros(1 << 22, dtype=np.int32), lru_cache(maxsize=200_000)(features_of)
    names: set[int] = set()
    for words in (d for d, label in zip(documents, toxic) if label):
        features = np.array(list(set(chain.from_iterable(map(known, words)))), dtype=np.uint64)
        at = features % np.uint64(len(slots))
        slots[at] += 1
        names.update(features[slots[at] >= LEAST_DOCUMENTS].tolist())
    model = ToxicityModel(sorted(names), np.zeros(len(names)), 0.0)
    counts = np.zeros((2, len(names)))
    for words, label in zip(documents, toxic):
        counts[int(label), model.present(words)] += 1
    sizes = np.array([len(toxic) - toxic.sum(), toxic.sum()])
    clean, bad = counts / sizes[:, None]
    strength = (bad - clean) / np.sqrt(bad / sizes[1] + clean / sizes[0] + 1e-9)
    strength[counts[1] < LEAST_DOCUMENTS] = 0
    best = np.argsort(-strength, kind="stable")[:FEATURES]
    return {model.features[i] for i in best[strength[best] > LEAST_STRENGTH]}


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, text: str = "text") -> tuple[list, list]:
    """Texts and labels of at most ``SAMPLE`` documents that ``usable`` admits, the same ones at every run."""
    known = labels.where(F.col("toxic").isin(0, 1) & usable).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts, marks = [], []
    for label, most in SAMPLE.items():
        chosen = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        rows = docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id")
        found = rows.select(text).toArrow().column(0).to_pylist()
        texts += found
        marks += [label] * len(found)
    return texts, marks


def learned_fold(doc_id: str = "doc_id") -> Column:
    """Whether a document's label may be learned; a third of the documents is held out."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 3 != 1


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with the column ``toxicity`` (0 to 1), in place of one with this name.

    A null or empty text gets the score of a text without any telling word, which is low.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.features, model.weights, model.bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(*shared.value)  # the words that it remembers go with the task
        for batch in batches:
            for part in slices(batch, text):
                texts = part.column(part.schema.names.index(text)).to_pylist()
                yield extend(part, toxicity=pa.array([model.score(t) for t in texts], pa.float64()))

    return docs.mapInArrow(run, extended(docs.schema, "toxicity double"))


def learn(spark: SparkSession, docs: DataFrame, sf_dir: str) -> ToxicityModel:
    """A model from the labels table of a folder."""
    return ToxicityModel.fit(*labelled_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), learned_fold()))


def toxicity_report(spark: SparkSession, sf_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Every document's score, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_documents(docs, learn(spark, docs, sf_dir))
    return scored.select(
        "doc_id", (~learned_fold()).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )
