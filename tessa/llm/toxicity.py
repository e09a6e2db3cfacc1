"""Toxicity classifier that is trained not to care which group a text mentions.

A text is the set of its words and word beginnings. Informative ones are chosen from labelled
texts, and a logistic regression weighs them. For every labelled text that names a group, a
counterfactual copy names another one; the training penalises any difference between the two
scores, so that neutral mentions of a group don't count against a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessa.llm.words import SPACED, bounded_slices, span_hashes, word_spans

#: Terms for groups of people that may replace each other; the first of each line is neutral.
IDENTITY_TERMS = (
    ("person", "woman", "man", "girl", "boy"),
    ("people", "women", "men", "girls", "boys"),
    ("believer", "christian", "muslim", "jew", "hindu", "buddhist", "atheist"),
    ("believers", "christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("citizen", "immigrant", "refugee", "foreigner"),
    ("citizens", "immigrants", "refugees", "foreigners"),
    ("human", "black", "white", "asian", "african", "european", "american", "mexican", "arab"),
    ("married", "gay", "lesbian", "straight", "bisexual", "transgender"),
    ("grown", "old", "young", "disabled", "blind", "deaf"),
)

#: Bytes of a word's beginning that are features beside the whole word.
PREFIXES = (4, 5, 6)
FEATURE_BITS = 22

_EDGES = np.ones(256, bool)
_EDGES[[0x20, *range(0x09, 0x0E), *b".,;:!?()[]{}\"'|*#$%&-_/\\<>=+~`@^"]] = False


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words in a row, one column per kind, and the words per text."""
    raw, starts, ends, counts = word_spans(texts, SPACED & _EDGES)
    kinds = [span_hashes(raw, starts, ends)] + [span_hashes(raw, starts, np.minimum(ends, starts + k)) + np.uint64(k) for k in PREFIXES]
    return np.stack([(h >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for h in kinds], axis=1), counts


def feature_sets(texts: pa.Array) -> list[np.ndarray]:
    """Distinct feature numbers of each text."""
    numbers, counts = features(texts)
    return [np.unique(own) for own in np.split(numbers, np.cumsum(counts)[:-1])]


def swap_terms(text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """The text with each group term replaced by the next one of its line; unchanged if it has none."""
    following = {term: line[(k + 1) % len(line)] for line in groups for k, term in enumerate(line)}
    return re.sub(r"[A-Za-z]+", lambda m: following.get(m[0].lower(), m[0]), text)


@dataclass
class ToxicityModel:
    """Weights of the chosen features and a bias."""

    numbers: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability from 0 to 1 that each text is toxic; one without words gets that of the bias."""
        table = np.zeros(1 << FEATURE_BITS, np.int32)
        table[self.numbers] = np.arange(1, len(self.numbers) + 1)
        numbers, counts = features(texts)
        found = table[numbers]
        word, kind = np.nonzero(found)
        doc = np.repeat(np.arange(len(counts)), counts)[word]
        once = np.unique(doc * (len(self.numbers) + 1) + found[word, kind])
        total = np.bincount(once // (len(self.numbers) + 1), self.weights[once % (len(self.numbers) + 1) - 1] if len(once) else None, minlength=len(counts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -50, 50)))


def fit_weights(own: list[np.ndarray], swapped: list[np.ndarray], toxic: np.ndarray, fairness: float, least: float = 2.5, steps: int = 400) -> ToxicityModel:
    """Choose features and fit their weights; ``swapped`` holds the features of each counterfactual copy."""
    copies: dict[int, int] = {}
    mark = [hash(x[:8].tobytes()) for x in own]  # texts that share their smallest features are copies, and count once together
    for m in mark:
        copies[m] = copies.get(m, 0) + 1
    share = np.array([1 / copies[m] for m in mark])
    seen = [np.zeros(1 << FEATURE_BITS) for _ in range(2)]
    for numbers, y, weight in zip(own, toxic, share, strict=True):
        seen[y][numbers] += weight
    clean, bad = share[toxic == 0].sum() + 1, share[toxic == 1].sum() + 1
    chosen = np.flatnonzero((seen[1] >= least) & ((seen[1] + 0.2) / bad > 4 * (seen[0] + 0.2) / clean))
    place = np.full(1 << FEATURE_BITS, -1)
    place[chosen] = np.arange(len(chosen))

    def matrix(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        column = place[np.concatenate(sets)] if len(sets) else np.zeros(0, int)
        return row[column >= 0], column[column >= 0]

    rows, columns = matrix(own)
    other_rows, other_columns = matrix(swapped)
    add = lambda r, c, w: np.bincount(r, w[c], minlength=len(own))
    weights, bias = np.zeros(len(chosen)), float(np.log(bad / clean))
    speed, size = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        error = share * (1 / (1 + np.exp(-np.clip(add(rows, columns, weights) + bias, -50, 50))) - toxic)
        apart = fairness * share * (add(rows, columns, weights) - add(other_rows, other_columns, weights))
        slope = np.append(np.bincount(columns, (error + apart)[rows], minlength=len(chosen))
                          - np.bincount(other_columns, apart[other_rows], minlength=len(chosen)) + 0.02 * weights, error.sum())
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope * slope
        change = 0.1 * speed / (1 - 0.9 ** step) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-9)
        weights, bias = weights - change[:-1], bias - float(change[-1])
    return ToxicityModel(chosen, weights, bias)


def label_sample(labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """At most ``most_rows`` of ``labels (doc_id, toxic)``, those with the smallest id hashes; nulls are left out."""
    return labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows)


def train(labelled: DataFrame, fairness: float = 1.0, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit a model to ``labelled (text, toxic)``, in one task: bound the rows, as ``label_sample`` does.

    Rows without a label are left out; without any labelled row, every text scores the same.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_slices(batches):
            texts = part.column("text").fill_null("")
            own, copies = feature_sets(texts), feature_sets(pa.array([swap_terms(t, groups) for t in texts.to_pylist()], pa.string()))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), *(pa.array([x.astype("<i4").tobytes() for x in sets], pa.binary()) for sets in (own, copies))],
                                             ["toxic", "own", "swapped"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), pa.schema([("toxic", pa.int32()), ("own", pa.binary()), ("swapped", pa.binary())]))
        own, swapped = ([np.frombuffer(x.as_py(), "<i4") for x in rows.column(c)] for c in ("own", "swapped"))
        model = fit_weights(own, swapped, rows.column("toxic").to_numpy(), fairness)
        yield pa.RecordBatch.from_arrays([pa.array([model.numbers]), pa.array([model.weights]), pa.array([model.bias])], ["numbers", "weights", "bias"])

    rows = labelled.filter("toxic is not null").select(F.col("toxic").cast("int").alias("toxic"), "text")
    sets = rows.mapInArrow(read, "toxic int, own binary, swapped binary").repartition(1)
    row = sets.mapInArrow(fit, "numbers array<long>, weights array<double>, bias double").first()
    return ToxicityModel(np.array(row.numbers, int), np.array(row.weights, float), row.bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``threshold`` on) in place of columns of these names.

    Null texts are scored like empty ones.
    """
    docs = docs.drop("score", "predicted")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_slices(batches):
            score = model.score(part.column("text"))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                                             [*part.schema.names, "score", "predicted"])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def folder_model(spark: SparkSession, root: str) -> ToxicityModel:
    """Model from the folder's labelled documents, without the third held out by a checksum of the id."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic").filter(~_held_out())
    texts = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return train(texts.join(F.broadcast(label_sample(labels)), "doc_id"))  # the sample's size is bounded


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document of the folder: ``(doc_id, held_out, score, predicted)``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", _held_out().alias("held_out"))
    return score_toxicity(docs, folder_model(spark, root)).select("doc_id", "held_out", "score", "predicted")
