"""Training of a multilayer perceptron on sparse rows.

Spark's own trainer turns every row into a dense one, so most of its work multiplies zeros when rows are word
counts over thousands of inputs. Here the first layer only reads the inputs that a row has. Layers, loss and
optimiser are the same (sigmoid layers, softmax with cross-entropy, L-BFGS), and the weights go into Spark's model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

#: Rows whose gradient is taken at once: few enough for the processor's cache.
BLOCK_ROWS = 512


def _layers(weights: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of each layer's matrix (inputs by outputs) and offsets, in the order of Spark's model."""
    found, at = [], 0
    for n, m in zip(sizes, sizes[1:]):
        found.append((weights[at:at + n * m].reshape(n, m), weights[at + n * m:at + n * m + m]))
        at += n * m + m
    return found


def packed_rows(rows: Iterator) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of ``(features, label)`` rows: entries sorted by input as (row, input, value), and the rows' labels."""
    block = []

    def pack() -> tuple[np.ndarray, ...]:
        row = np.repeat(np.arange(len(block)), [len(x.indices) for x, _ in block])
        column = np.concatenate([x.indices for x, _ in block]).astype(np.int64)
        order = np.argsort(column, kind="stable")
        return row[order], column[order], np.concatenate([x.values for x, _ in block])[order], np.array([y for _, y in block], np.int64)

    for row in rows:
        block.append(row)
        if len(block) == BLOCK_ROWS:
            yield pack()
            block.clear()
    if block:
        yield pack()


def add_gradient(out: np.ndarray, weights: np.ndarray, sizes: list[int], block: tuple[np.ndarray, ...]) -> None:
    """Add the summed cross-entropy of a block's rows, followed by its gradient, to ``out``."""
    row, column, value, label = block
    layers, steps = _layers(weights, sizes), _layers(out[1:], sizes)
    used, first = np.unique(column, return_index=True)
    by_row = np.argsort(row, kind="stable")
    some, begin = np.unique(row[by_row], return_index=True)
    signal = np.zeros((len(label), sizes[1]))
    if len(row):
        signal[some] = np.add.reduceat(layers[0][0][column[by_row]] * value[by_row, None], begin)
    signal += layers[0][1]
    active = []
    for matrix, offset in layers[1:]:
        active.append(1 / (1 + np.exp(-np.clip(signal, -500, 500))))
        signal = active[-1] @ matrix + offset
    signal -= signal.max(axis=1, keepdims=True)
    total = np.log(np.exp(signal).sum(axis=1, keepdims=True))
    every = np.arange(len(label))
    out[0] += (total[:, 0] - signal[every, label]).sum()
    error = np.exp(signal - total)
    error[every, label] -= 1
    for k in range(len(layers) - 1, 0, -1):
        steps[k][0][:] += active[k - 1].T @ error
        steps[k][1][:] += error.sum(axis=0)
        error = (error @ layers[k][0].T) * active[k - 1] * (1 - active[k - 1])
    if len(row):
        steps[0][0][used] += np.add.reduceat(error[row] * value[:, None], first)
    steps[0][1][:] += error.sum(axis=0)


def minimise(cost: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, max_iter: int, tolerance: float = 1e-6, memory: int = 10) -> np.ndarray:
    """L-BFGS (Nocedal 1980), with steps halved until the cost falls enough.

    It ends once ten steps together lower the cost by no more than ``tolerance`` times the first cost.
    """
    x, (value, slope), past = start, cost(start), []
    values = [value]
    for _ in range(max_iter):
        way, shares = -slope, []
        for s, y in reversed(past):
            shares.append((s @ way) / (s @ y))
            way = way - shares[-1] * y
        way = way * ((past[-1][0] @ past[-1][1]) / (past[-1][1] @ past[-1][1]) if past else 1 / max(np.linalg.norm(slope), 1e-300))
        for (s, y), share in zip(past, reversed(shares), strict=True):
            way = way + (share - (y @ way) / (s @ y)) * s
        step, fall = 1.0, slope @ way
        following = cost(x + way)
        while not following[0] <= value + 1e-4 * step * fall and step > 1e-10:
            step /= 2
            following = cost(x + step * way)
        if not following[0] < value:
            break
        s, y = step * way, following[1] - slope
        if s @ y > 1e-12 * (y @ y):
            past = [*past[1 - memory:], (s, y)]
        x, (value, slope) = x + s, following
        values.append(value)
        if len(values) > 10 and values[-11] - value <= tolerance * values[0]:
            break
    return x


def fit_perceptron(train: DataFrame, features: str, label: str, layers: list[int], seed: int, max_iter: int = 100) -> MultilayerPerceptronClassificationModel:
    """Spark's perceptron model of ``train``, whose ``features`` are sparse vectors and whose ``label`` counts from 0."""
    sc = train.sparkSession.sparkContext
    rows = train.select(features, label).repartition(sc.defaultParallelism)
    blocks = rows.rdd.mapPartitions(packed_rows).persist(StorageLevel.MEMORY_AND_DISK)
    n = max(1, blocks.map(lambda b: len(b[3])).sum())

    def cost(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sent = sc.broadcast(weights)

        def partial(own: Iterator) -> Iterator[np.ndarray]:
            out = np.zeros(len(sent.value) + 1)
            for block in own:
                add_gradient(out, sent.value, layers, block)
            yield out

        found = blocks.mapPartitions(partial).treeReduce(np.add) / n
        sent.destroy()
        return float(found[0]), found[1:]

    # without iterations, Spark's trainer returns the weights that it starts from: random ones or those given
    untrained, one = MultilayerPerceptronClassifier(featuresCol=features, labelCol=label, layers=layers, maxIter=0, seed=seed), train.limit(1)
    weights = minimise(cost, untrained.fit(one).weights.toArray(), max_iter)
    blocks.unpersist()
    return untrained.setInitialWeights(Vectors.dense(weights)).fit(one)
