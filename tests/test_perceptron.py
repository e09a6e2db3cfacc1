import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from tessa.operators import perceptron as P


def rows(n, width, labels, seed=0):
    """Made-up word counts, some rows without any."""
    draw = np.random.default_rng(seed)
    picks = [np.sort(draw.choice(width, k % 4, replace=False)) for k in range(n)]
    return [(Vectors.sparse(width, p.tolist(), draw.integers(1, 3, len(p)).astype(float).tolist()), float(p.sum() % labels)) for p in picks]


def test_gradient_is_the_slope_of_the_cost():
    sizes, blocks = [20, 7, 5, 3], list(P.packed_rows(iter(rows(600, 20, 3))))
    assert [len(b[3]) for b in blocks] == [512, 88]
    weights = np.random.default_rng(1).normal(size=20 * 7 + 7 + 7 * 5 + 5 + 5 * 3 + 3)

    def at(w):
        out = np.zeros(len(w) + 1)
        for block in blocks:
            P.add_gradient(out, w, sizes, block)
        return out

    slope = [(at(weights + d)[0] - at(weights - d)[0]) / 2e-5 for d in 1e-5 * np.eye(len(weights))]
    assert np.allclose(slope, at(weights)[1:], atol=1e-5)


def test_weights_fit_as_well_as_those_of_spark(spark):
    train = spark.createDataFrame(rows(300, 30, 3), ["x", "y"])
    sizes = [30, 8, 5, 3]
    own = P.fit_perceptron(train, "x", "y", sizes, seed=3)
    theirs = MultilayerPerceptronClassifier(featuresCol="x", labelCol="y", layers=sizes, seed=3).fit(train)
    right = [m.transform(train).filter("prediction = y").count() for m in (own, theirs)]
    assert right[0] >= 0.9 * right[1] > 150
