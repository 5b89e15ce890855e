"""Binary logistic regression by full-batch gradient steps, and scoring with fitted weights.

Each step is one distributed aggregate: every point contributes
``(1 / (1 + exp(-y * w.x)) - 1) * y * x`` and the per-dimension sums are combined map-side, so
only the weight vector (a loop scalar) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def java_random_doubles(seed: int, n: int) -> list[float]:
    """The first ``n`` values of ``java.util.Random(seed).nextDouble()`` (a 48-bit linear
    congruential generator), so start weights can match programs that draw them that way."""
    multiplier, addend, mask = 0x5DEECE66D, 0xB, (1 << 48) - 1
    state = (seed ^ multiplier) & mask

    def next_bits(bits: int) -> int:
        nonlocal state
        state = (state * multiplier + addend) & mask
        return state >> (48 - bits)

    return [((next_bits(26) << 27) + next_bits(27)) * (1.0 / (1 << 53)) for _ in range(n)]


def default_start_weights(dims: int = 10, seed: int = 42) -> list[float]:
    """Start weights drawn uniformly from [-1, 1) with ``java.util.Random(seed)``."""
    return [2 * d - 1 for d in java_random_doubles(seed, dims)]


def _dot(weights: list[float]) -> F.Column:
    return sum((F.get(F.col("features"), i) * F.lit(w) for i, w in enumerate(weights)), F.lit(0.0))


def gradient_step(points: DataFrame, weights: list[float], step: float = 1.0) -> list[float]:
    """One full-batch step: ``w - step * sum_i (sigmoid(y_i w.x_i) - 1) y_i x_i``."""
    y = F.col("label")
    coeff = (F.lit(1.0) / (F.lit(1.0) + F.exp(-y * _dot(weights))) - F.lit(1.0)) * y
    sums = points.select(
        *[(coeff * F.get(F.col("features"), i)).alias(f"g{i}") for i in range(len(weights))]
    ).agg(*[F.sum(f"g{i}").alias(f"g{i}") for i in range(len(weights))]).first()
    return [w - step * (sums[f"g{i}"] or 0.0) for i, w in enumerate(weights)]


def fit(points: DataFrame, iterations: int = 5, w0: list[float] | None = None, step: float = 1.0) -> list[float]:
    """Weights after ``iterations`` gradient steps from ``w0`` (default: Random(42) draws)."""
    weights = list(w0) if w0 is not None else default_start_weights()
    data = points.select("label", "features").persist()
    try:
        for _ in range(iterations):
            weights = gradient_step(data, weights, step)
    finally:
        data.unpersist()
    return weights


def weights_frame(spark, weights: list[float]) -> DataFrame:
    """The weight vector as rows ``(index, weight)``."""
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(weights)], "index INT, weight DOUBLE")


def classify(points: DataFrame, weights: list[float]) -> DataFrame:
    """Margin, probability, predicted label (+1 when the margin is not negative) and correctness."""
    margin = _dot(weights)
    scored = points.select("point_id", "label", margin.alias("margin"))
    predicted = F.when(F.col("margin") >= 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    return scored.select(
        "point_id",
        "margin",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))).alias("probability"),
        predicted.alias("predicted"),
        (predicted == F.col("label")).alias("correct"),
    )


def accuracy(scored: DataFrame) -> DataFrame:
    """Share of correctly classified points."""
    return scored.agg(F.avg(F.col("correct").cast("double")).alias("accuracy"), F.count(F.lit(1)).alias("points"))
