"""Cross-validation of many elastic-net penalties for a logistic model of few columns.

All models, one per penalty and fold, are fitted at the same time: each pass over the rows
sums the loss, gradient and curvature of every model, and the driver takes a Newton step for
each. A handful of passes is enough, however many penalties are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.operators import metrics

MOST_PASSES = 100
#: Rows that a task handles at once.
SLICE_ROWS = 10_000


def _newton_step(point: np.ndarray, slope: np.ndarray, curvature: np.ndarray, l1: float) -> np.ndarray:
    """Minimum of the quadratic model plus l1 * |weights|, by coordinate descent; the intercept comes last."""
    new = point.copy()
    for _ in range(10_000):
        largest = 0.0
        for j in range(len(new)):
            if curvature[j, j] <= 0:
                continue
            ahead = new[j] - (slope[j] + curvature[j] @ (new - point)) / curvature[j, j]
            if j < len(new) - 1:
                ahead = np.sign(ahead) * max(abs(ahead) - l1 / curvature[j, j], 0.0)
            largest, new[j] = max(largest, abs(ahead - new[j])), ahead
        if largest < 1e-12:
            break
    return new


def fit_penalties(rows: DataFrame, features: Sequence[str], label: str, fold: str, folds: int,
                  penalties: Sequence[tuple[float, float]]) -> np.ndarray:
    """Coefficients [fold, penalty, feature], the intercept last, each fitted without its fold.

    A penalty is (strength, mixing). The objective is the mean log loss plus
    strength * (mixing * |w| + (1 - mixing) / 2 * w^2), for columns scaled to unit deviation.
    """
    n_features = len(features)
    used = [F.when(F.col(fold) != k, F.col(c).cast("double")) for k in range(folds) for c in (*features, label)]
    found = rows.agg(*[f(c) for c in used for f in (F.count, F.avg, F.stddev_samp)]).first()
    moments = np.array([np.nan if v is None else v for v in found], float).reshape(folds, n_features + 1, 3)
    n, rate = moments[:, 0, 0], moments[:, -1, 1]
    if not ((rate > 0) & (rate < 1)).all():
        raise ValueError("each fold needs rows of both labels outside it")
    means, spreads = moments[:, :-1, 1], np.nan_to_num(moments[:, :-1, 2])
    scale = np.divide(1.0, spreads, out=np.zeros_like(spreads), where=spreads > 0)
    width = n_features + 1
    strength, mixing = np.array(penalties).T

    def totals(points: np.ndarray) -> np.ndarray:
        """Per fold and penalty: mean loss, gradient and curvature."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((folds, len(penalties), 1 + width + width * width))
            for whole in batches:
                for start in range(0, len(whole), SLICE_ROWS):
                    table = np.column_stack([c.to_numpy(zero_copy_only=False) for c in whole.slice(start, SLICE_ROWS).columns])
                    for k in range(folds):
                        part = table[table[:, -1] != k]
                        x = np.column_stack([(part[:, :n_features] - means[k]) * scale[k], np.ones(len(part))])
                        y = part[:, n_features]
                        for i, point in enumerate(points[k]):
                            margin = x @ point
                            p = 0.5 * (1 + np.tanh(margin / 2))
                            total[k, i, 0] += (np.logaddexp(0, margin) - y * margin).sum()
                            total[k, i, 1 : 1 + width] += (p - y) @ x
                            total[k, i, 1 + width :] += ((x * (p * (1 - p))[:, None]).T @ x).ravel()
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

        sums = sum(np.frombuffer(r["total"]) for r in packed.mapInArrow(add, "total binary").collect())
        return sums.reshape(folds, len(penalties), -1) / n[:, None, None]

    packed = rows.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate((*features, label, fold))]).persist()
    try:
        points = np.zeros((folds, len(penalties), width))
        points[:, :, -1] = np.log(rate / (1 - rate))[:, None]
        last, value = points.copy(), np.full(points.shape[:2], np.inf)
        for _ in range(MOST_PASSES):
            sums, moved = totals(points), 0.0
            for k, i in np.ndindex(*value.shape):
                w, l1, l2 = points[k, i, :-1], strength[i] * mixing[i], strength[i] * (1 - mixing[i])
                now = sums[k, i, 0] + l1 * np.abs(w).sum() + l2 / 2 * w @ w
                if now > value[k, i] + 1e-12:  # too far: go half-way back
                    new = (points[k, i] + last[k, i]) / 2
                else:
                    ridge = np.append(np.full(n_features, l2), 0.0)
                    slope = sums[k, i, 1 : 1 + width] + ridge * points[k, i]
                    curvature = sums[k, i, 1 + width :].reshape(width, width) + np.diag(ridge)
                    new = _newton_step(points[k, i], slope, curvature, l1)
                    last[k, i], value[k, i] = points[k, i], now
                moved = max(moved, np.abs(new - points[k, i]).max())
                points[k, i] = new
            if moved < 1e-8:
                break
        else:
            raise RuntimeError(f"the penalised fits have not converged after {MOST_PASSES} passes")
    finally:
        packed.unpersist()
    points[:, :, :-1] *= scale[:, None, :]
    points[:, :, -1] -= (points[:, :, :-1] * means[:, None, :]).sum(axis=2)
    return points


def held_out_auc(rows: DataFrame, features: Sequence[str], label: str, fold: str, coefficients: np.ndarray) -> np.ndarray:
    """Exact ROC-AUC [penalty, fold] of each model on the fold it was fitted without."""
    spark = rows.sparkSession
    models = spark.createDataFrame([(k, i, point.tolist()) for k, part in enumerate(coefficients) for i, point in enumerate(part)],
                                   f"`{fold}` int, penalty int, weights array<double>")
    score = F.col("weights")[len(features)]
    for i, c in enumerate(features):
        score = score + F.col("weights")[i] * F.col(c).cast("double")
    scored = rows.join(F.broadcast(models), fold).select("penalty", fold, label, score.alias("score"))
    auc = np.zeros(coefficients.shape[1::-1])
    for row in metrics.roc_auc(scored, "score", label, by=["penalty", fold]).collect():
        # A fold with one label only counts as wholly right or wrong.
        auc[row["penalty"], row[fold]] = float(row["positives"] > 0) if row["auc"] is None else row["auc"]
    return auc
