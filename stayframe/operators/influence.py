"""What a regression would be without each group of its rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayframe.operators import linear


def group_influence(design: DataFrame, terms: Sequence[str], target: str, group: str) -> DataFrame:
    """One row per group: n_rows, the coefficients without the group, and its Cook's distance.

    design has the terms, constant first, and the target as doubles. The rows of each group
    are reduced to moments; those of all other rows follow by subtraction, so the data is read
    twice however many groups there are. A design that becomes singular without the group has
    the minimum-norm solution.
    """
    terms = list(terms)
    rows = design.select(group, *terms, target).persist()
    total, k = linear.cross_moments(rows, terms, target), len(terms)
    full = linear.solve(total)
    resid = F.col(target) - linear.prediction(full.beta, terms)

    # Sums of products of the scaled columns z and of residuals, numbers of like size whatever the terms measure.
    names = [f"z_{i}" for i in range(k + 1)]
    scored = rows.select(group, *(c.alias(n) for c, n in zip([*full.columns(terms), resid], names, strict=True)))
    groups = scored.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"), *linear.outer_sums(names))
    whole = groups.agg(F.count(F.lit(1)).alias("groups"), *(F.sum(c).alias(c) for c in groups.columns[2:])).first()
    linear.cluster_scale(whole["groups"], total.n, k)  # needs as many groups and rows
    products = linear.outer_matrix(whole, k)
    unit = k * whole[f"m_{k}_{k}"] / (total.n - k)
    to_terms = linear.unscaling(full.mean, full.length)
    schema = T.StructType([groups.schema[group], groups.schema["n_rows"], *(T.StructField(t, T.DoubleType()) for t in [*terms, "distance"])])

    def leave_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.stack([batch.column(f"m_{min(i, j)}_{max(i, j)}").to_numpy() for i in range(k) for j in range(k + 1)], axis=1).reshape(-1, k, k + 1)
            betas = np.array([_without(products, sums[:, :k], sums[:, k], full.beta, to_terms) for sums in own]).reshape(-1, k)
            moved = np.linalg.solve(to_terms, (betas - full.beta).T).T
            distance = np.einsum("gi,ij,gj->g", moved, products, moved) / unit if unit else np.zeros(len(moved))
            yield pa.RecordBatch.from_arrays([batch.column(group), batch.column("n_rows"), *map(pa.array, betas.T), pa.array(distance)], schema.names)

    return groups.mapInArrow(leave_out, schema)


def _without(products: np.ndarray, own: np.ndarray, score: np.ndarray, beta: np.ndarray, to_terms: np.ndarray) -> np.ndarray:
    """Minimum-norm coefficients after rows with these products (z'z and z'residual) are taken out."""
    size = np.sqrt(np.diag(products))
    size[size == 0] = 1.0
    values, vectors = np.linalg.eigh((products - own) / np.outer(size, size))
    used = values > linear.PINV_CUTOFF * values.max()
    step = vectors[:, used] @ (vectors[:, used].T @ (score / size) / values[used])
    new = beta - to_terms @ (step / size)
    if used.all():
        return new
    basis = np.linalg.qr(to_terms @ (vectors[:, ~used] / size[:, None]))[0]
    return new - basis @ (basis.T @ new)
