"""Association of very many flags with one target, each adjusted for the same few controls.

A regression per flag would read all rows once per flag. Instead, the controls are fitted
once. By partialling them out, a flag's coefficient follows from sums over the rows that
carry it. The clustered error needs every group's squared score. For a group without the
flag, that is a polynomial in a few numbers of the flag whose coefficients are shared by all
flags: they are summed once over all groups. Only groups that carry the flag are then
corrected one by one, so the work grows with the pairs of flag and group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.operators import linear

#: A flag that keeps no more than this share of its length beside the controls is a combination of them.
LEAST_REST = 1e-11


def _total(terms: Sequence[Column]) -> Column:
    total = F.lit(0.0)
    for term in terms:
        total = total + term
    return total


def _dot(numbers: Sequence[float], columns: Sequence[Column]) -> Column:
    return _total([F.lit(float(x)) * c for x, c in zip(numbers, columns, strict=True)])


def _two_sided_p(z: pd.Series) -> pd.Series:
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore").astype(float)


def flag_screen(rows: DataFrame, carriers: DataFrame, controls: Sequence[str], target: str, group: str, key: str, flag: str) -> DataFrame:
    """One row per flag: n_rows that carry it, coef, std_err, z and p_value.

    Each is the flag's part of a least-squares fit of target on a constant, the controls and
    the flag (1 or 0) over all complete rows, with errors clustered by group. carriers has
    distinct rows (key, flag); every row with that key carries the flag. A flag that is a
    combination of the controls gets its share of the minimum-norm solution. Flags that no
    complete row carries are left out.
    """
    complete = rows.where(linear.is_complete(rows, [*controls, target, group]))
    terms = [linear.CONST, *controls]
    design = complete.select(*linear.design_columns(controls), F.col(target).cast("double").alias("y"), F.col(group).alias("group"), F.col(key).alias("key")).persist()
    moments = linear.cross_moments(design, terms, "y")
    base, k = linear.solve(moments), len(terms)
    z, pairs = range(k), list(combinations_with_replacement(range(k), 2))
    columns = [column.alias(f"z_{i}") for i, column in enumerate(base.columns(terms))]
    scored = design.select("group", "key", *columns, (F.col("y") - linear.prediction(base.beta, terms)).alias("r"))

    # Per group: sums of z r and of z z'. Their products, summed over all groups, serve every flag.
    parts = [*(f"s_{i}" for i in z), *(f"q_{i}_{j}" for i, j in pairs)]
    groups = scored.groupBy("group").agg(*(F.sum(F.col(f"z_{i}") * F.col("r")).alias(f"s_{i}") for i in z), *(F.sum(F.col(f"z_{i}") * F.col(f"z_{j}")).alias(f"q_{i}_{j}") for i, j in pairs))
    row = groups.agg(*linear.outer_sums(parts), F.count(F.lit(1)).alias("groups")).first()
    shared = linear.outer_matrix(row, len(parts))
    scale = linear.cluster_scale(row["groups"], moments.n, k + 1)

    sums = [F.count(F.lit(1)).alias("n"), F.sum("r").alias("r"), *(F.sum(f"z_{i}").alias(f"a_{i}") for i in z)]
    carried = scored.join(carriers.select(F.col(key).alias("key"), F.col(flag).alias("flag")), "key").groupBy("flag", "group").agg(*sums).persist()
    flags = carried.groupBy("flag").agg(F.sum("n").alias("n_rows"), F.sum("r").alias("r"), *(F.sum(f"a_{i}").alias(f"a_{i}") for i in z))
    # The flag's own fit on the controls, and what that leaves of its squared length.
    flags = flags.select("flag", "n_rows", "r", *(_dot(base.inverse[i], [F.col(f"a_{j}") for j in z]).alias(f"c_{i}") for i in z), *(f"a_{i}" for i in z))
    rest = F.col("n_rows") - _total([F.col(f"a_{i}") * F.col(f"c_{i}") for i in z])
    flags = flags.withColumn("rest", rest).withColumn("b", F.when(F.col("rest") > LEAST_REST * F.col("n_rows"), F.col("r") / F.col("rest")))
    fits = flags.select("flag", "n_rows", "rest", "b", *(f"c_{i}" for i in z))

    # A group without the flag scores -(c's + b c'Qc); rows with the flag add r - b + 2 b c'z each.
    factors = [*(F.col(f"c_{i}") for i in z), *(F.col("b") * F.col(f"c_{i}") * F.col(f"c_{j}") * (1.0 if i == j else 2.0) for i, j in pairs)]
    without = -_total([f * F.col(p) for f, p in zip(factors, parts, strict=True)])
    added = F.col("r") - F.col("b") * F.col("n") + 2 * F.col("b") * _total([F.col(f"c_{i}") * F.col(f"a_{i}") for i in z])
    corrected = carried.join(groups, "group").join(fits.drop("n_rows", "rest"), "flag").select("flag", (added * (2 * without + added)).alias("more"))
    corrections = corrected.groupBy("flag").agg(F.sum("more").alias("more"))
    everywhere = _total([f * _dot(line, factors) for f, line in zip(factors, shared, strict=True)])

    # A combination of the controls shares their coefficients: the shortest solution takes c'beta / (1 + c'c).
    own = [_dot(line, [F.col(f"c_{i}") for i in z]) for line in base.to_terms]
    within = scale * base.to_terms @ base.inverse @ shared[:k, :k] @ base.inverse @ base.to_terms.T
    length = 1 + _total([c * c for c in own])
    coef = F.coalesce(F.col("b"), _dot(base.beta, own) / length)
    variance = F.when(F.col("b").isNotNull(), scale * (everywhere + F.col("more")) / (F.col("rest") * F.col("rest"))).otherwise(_total([c * _dot(line, own) for c, line in zip(own, np.asarray(within), strict=True)]) / (length * length))
    errors = fits.join(corrections, "flag").select("flag", "n_rows", coef.alias("coef"), F.sqrt(F.greatest(variance, F.lit(0.0))).alias("std_err"))
    errors = errors.withColumn("z", F.when(F.col("std_err") > 0, F.col("coef") / F.col("std_err")))
    p_value = F.pandas_udf(_two_sided_p, "double")
    return errors.select(F.col("flag").alias(flag), "n_rows", "coef", "std_err", "z", p_value("z").alias("p_value"))
