"""Connected components of a link table, computed by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % 1_000_003)).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows (node, component) for every node that some link joins to another one.

    component is the smallest node that links reach. Each pass connects the neighbours of
    a node to the smallest of them, first the larger neighbours and then the smaller ones,
    until every component is a star around its smallest node. Minima are combined before
    they are shuffled, so a node with very many links is no burden. Links with a null end
    and links of a node to itself are ignored.
    """
    edges = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("other")))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (
            both.join(_least_neighbours(both), "node")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
            .distinct()
        )
        edges = (
            larger.join(_least_neighbours(larger), "node")
            .select(F.explode(F.array(F.struct("node", F.col("least").alias("other")), F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("edge"))
            .select("edge.*")
            .where(F.col("node") != F.col("other"))
            .distinct()
            .checkpoint()
        )
    return edges.select("node", F.col("other").alias("component"))
