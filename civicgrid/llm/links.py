"""Connected components of a large link table, and of links held in one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from civicgrid.session import materialize


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` in place.

    ``labels[i]`` is the smallest index of the group of ``i`` before and after
    the call, so any number of calls can follow one another.
    """
    while True:
        la, lb = labels[a], labels[b]
        differ = la != lb
        if not differ.any():
            return
        a, b, la, lb = a[differ], b[differ], la[differ], lb[differ]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            jumped = labels[labels]
            if np.array_equal(jumped, labels):
                break
            labels[:] = jumped


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every node of ``links(a, b)`` that is not its own root.

    ``root`` is the smallest node reachable.  Alternating star contractions:
    every node first hands its larger neighbours, then its smaller ones, to
    the smallest node it knows, which takes a number of rounds logarithmic in
    the length of the longest chain.  Each round is written to the shared
    folder, so a lost executor repeats one round at most, and no group of
    links is gathered in one place: neighbours are reduced by ``min`` and
    joined back row by row.  Nulls and loops are ignored; an empty table has
    no components.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    seen = _summary(edges)
    while seen[0]:
        both = edges.union(edges.select("v", "u"))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        edges = materialize(
            small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(lowest.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = _summary(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
