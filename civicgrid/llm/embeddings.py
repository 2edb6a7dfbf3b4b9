"""Near-duplicate embeddings by comparing tiles of vectors in principal-axis order.

Equal vectors are brought together first.  The rest are dealt into tiles, and
every pair of tiles is compared by one task.  Vectors are rotated so that most
of their length lies in the leading coordinates.  The product of these, plus
the product of the lengths of what follows, bounds the cosine from above.
Coordinates are added in steps, and a pair is left as soon as its bound cannot
reach the threshold; those that remain are decided in double precision.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from civicgrid.llm.chunks import drawn
from civicgrid.llm.links import connected_components, merge_labels
from civicgrid.session import materialize

#: Bytes of the vectors of a tile: every tile is sent to as many tasks as there are tiles, so fewer ones mean less traffic.
TILE_BYTES, SAMPLE = 8 << 20, 10_000
#: Coordinates added in a step, and rows compared at once.
STEP, ROWS = 16, 256


def _units(vectors: pd.Series | list, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def principal_axes(units: np.ndarray) -> np.ndarray:
    """Rotation whose first columns hold most of the vectors' length."""
    return np.linalg.eigh(units.T @ units)[1][:, ::-1]


def compare(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float, same: bool):
    """Pairs of rows of unit vectors whose cosine is at least ``threshold``, in blocks ``(rows of a, rows of b)``.

    ``same`` tells that both are one tile, of which each pair comes once.
    """
    width = a.shape[1]

    def turned(x):
        y = x @ axes
        return y, np.stack([np.linalg.norm(y[:, at:], axis=1) for at in range(STEP, width + STEP, STEP)], axis=1)
    (turned_a, rest_a), (turned_b, rest_b) = turned(a), turned(b)
    left = np.hstack((turned_a[:, :STEP], rest_a[:, :1])).astype(np.float32)
    right = np.ascontiguousarray(np.hstack((turned_b[:, :STEP], rest_b[:, :1])).astype(np.float32).T)
    for at in range(0, len(a), ROWS):
        reach = left[at:at + ROWS] @ right >= np.float32(threshold - 1e-4)
        i, j = np.nonzero(reach)
        if len(i) > reach.size // 16:
            i, j = np.nonzero(a[at:at + ROWS] @ b.T >= threshold)
            i = i + at
        else:
            i, sums = i + at, np.zeros(len(i))
            for n, first in enumerate(range(0, width, STEP)):
                step = slice(first, first + STEP)
                sums += np.einsum("ij,ij->i", turned_a[i, step], turned_b[j, step])
                near = sums + rest_a[i, n] * rest_b[j, n] >= threshold - 1e-9
                i, j, sums = i[near], j[near], sums[near]
            near = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
            i, j = i[near], j[near]
        if same:
            i, j = i[i < j], j[i < j]
        yield i, j


def near_duplicates(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other rows whose cosine with the row is at least
    ``threshold``, ``component_id`` is the smallest ``vec_id`` reachable over
    such links, and ``kept`` marks the row that names its component.  Vectors
    that are null, empty, zero or hold nulls or non-finite numbers, and rows
    without ``vec_id``, link with nothing.  Shorter vectors count as padded
    with zeros.  Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & ~broken & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = materialize(rows.where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    count, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    tiles = max(1, ceil(count * 8 * (width or 1) / TILE_BYTES))
    sample = distinct.where(drawn(SAMPLE, count, "node")).select("embedding").toPandas()["embedding"]
    axes = principal_axes(_units(sample, width)) if len(sample) else np.eye(width or 1)

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"tile": group["tile"].iloc[:1], "nodes": [group["node"].to_numpy(np.int64).tobytes()],
                             "copies": [group["copies"].to_numpy(np.int64).tobytes()],
                             "units": [_units(group["embedding"], width).tobytes()]})

    def link(pair: pd.DataFrame) -> pd.DataFrame:
        tile = [(np.frombuffer(n, np.int64), np.frombuffer(c, np.int64), np.frombuffer(u).reshape(-1, width))
                for n, c, u in zip(pair["nodes"], pair["copies"], pair["units"])]
        same = len(tile) == 1
        (nodes_a, copies_a, a), (nodes_b, copies_b, b) = tile[0], tile[-1]
        if not same and pair["i"].iloc[0] != pair["j"].iloc[0]:
            nodes, shift = np.concatenate((nodes_a, nodes_b)), len(a)
        elif same and pair["i"].iloc[0] != pair["j"].iloc[0]:
            return pd.DataFrame({"node": [], "links": [], "root": []})
        else:
            nodes, shift = nodes_a, 0
        labels, links = np.arange(len(nodes)), np.zeros(len(nodes))
        for i, j in compare(a, b, axes, threshold, same):
            links += np.bincount(i, copies_b[j], len(nodes)) + np.bincount(j + shift, copies_a[i], len(nodes))
            merge_labels(labels, i, j + shift)
        found = np.flatnonzero(links)
        return pd.DataFrame({"node": nodes[found], "links": links[found].astype(np.int64), "root": nodes[labels[found]]})

    tiled = distinct.withColumn("tile", F.pmod(F.xxhash64("node"), F.lit(tiles))).groupBy("tile").applyInPandas(
        gather, "tile long, nodes binary, copies binary, units binary")
    paired = materialize(tiled, "tiles").withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).select(
        F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "nodes", "copies", "units")
    found = materialize(paired.groupBy("i", "j").applyInPandas(link, "node long, links long, root long"), "found")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(
        roots, "node", "left").select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                      F.coalesce("root", "node").alias("component_id"))
    done = rows.where(usable).join(linked, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return done.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
