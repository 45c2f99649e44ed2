"""Near-duplicate vectors by inverted lists and product quantisation.

Unit vectors are dealt into cells around coarse centroids, and their residuals
are stored as codes of small sub-vectors.  A query visits its own cell and all
cells whose border lies so near that a linked vector may be beyond it.  There,
approximate similarities are read off lookup tables by the members' codes, and
whatever could reach the threshold, given the length of what the codes leave
out, is reranked by exact cosine.

Only the choice of cells is approximate, and only by default: near vectors are
taken to differ in the directions in which all vectors vary, and a partner at
the threshold then crosses a border at the probed distance in fewer than one
case in a thousand.  With ``exact``, every cell that may hold a partner is
visited.  A cell of any size is worked off in tiles of a bounded number of
vectors.  Vectors are compared with those of their own length only; each length
has cells of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.components import connected_components
from gustline.llm.scratch import bounded_sample, stored

#: Centroids and codebooks are fitted on at most this many vectors; every vector is indexed.
SAMPLE = 20_000
#: Cells for small tables; from there they grow with the square root of the table.
CELLS, MOST_CELLS = 256, SAMPLE // 10
PARTS, CODES = 8, 64
RARE_CELLS = 256
#: Vectors on either side of a tile.
TILE = 2048
#: Standard deviations of a random displacement that probing allows for.
REACH = 3.5


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows @ centres.T - (centres**2).sum(1) / 2).argmax(1)


def _means(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of ``rows`` by a few rounds of k-means."""
    centres = rows[np.random.default_rng(1).choice(len(rows), min(k, len(rows)), replace=False)].copy()
    for _ in range(rounds):
        near = _nearest(rows, centres)
        count = np.bincount(near, minlength=len(centres))[:, None]
        total = np.zeros_like(centres)
        np.add.at(total, near, rows)
        centres = np.where(count > 0, total / np.maximum(count, 1), centres)
    return centres


def unit_vectors(vectors: pd.Series, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and those at length 1 in double precision."""
    fits = np.array([x is not None and len(x) == width for x in vectors], bool)
    rows = np.array([np.asarray(x, float) for x in vectors[fits]], float).reshape(-1, width)
    peak = np.abs(rows).max(1, initial=0)
    good = np.isfinite(peak) & (peak > 0)
    rows = rows[good] / peak[good, None]
    fits[fits] = good
    return fits, rows / np.sqrt((rows**2).sum(1))[:, None]


class CoarseIndex:
    """Coarse centroids and the codebooks of the residuals' parts."""

    def __init__(self, sample: np.ndarray, cells: int = CELLS):
        self.centres = _means(sample, cells)
        rest = sample - self.centres[_nearest(sample, self.centres)]
        self.edges = np.linspace(0, sample.shape[1], min(PARTS, sample.shape[1]) + 1).astype(int)
        self.books = [_means(rest[:, a:b], CODES) for a, b in zip(self.edges, self.edges[1:])]
        spread = sample - sample.mean(0)
        spread = spread.T @ spread if len(sample) > sample.shape[1] else spread @ spread.T
        #: Part of a squared displacement that lies across a border, on average: both follow the vectors' spread.
        self.share = (spread**2).sum() / np.trace(spread) ** 2 if np.trace(spread) > 0 else 1.0

    def encode(self, rows: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals, and the length of what they leave out."""
        rest = rows - self.centres[cell]
        codes = np.empty((len(rows), len(self.books)), np.int64)
        for p, (a, b) in enumerate(zip(self.edges, self.edges[1:])):
            codes[:, p] = _nearest(rest[:, a:b], self.books[p])
            rest[:, a:b] -= self.books[p][codes[:, p]]
        return codes, np.sqrt((rest**2).sum(1))

    def probes(self, rows: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Row and cell numbers of every cell whose border is within reach."""
        square = (self.centres**2).sum(1) - 2 * rows @ self.centres.T
        own = square.argmin(1)
        apart = np.sqrt(((self.centres[:, None] - self.centres) ** 2).sum(2))
        border = (square - square.min(1)[:, None]) / np.maximum(2 * apart[own], 1e-12)
        return np.nonzero(border <= reach)

    def links(self, asked: np.ndarray, base: np.ndarray, cell: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Queries and members of one cell whose cosine is at least ``cosine``."""
        codes, missed = self.encode(base, np.full(len(base), cell))
        near = (asked @ self.centres[cell])[:, None] + (missed + 1e-9)
        for p, (a, b) in enumerate(zip(self.edges, self.edges[1:])):  # a table a query and part
            near += (asked[:, a:b] @ self.books[p].T)[:, codes[:, p]]
        q, m = np.nonzero(near >= cosine)
        exact = np.concatenate([(asked[q[a:a + 50_000]] * base[m[a:a + 50_000]]).sum(1) >= cosine
                                for a in range(0, len(q), 50_000)] or [np.zeros(0, bool)])
        return q[exact], m[exact]


class VectorIndex:
    """A coarse index for each length of the sampled vectors, their cells numbered through.
    Lengths that the sample lacks are rare; they share ``RARE_CELLS`` more."""

    def __init__(self, sample: pd.Series, total: int):
        self.coarse, cells = {}, 0
        for width, same in sample.groupby(sample.map(len)):
            unit = unit_vectors(same, width)[1]
            if len(unit):
                wanted = int((total * len(same) / len(sample)) ** 0.5)
                self.coarse[width] = CoarseIndex(unit, min(MOST_CELLS, max(CELLS, wanted))), cells
                cells += len(self.coarse[width][0].centres)

    def of(self, width: int) -> tuple[CoarseIndex, int]:
        """The index for vectors of a length, and the number of its first cell."""
        return self.coarse.get(width) or (CoarseIndex(np.eye(1, width), 1), -1 - width % RARE_CELLS)


def _by_length(part: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame]]:
    lengths = part.v.map(lambda v: 0 if v is None else len(v))
    return ((width, same) for width, same in part.groupby(lengths) if width)


def _reachable(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest id that each entry reaches over the links ``a`` to ``b``."""
    names, low = np.unique(ids, return_inverse=True)
    while True:
        after = low.copy()
        np.minimum.at(after, a, low[b])
        np.minimum.at(after, b, after[a])
        if (after == low).all():
            return names[low]
        low = after


def vector_components(vectors: DataFrame, cosine: float = 0.95, key: str = "vec_id",
                      vector: str = "embedding", exact: bool = False) -> DataFrame:
    """Link vectors of a cosine of at least ``cosine``; a row per vector with
    ``vec_id``, ``n_links`` (vectors linked directly), ``component_id``
    (smallest id reachable, itself included) and ``kept``.

    Vectors that are null, empty or zero, or hold null or non-finite components
    link with nothing, and no vector links with one of another length.  Rows that
    agree in id and vector count as one vector, and each gets its result.
    ``exact`` finds every link, at the cost of visiting more cells.
    """
    rows = vectors.select(F.col(key).alias("vec_id"), F.col(vector).alias("v"),
                          F.xxhash64(key, vector).alias("row"))
    sample = bounded_sample(rows.where(F.size("v") > 0).select("vec_id", "v"), SAMPLE).toPandas()
    if not len(sample):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    index = rows.sparkSession.sparkContext.broadcast(VectorIndex(sample.sort_values("vec_id").v, rows.count()))

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for width, same in _by_length(part):
                coarse, first = index.value.of(width)
                reach = np.sqrt(2 - 2 * cosine) * (1 if exact else min(1, REACH * np.sqrt(coarse.share)))
                good, unit = unit_vectors(same.v, width)
                same = same[good]
                for a in range(0, len(same), 1000):
                    some, at = same.iloc[a:a + 1000], unit[a:a + 1000]
                    yield some.assign(cell=first + _nearest(at, coarse.centres), asks=False)
                    q, cell = coarse.probes(at, reach)
                    yield some.iloc[q].assign(cell=first + cell, asks=True)

    kind = rows.schema["vec_id"].dataType.simpleString()
    item = rows.schema["v"].dataType.simpleString()
    dealt = stored(rows.dropDuplicates(["vec_id", "row"])
                   .mapInPandas(deal, f"vec_id {kind}, v {item}, row long, cell long, asks boolean"), "cells")
    tiles = dealt.groupBy("cell").agg(
        F.ceil(F.sum((~F.col("asks")).cast("int")) / TILE).alias("m"), F.ceil(F.sum(F.col("asks").cast("int")) / TILE).alias("q"))
    side = lambda n, own: F.when(own, F.array(F.pmod(F.xxhash64("row"), F.greatest(n, F.lit(1))))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.greatest(n, F.lit(1)) - 1))
    tiled = (dealt.join(F.broadcast(tiles), "cell")
             .withColumn("i", F.explode(side(F.col("m"), ~F.col("asks"))))
             .withColumn("j", F.explode(side(F.col("q"), F.col("asks")))).drop("m", "q"))

    def link(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        linked = []
        for width, same in _by_length(part):
            coarse, first = index.value.of(width)
            queries, members = same[same.asks], same[~same.asks]
            q, m = coarse.links(unit_vectors(queries.v, width)[1], unit_vectors(members.v, width)[1], int(key[0]) - first, cosine)
            other = queries.row.to_numpy()[q] != members.row.to_numpy()[m]
            q, m = q[other], m[other]
            both = pd.concat([queries, members])[["vec_id", "row"]]
            both["n"] = np.bincount(q, minlength=len(both))
            both["low"] = _reachable(both.vec_id.to_numpy(), q, m + len(queries))
            linked.append(both[(both.n > 0) | (both.low != both.vec_id)])
        return pd.concat(linked)

    found = stored(tiled.groupBy("cell", "i", "j").applyInPandas(link, f"vec_id {kind}, row long, n long, low {kind}"),
                   "vector-links")
    groups = connected_components(found.select("vec_id", "low")).withColumnRenamed("node", "vec_id")
    counts = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id", "row").join(counts, "row", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    component.eqNullSafe(F.col("vec_id")).alias("kept")))
