"""Find the vectors nearest to given ones by cosine.

Hash-prefix forest: every tree writes each vector as a long bit string, the
sides of random planes on which it lies, and keeps the strings sorted. A query
goes down to the longest prefix it shares with any string of each tree and then
up again, in all trees at once, taking in ever more vectors until it has enough
candidates; these are compared exactly. The vectors are indexed in blocks of
bounded size that every query visits, so the share of vectors compared, and with
it the recall, is the same however large the table is. The queries come in
blocks of bounded size too: a task holds one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.llm.common import table

#: Bits of a tree's hash strings.
BITS = 32


class HashForest:
    """Sorted arrays of hash strings over a block of unit vectors."""

    def __init__(self, units: np.ndarray, trees: int, seed: int = 0) -> None:
        self.units = units
        draw = np.random.default_rng(seed)
        self.planes = draw.normal(size=(trees, units.shape[1], BITS))
        self.order, self.strings = [], []
        for planes in self.planes:
            strings = self._hash(units, planes)
            order = np.argsort(strings, kind="stable")
            self.order.append(order)
            self.strings.append(strings[order])

    @staticmethod
    def _hash(units: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (units @ planes > 0) @ (np.uint64(1) << np.arange(BITS, dtype=np.uint64)[::-1])

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query the rows found on the way up, ``wanted`` at least (or all there are)."""
        spans = []
        for planes, strings in zip(self.planes, self.strings):
            hashes = self._hash(queries, planes)
            # Rows that share the first 0, 1, ... bits: a pair of bounds for each length.
            drop = np.arange(BITS, -1, -1, dtype=np.uint64)
            low = (hashes[:, None] >> drop) << drop
            spans.append((np.searchsorted(strings, low),
                          np.searchsorted(strings, low | ((np.uint64(1) << drop) - np.uint64(1)), "right")))
        for q in range(len(queries)):
            found = np.zeros(len(self.units), dtype=bool)
            length = BITS
            while length > 0 and sum(high[q, length] - low[q, length] for low, high in spans) == 0:
                length -= 1
            while True:
                for order, (low, high) in zip(self.order, spans):
                    found[order[low[q, length]:high[q, length]]] = True
                if length == 0 or np.count_nonzero(found) >= wanted:
                    break
                length -= 1
            yield np.flatnonzero(found)


def _search_block(neighbours: int, trees: int, share: float):
    """Search one block of vectors for one block of queries, the rows with is_query."""
    def search(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["is_query"].to_numpy()
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if asks.all() or not asks.any():
            return empty
        vectors = np.stack(block["embedding"].to_numpy()).astype(np.float64)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        units, ids = vectors / norms[:, None], block["vec_id"].to_numpy()
        queries, rows = np.flatnonzero(asks), np.flatnonzero(~asks)
        forest = HashForest(units[rows], trees)
        wanted = max(int(share * len(rows)), 20 * neighbours)
        found = []
        for q, near in zip(queries, forest.candidates(units[queries], wanted)):
            near = rows[near]
            near = near[ids[near] != ids[q]]
            scores = units[near] @ units[q]
            if len(near) > neighbours:
                # Ties are settled on exact scores, so all that come close stay.
                near = near[scores >= np.partition(scores, -neighbours)[-neighbours] - 1e-9]
            exact = (vectors[near] * vectors[q]).sum(axis=1) / (norms[near] * norms[q])
            best = np.lexsort((ids[near], -exact))[:neighbours]
            found.append(pd.DataFrame({"query_id": ids[q], "vec_id": ids[near][best],
                                       "score": exact[best]}))
        return pd.concat(found) if found else empty
    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, trees: int = 24,
                    share: float = 0.55, block_rows: int = 8192) -> DataFrame:
    """One row per neighbour found: query_id, rank (from 1), vec_id, score.

    Both tables have columns vec_id and embedding; a query is never its own
    neighbour. ``score`` is the cosine in double precision and ties go to the
    smaller vec_id. ``share`` of each block's vectors are compared at least.
    Vectors that are null, zero or hold null or non-finite parts take no part,
    nor do rows without a vec_id. Only vectors of a query's own length can be its
    neighbours. A repeated row can be found as often as it occurs. Empty tables give no rows; other
    columns are ignored.
    """
    part = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = (F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
              & ~F.exists("embedding", part) & F.exists("embedding", lambda x: x != 0))
    clean = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable)
    rows, asked = clean(vectors), clean(queries).dropDuplicates(["vec_id"])
    blocks, query_blocks = (-(-df.count() // block_rows) or 1 for df in (rows, asked))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("long")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    indexed = rows.select("*", dealt(blocks).alias("block"), every(query_blocks).alias("query_block"),
                          F.lit(False).alias("is_query"))
    asked = asked.select("*", every(blocks).alias("block"), dealt(query_blocks).alias("query_block"),
                         F.lit(True).alias("is_query"))
    found = (indexed.unionByName(asked).groupBy("block", "query_block", F.size("embedding"))
                    .applyInPandas(_search_block(neighbours, trees, share),
                                   "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest))
                 .where(F.col("rank") <= neighbours)
                 .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all of them."""
    vectors = table(spark, sf_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
