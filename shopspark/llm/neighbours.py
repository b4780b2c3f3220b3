"""Nearest neighbours by randomly rotated one-bit codes with error bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspark.llm.storage import Scratch

#: Bits of a code. Vectors are padded with zeros to this length before the rotation; longer codes err less.
BITS = 256
#: Width of the error bound in standard deviations of the estimate.
SURE = 2.5
#: Vectors and queries that one task compares.
BLOCK = 4096
QUERIES = 1024
SEED = 7


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(dimensions: int, bits: int = BITS) -> np.ndarray:
    """Orthonormal columns in random directions, the same in every task."""
    width = max(bits, dimensions)
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(width, dimensions)))[0]


def one_bit_codes(unit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of rotated unit vectors, and each code's inner product with its vector (the correction scalar)."""
    turned = unit @ turn.T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(len(turn))


def nearest(data: np.ndarray, ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, query_rows: np.ndarray,
            k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, positions and cosines of its ``k`` nearest vectors in a block, ties to the smaller id.

    Inner products are estimated from packed bits and correction scalars. The
    best estimates are computed exactly first; then every vector whose error
    bound reaches the k-th of those scores is computed, and no other.
    """
    turn = rotation(data.shape[1])
    length = np.linalg.norm(data, axis=1)
    codes, correction = one_bit_codes(data / length[:, None], turn)
    signs = np.unpackbits(codes, axis=1, count=len(turn)).astype(np.float32) * 2 - 1
    query_length = np.linalg.norm(queries, axis=1)
    turned = ((queries / query_length[:, None]) @ turn.T / np.sqrt(len(turn))).astype(np.float32)
    estimates = (turned @ signs.T) / correction
    error = SURE * np.sqrt(np.maximum(1 - correction**2, 0)) / correction / np.sqrt(len(turn) - 1)
    found = []
    for q in range(len(queries)):
        def exact(at: np.ndarray) -> np.ndarray:
            return np.einsum("ij,j->i", data[at], queries[q]) / (length[at] * query_length[q])

        others = rows != query_rows[q]
        estimate = np.where(others, estimates[q], -np.inf)
        sample = np.argpartition(-estimate, min(4 * k, len(data) - 1))[:4 * k]
        scores = np.sort(exact(sample[others[sample]]))[::-1]
        bar = scores[k - 1] if len(scores) >= k else -np.inf
        at = np.nonzero((estimate + error >= bar - 1e-9) & others)[0]
        at = np.union1d(at, sample[others[sample]])
        scores = exact(at)
        best = np.lexsort((ids[at], -scores))[:k]
        found.append((at[best], scores[best]))
    return found


def neighbours(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id",
               vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest cosine to each query row: query_id, rank, vec_id, score.

    Every row but the query's own is a candidate, also one that repeats its id
    or vector. Vectors that are null, zero or not finite take no part, nor do
    those of another length than most. Blocks of vectors meet blocks of
    queries, so no task holds more than ``BLOCK`` vectors, however many are
    alike; each block hands on ``k`` rows per query. A query without
    candidates has no rows.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row_no"))
    rows = scratch.keep(rows.where(usable(F.col("v"))))
    lengths = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = (lengths["size"], lengths["count"]) if lengths else (0, 0)
    rows = rows.where(F.size("v") == size)
    asking = rows.where("asks")
    blocks = -(-total // BLOCK) or 1
    groups = -(-asking.count() // QUERIES) or 1

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("row_no"), F.lit(count)).cast("int")

    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = rows.select("id", "v", "row_no", part(blocks).alias("block"), every_group.alias("queries"))
    # Both sides come from one table. Names of their own keep the optimiser from taking one side's columns for the other's.
    right = asking.select(F.col("id").alias("asker_id"), F.col("v").alias("asker_v"), F.col("row_no").alias("asker"),
                          every_block.alias("block"), part(groups).alias("queries"))

    def compare(data: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_row": [], "query_id": [], "vec_id": [], "score": []}
        if data.num_rows and queries.num_rows:
            a, b = (t[c].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
                    for t, c in ((data, "v"), (queries, "asker_v")))
            ids, row_no, asker = data["id"].to_pandas(), data["row_no"].to_numpy(), queries["asker"].to_numpy()
            ids = ids.fillna(2**62).astype("int64").to_numpy()
            query_ids = queries["asker_id"].to_pylist()
            for q, (at, scores) in enumerate(nearest(a, ids, row_no, b, asker, k)):
                out["query_row"] += [asker[q]] * len(at)
                out["query_id"] += [query_ids[q]] * len(at)
                out["vec_id"] += data["id"].take(pa.array(at)).to_pylist()
                out["score"] += scores.tolist()
        return pa.table(out, schema=result)

    result = pa.schema([("query_row", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    found = (left.groupBy("block", "queries").cogroup(right.groupBy("block", "queries"))
             .applyInArrow(compare, "query_row long, query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
