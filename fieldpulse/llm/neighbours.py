"""Approximate nearest neighbours by cosine.

Vectors are scaled to length 1 and projected to a few random Gaussian
directions, which keeps distances in a known distribution: a projected squared
distance over the true one follows a chi-square law.  A kd-tree over the
projections has its upper levels in common: they cut the whole table into
cells, which tasks hold and divide further into leaves.  A query starts in its
own cell, takes the leaves by projected distance, verifies their vectors exactly,
and stops once a vector as near as the worst one found would, with probability
CONFIDENCE, have come already.  Only cells that this test leaves open are
searched after that.
"""

from __future__ import annotations

from math import ceil, log2, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..session import checkpoint_root
from ..sources.tables import load

DIRECTIONS = 8
CONFIDENCE = 0.98
LEAF = 64                 # vectors in a leaf, at most
SHARD = 8192              # vectors that a task searches, about
QUERIES = 2048            # queries that a task answers, about
MAX_CELLS = 2048          # cells of the whole table, at most; large ones are dealt to several tasks
CELL_SAMPLE = 16          # vectors for each cell, about, from which the cuts between cells are learned
NEIGHBOURS = 5


def chi_square_quantile(p: float, k: int) -> float:
    """Wilson and Hilferty's approximation."""
    return k * (1 - 2 / (9 * k) + NormalDist().inv_cdf(p) * sqrt(2 / (9 * k))) ** 3


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf of a kd-tree that halves the widest side."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        own = points[rows]
        side, half = np.argmax(np.ptp(own, axis=0)), len(rows) // 2
        order = np.argpartition(own[:, side], half)
        todo += [rows[order[:half]], rows[order[half:]]]
    return leaves


def project(vectors: np.ndarray) -> np.ndarray:
    directions = np.random.default_rng(42).standard_normal((vectors.shape[1], DIRECTIONS))
    return (vectors / np.sqrt((vectors ** 2).sum(1))[:, None]) @ directions


@F.arrow_udf(ArrayType(DoubleType()))
def projection(vectors: pa.Array) -> pa.Array:
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.empty((len(vectors), DIRECTIONS))
    for length in np.unique(lengths):
        own = lengths == length
        out[own] = project(vectors.filter(pa.array(own)).flatten().to_numpy().reshape(-1, length))
    return pa.ListArray.from_arrays(np.arange(0, out.size + 1, DIRECTIONS, dtype=np.int32), out.ravel())


class Cells:
    """Upper levels of the kd-tree: node i has the children 2i + 1 and 2i + 2, and cells below the last level."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels, inner = levels, 2 ** levels - 1
        self.sides, self.cuts = np.zeros(inner, np.int64), np.zeros(inner)
        low, high = np.full((2 * inner + 1, DIRECTIONS), -np.inf), np.full((2 * inner + 1, DIRECTIONS), np.inf)
        nodes = [sample]
        for i in range(inner):
            points = nodes[i]
            if len(points):
                self.sides[i] = side = np.argmax(np.ptp(points, axis=0))
                self.cuts[i] = np.median(points[:, side])
            side, cut = self.sides[i], self.cuts[i]
            above = points[:, side] >= cut
            nodes += [points[~above], points[above]]
            low[2 * i + 1:2 * i + 3], high[2 * i + 1:2 * i + 3] = low[i], high[i]
            high[2 * i + 1, side] = low[2 * i + 2, side] = cut
        self.low, self.high = low[inner:], high[inner:]

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell in which each point lies."""
        node = np.zeros(len(points), np.int64)
        for _ in range(self.levels):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.sides[node]] >= self.cuts[node])
        return node - len(self.cuts)

    def open_to(self, point: np.ndarray, worst: float) -> np.ndarray:
        """Cells that may hold a nearer vector than one at the squared distance ``worst``."""
        away = (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(1)
        return np.flatnonzero(away <= chi_square_quantile(CONFIDENCE, DIRECTIONS) * worst + 1e-9)


def search_shard(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 k: int = NEIGHBOURS, known: np.ndarray | None = None) -> list[tuple[int, int, float]]:
    """(query id, vector id, cosine) of the k nearest found for each query, itself left out.

    ``known`` is each query's squared distance to the worst of k vectors found elsewhere.
    """
    norms, query_norms = np.sqrt((vectors ** 2).sum(1)), np.sqrt((queries ** 2).sum(1))
    projected = project(vectors)
    known = np.full(len(queries), np.inf) if known is None else known
    leaves = kd_leaves(projected)
    low, high = (np.array([f(projected[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    parts = [(vectors[rows], norms[rows], ids[rows]) for rows in leaves]
    limit = chi_square_quantile(CONFIDENCE, DIRECTIONS)

    out = []
    for query, norm, own, at, bound in zip(queries, query_norms, query_ids, project(queries), known):
        away = (np.maximum(0, np.maximum(low - at, at - high)) ** 2).sum(1)
        best_scores, best_ids, worst = np.empty(0), np.empty(0, np.int64), bound
        for leaf in np.argsort(away, kind="stable"):
            if away[leaf] > limit * worst + 1e-9:
                break
            members, lengths, names = parts[leaf]
            scores = (members * query).sum(1) / (lengths * norm)
            others = names != own
            best_scores = np.concatenate([best_scores, scores[others]])
            best_ids = np.concatenate([best_ids, names[others]])
            first = np.lexsort((best_ids, -best_scores))[:k]
            best_scores, best_ids = best_scores[first], best_ids[first]
            if len(first) == k:
                worst = min(bound, max(0.0, 2 - 2 * best_scores[-1]))  # squared distance of unit vectors
        out += zip([int(own)] * len(best_ids), best_ids.tolist(), best_scores.tolist())
    return out


def _search_group(group: pa.Table) -> pa.Table:
    asks = group["asks"].to_numpy()
    flat = group["v"].combine_chunks()
    flat = flat if isinstance(flat, pa.ListArray) else flat.chunk(0)
    matrix = flat.flatten().to_numpy().reshape(len(group), -1)
    ids = group["id"].to_numpy()
    found = search_shard(matrix[~asks], ids[~asks], matrix[asks], ids[asks], known=group["worst"].to_numpy()[asks]) \
        if asks.any() and not asks.all() else []
    columns = list(zip(*found)) or [[], [], []]
    return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])


def _search_cells(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, vec_id, score) from the cells that each query names.

    Vectors of a large cell are dealt to several tasks, and so are its queries.
    Both numbers come from counts, of which there is one per cell.
    """
    def shares(df: DataFrame, size: int) -> Column:
        counts = {r.cell: r["count"] for r in df.groupBy("cell").count().collect()}
        return F.get(F.lit([ceil(counts.get(c, 1) / size) for c in range(max(counts, default=0) + 1)]), F.col("cell"))

    shards, blocks = shares(vectors, SHARD), F.coalesce(shares(queries, QUERIES), F.lit(1))

    def every(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    def dealt(n: Column) -> Column:
        return F.pmod(F.xxhash64("id"), n).cast("int")

    asked = queries.select("cell").distinct()
    stored = vectors.join(asked, "cell", "left_semi").select(
        "id", "v", F.lit(False).alias("asks"), F.lit(0.0).alias("worst"), "cell", dealt(shards).alias("shard"), every(blocks).alias("block"))
    asking = queries.select("id", "v", F.lit(True), "worst", "cell", every(F.coalesce(shards, F.lit(1))), dealt(blocks))
    return (stored.union(asking).withColumn("length", F.size("v")).groupBy("cell", "shard", "block", "length")
            .applyInArrow(_search_group, "query_id long, vec_id long, score double"))


def _best(found: DataFrame) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= NEIGHBOURS)


def nearest_vectors(df: DataFrame, vec_id: Column, vector: Column, is_query: Column) -> DataFrame:
    """(query_id, rank, vec_id, score): the NEIGHBOURS nearest found for each query.

    Every vector is indexed.  The cuts between cells are learned from a sample
    of about CELL_SAMPLE * MAX_CELLS vectors at most.  A query visits its own
    cell, then the others in which nearer vectors may lie; one that has found
    fewer than NEIGHBOURS visits all.  Ties go to the smaller id.  Rows without an
    id, and vectors that are null, empty, zero or hold a null or non-finite
    component, take no part; vectors of different lengths aren't compared, and
    rows that repeat id and vector count once.  Of equal vectors only the
    NEIGHBOURS + 1 smallest ids can be among any query's nearest, so only those
    are searched: a vector repeated in a third of all rows costs nothing.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    rows = df.select(vec_id.cast("long").alias("id"), vector.cast("array<double>").alias("v"), is_query.alias("asks"))
    usable = (F.col("id").isNotNull() & (F.size("v") > 0)
              & F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
              & F.exists("v", lambda x: x != 0))
    rows = rows.where(F.coalesce(usable, F.lit(False))).dropDuplicates(["id", "v"])
    same = Window.partitionBy("v").orderBy("id")
    rows = (rows.withColumn("n", F.row_number().over(same)).where((F.col("n") <= NEIGHBOURS + 1) | F.col("asks"))
            .withColumn("at", projection("v")).checkpoint())
    total = rows.count()
    levels = min(ceil(log2(max(1, total / SHARD))), int(log2(MAX_CELLS)))
    drawn = F.pmod(F.xxhash64("id", "v"), F.lit(max(1, total))) < CELL_SAMPLE << levels
    sample = [r["at"] for r in rows.where(drawn).select("at").collect()] if levels else []
    cells = spark.sparkContext.broadcast(Cells(np.array(sample).reshape(-1, DIRECTIONS), levels))

    @F.arrow_udf("int")
    def cell(points: pa.Array) -> pa.Array:
        return pa.array(cells.value.of(points.flatten().to_numpy().reshape(-1, DIRECTIONS)), pa.int32())

    @F.arrow_udf("array<int>")
    def open_cells(points: pa.Array, worst: pa.Array) -> pa.Array:
        points = points.flatten().to_numpy().reshape(-1, DIRECTIONS)
        return pa.array([cells.value.open_to(p, w) for p, w in zip(points, worst.to_numpy())], pa.list_(pa.int32()))

    placed = rows.withColumn("cell", cell("at"))
    vectors, queries = placed.where(F.col("n") <= NEIGHBOURS + 1), placed.where("asks")
    found = _best(_search_cells(vectors, queries.withColumn("worst", F.lit(float("inf")))))
    if levels:
        found = found.checkpoint()
        worst = found.where(F.col("rank") == NEIGHBOURS).select(
            F.col("query_id").alias("id"), F.greatest(F.lit(0.0), 2 - 2 * F.col("score")).alias("worst"))
        further = (queries.join(worst, "id", "left").fillna(float("inf"), ["worst"]).withColumnRenamed("cell", "home")
                   .withColumn("cell", F.explode(open_cells("at", "worst"))).where("cell <> home"))
        found = _best(found.drop("rank").union(_search_cells(vectors, further)).distinct())
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings of every fiftieth one."""
    df = load(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest_vectors(df, F.col("vec_id"), F.col("embedding"), F.col("vec_id") % 50 == 0)
