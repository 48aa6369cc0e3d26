"""Approximate cosine nearest neighbours, based on SRS (Sun, Wang, Qin, Zhang and Lin, 2014).

Unit vectors are projected onto a few Gaussian directions and indexed by a kd-tree. As the Gaussian
is 2-stable, a squared projected distance is the true one times a chi-square variable. Each query
retrieves candidates in shells of increasing projected radius and verifies them on the original
vectors. It stops when the chi-square test indicates that any vector closer than its k-th best
would already have been found.

The top levels of the tree partition the vectors into cells, and tasks build the subtrees. A query
searches its own cell first, then uses that k-th best score to probe only the cells that the same
test cannot prune. The cost is therefore roughly linear for clustered vectors. For uniformly
distributed vectors, which no index can prune, most queries probe most cells.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator, Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rostersift.llm import arrays
from rostersift.llm.kd_tree import KdCells, KdTree
from rostersift.llm.tasks import make_arrow_udf, prepare_session
from rostersift.operators.keyed import broadcast_if_small, skew_join, top_per_key
from rostersift.sources.scratch import materialize, scratch_scope

# Approximate limit on values per side of a tile, regardless of dimensionality: 32 MB of doubles.
TILE_VALUES = 2**22

_CELL = ["cell", "dimensions"]
_SAMPLE_ROWS_PER_CELL = 256
# A cell is split into shards only if it exceeds its target size by this factor.
_CELL_SLACK = 2
_ROUTES_AT_ONCE = 2**17
_FIRST_SHELL = 0.1
_SHELL_GROWTH = 3.0
# Exceeds the rounding error of a squared distance, so that all duplicates of a vector are found.
_ROUNDING_SLACK = 1e-9
_QUERIES_AT_ONCE = 2048
_PAIRS_AT_ONCE = 1024


@dataclass(frozen=True)
class SearchSettings:
    """Settings for search accuracy and per-task data size.

    Each true neighbour is found with a probability of at least ``confidence``. ``projections``
    must be even; more projections mean fewer vectors to verify but a less selective tree.
    See ``tile_counts`` for how ``shard_rows`` and ``block_rows`` are used. Cell boundaries are
    fitted on up to about ``max_sample_rows`` projected vectors, which are collected to the driver.
    """

    projections: int = 12
    confidence: float = 0.97
    shard_rows: int = 8_192
    block_rows: int = 65_536
    seed: int = 0
    max_sample_rows: int = 500_000

    def __post_init__(self):
        if self.projections < 2 or self.projections % 2 or not 0 < self.confidence < 1:
            raise ValueError(
                "projections must be even, and confidence between 0 and 1."
            )


class TableSize(NamedTuple):
    """The number of vectors in a table and their total number of elements."""

    rows: int
    values: int


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    verified_pairs: Accumulator | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by cosine, breaking ties by smaller id.

    Both inputs have vec_id and embedding; other columns are ignored. Returns query_id, rank
    (1-based), vec_id and score, the exact cosine similarity in double precision. ``verified_pairs``
    counts the similarities computed, which shows how well the index prunes on the given data.

    A query is never matched with its own id or a vector of different dimensionality, and gets fewer
    than ``k`` rows if there are fewer candidates. Duplicate rows count once; different queries with
    the same id share one ranking. Rows are dropped if the id or vector is null, or if the vector is
    zero or contains a null or non-finite value. Empty inputs give an empty result.
    """
    spark = vectors.sparkSession
    prepare_session(spark)

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return search_shard(shard, block, k, settings, verified_pairs)

    def select_top_k(hits: DataFrame) -> DataFrame:
        top_k = top_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
        return top_k.select(
            "query_id", F.col("ordinal").alias("rank"), "vec_id", "score"
        )

    with scratch_scope(spark) as persist_result:
        vectors = materialize(
            _limit_duplicate_vectors(_filter_valid_vectors(vectors), k).distinct(),
            "vectors",
        )
        queries = materialize(_filter_valid_vectors(queries).distinct(), "queries")
        index_size = _measure_table(vectors)
        query_size = _measure_table(queries)
        n_shards, n_blocks = tile_counts(index_size, query_size, settings)
        limits = (
            _CELL_SLACK * index_size.values // n_shards + 1,
            query_size.values // n_blocks + 1,
        )
        cells = spark.sparkContext.broadcast(
            _fit_cells(vectors, index_size.rows, n_shards, settings)
        )

        vectors = vectors.withColumn("cell", _assign_cell(cells, settings))
        own_cell_queries = queries.withColumn("cell", _assign_cell(cells, settings))
        top_k = select_top_k(
            _search_cells(vectors, own_cell_queries, search_tile, *limits)
        )
        if cells.value.count > 1:
            top_k = materialize(top_k, "nearest-at-home")
            min_scores = top_k.filter(F.col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            probes = skew_join(queries, min_scores, ["vec_id"], "left").fillna(
                -math.inf, "floor"
            )
            probes = probes.withColumn(
                "cell", F.explode(_cells_within_radius(cells, settings))
            )
            hits = _search_cells(vectors, probes, search_tile, *limits)
            top_k = select_top_k(hits.union(top_k.drop("rank")))
        return persist_result(top_k, "neighbours")


def tile_counts(
    index_size: TableSize, query_size: TableSize, settings: SearchSettings
) -> tuple[int, int]:
    """Return the number of vector shards and query blocks. A cell holds roughly one shard.

    A vector is shuffled once per query block routed to its cell, and a query once per shard it
    probes. Blocks are therefore as large as ``block_rows`` and ``TILE_VALUES`` allow, and a shard
    has ``shard_rows`` rows or as many as a block, whichever is larger.
    """

    def count_splits(size: TableSize, split_rows: int) -> int:
        return max(
            math.ceil(size.rows / split_rows), math.ceil(size.values / TILE_VALUES), 1
        )

    shard_rows = max(settings.shard_rows, min(query_size.rows, settings.block_rows))
    return count_splits(index_size, shard_rows), count_splits(
        query_size, settings.block_rows
    )


def search_shard(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    settings: SearchSettings,
    verified_pairs: Accumulator | None = None,
) -> pa.Table:
    """Return the top ``k`` vectors in a shard for each query in a block.

    If the block has a floor column (the k-th best score found elsewhere), lower scores are dropped.
    """
    if not len(shard) or not len(block):
        empty_ids = np.empty(0, np.int64)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
        )
    ids = shard["vec_id"].to_numpy()
    shard_vecs = _Vectors(shard["embedding"], settings)
    tree = KdTree(shard_vecs.projected)

    def search(queries: pa.Table) -> pa.Table:
        query_ids = queries["vec_id"].to_numpy()
        query_vecs = _Vectors(queries["embedding"], settings)
        min_scores = (
            queries["floor"].to_numpy() if "floor" in queries.column_names else -np.inf
        )
        top_k = _TopK(len(queries), k)
        active = np.arange(len(queries))
        inner = np.full(len(queries), -np.inf)
        outer = np.minimum(
            np.full(len(queries), _FIRST_SHELL),
            _squared_search_radius(min_scores, settings),
        )
        while active.size:
            for query, row in tree.in_shells(
                query_vecs.projected, inner, outer, active
            ):
                is_not_self = query_ids[query] != ids[row]
                query, row = query[is_not_self], row[is_not_self]
                top_k.offer(query, ids[row], query_vecs.cosines(query, shard_vecs, row))
                if verified_pairs is not None:
                    verified_pairs.add(len(row))
            stop_radius_sq = _squared_search_radius(
                np.maximum(top_k.scores[:, -1], min_scores), settings
            )
            active = active[outer[active] < stop_radius_sq[active]]
            inner = outer
            outer = np.minimum(outer * _SHELL_GROWTH, stop_radius_sq)

        query, rank = np.nonzero(
            np.isfinite(top_k.scores) & (top_k.scores.T >= min_scores).T
        )
        columns = [query_ids[query], top_k.ids[query, rank], top_k.scores[query, rank]]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    starts = range(0, len(block), _QUERIES_AT_ONCE)
    return pa.concat_tables(
        search(block.slice(start, _QUERIES_AT_ONCE)) for start in starts
    )


def _squared_search_radius(
    kth_scores: np.ndarray | float, settings: SearchSettings
) -> np.ndarray:
    """Return the squared projected distance at which to stop, given the k-th best score."""
    stop_ratio = chi_square_quantile(settings.confidence, settings.projections)
    return stop_ratio * np.maximum(2 - 2 * kth_scores, 0) + _ROUNDING_SLACK


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the inverse chi-square CDF for even degrees of freedom."""

    def tail_probability(value: float) -> float:
        terms = (
            (value / 2) ** power / math.factorial(power)
            for power in range(degrees // 2)
        )
        return math.exp(-value / 2) * sum(terms)

    low, high = 0.0, 100.0 + 4 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if tail_probability(middle) > 1 - probability
            else (low, middle)
        )
    return high


class _Vectors:
    """Vectors of equal dimensionality, with the random projections of their unit vectors."""

    def __init__(
        self, embeddings: pa.Array | pa.ChunkedArray, settings: SearchSettings
    ):
        values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
        values = values.reshape(len(embeddings), -1)
        # Scaling by a power of two is exact, and avoids overflow and underflow when squaring.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.values, axis=1)
        rng = np.random.default_rng(settings.seed)
        directions = rng.standard_normal((values.shape[1], settings.projections))
        self.projected = self.values @ directions / self.norms[:, None]

    def cosines(
        self, rows: np.ndarray, other: "_Vectors", other_rows: np.ndarray
    ) -> np.ndarray:
        products = np.empty(len(other_rows))
        for start in range(0, len(other_rows), _PAIRS_AT_ONCE):
            chunk = slice(start, start + _PAIRS_AT_ONCE)
            left = self.values.take(rows[chunk], 0)
            right = other.values.take(other_rows[chunk], 0)
            products[chunk] = np.einsum("nd,nd->n", left, right)
        return products / (self.norms[rows] * other.norms[other_rows])


class _TopK:
    """The top ``k`` ids and scores per query, by descending score. Empty slots score -inf."""

    def __init__(self, query_count: int, k: int):
        self.ids = np.zeros((query_count, k), np.int64)
        self.scores = np.full((query_count, k), -np.inf)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self.ids.shape[1]
        is_candidate = scores >= self.scores[queries, -1]
        affected = np.unique(queries[is_candidate])
        queries = np.concatenate([np.repeat(affected, k), queries[is_candidate]])
        ids = np.concatenate([self.ids[affected].ravel(), ids[is_candidate]])
        scores = np.concatenate([self.scores[affected].ravel(), scores[is_candidate]])
        order = np.lexsort((ids, -scores, queries))
        selected = order[
            np.searchsorted(queries[order], affected)[:, None] + np.arange(k)
        ]
        self.ids[affected], self.scores[affected] = ids[selected], scores[selected]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # NaN sorts above infinity in Spark, and a null element makes the whole predicate null.
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        vectors.select(F.col("vec_id").cast("long"), "embedding")
        .filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
        .withColumn("dimensions", F.size("embedding"))
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per embedding.

    Duplicates tie for every query, so no others can rank. The extra id covers a dropped self-match.
    """
    id_rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", id_rank)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def _measure_table(vectors: DataFrame) -> TableSize:
    return TableSize(
        *vectors.agg(F.count("*"), F.zeroifnull(F.sum("dimensions"))).first()
    )


def _project(embeddings: pa.Array, settings: SearchSettings) -> np.ndarray:
    lengths = pc.list_value_length(embeddings).to_numpy()
    projected = np.empty((len(embeddings), settings.projections))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        projected[rows] = _Vectors(embeddings.take(rows), settings).projected
    return projected


def _fit_cells(
    vectors: DataFrame, n_rows: int, n_shards: int, settings: SearchSettings
) -> KdCells:
    """Fit roughly one kd-tree cell per shard, limited by the sample size."""

    def project(embeddings: pa.Array) -> pa.Array:
        offsets = settings.projections * np.arange(len(embeddings) + 1)
        return arrays.list_array(_project(embeddings, settings).ravel(), offsets)

    n_samples = min(n_shards * _SAMPLE_ROWS_PER_CELL, settings.max_sample_rows)
    depth = round(math.log2(min(n_shards, n_samples)))
    if not depth:
        return KdCells(np.empty((0, settings.projections)), depth)
    # Salt the hash so that sampling is independent of shard assignment within a cell.
    sample = vectors.filter(
        F.pmod(F.xxhash64(F.lit(0), "vec_id", "embedding"), n_rows) < n_samples
    )
    points = sample.select(
        make_arrow_udf(project, "array<double>")("embedding")
    ).toArrow()[0]
    return KdCells(
        pc.list_flatten(points).to_numpy().reshape(-1, settings.projections), depth
    )


def _assign_cell(cells: Broadcast, settings: SearchSettings) -> Column:
    def locate(embeddings: pa.Array) -> pa.Array:
        return pa.array(cells.value.cell_of(_project(embeddings, settings)))

    return make_arrow_udf(locate, "int")("embedding") if cells.value.depth else F.lit(0)


def _cells_within_radius(cells: Broadcast, settings: SearchSettings) -> Column:
    """Return the cells within each query's search radius, excluding its own cell."""
    chunk_size = max(_ROUTES_AT_ONCE // cells.value.count, 1)

    def route(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for embeddings, min_scores in batches:
            points = _project(embeddings, settings)
            radius_sq = _squared_search_radius(min_scores.to_numpy(), settings)
            for start in range(0, len(points), chunk_size):
                chunk = slice(start, start + chunk_size)
                rows, cell_ids = cells.value.others_within(
                    points[chunk], radius_sq[chunk]
                )
                counts = np.bincount(rows, minlength=len(points[chunk]))
                yield arrays.list_array(cell_ids, arrays.lengths_to_offsets(counts))

    return make_arrow_udf(route, "array<int>")("embedding", "floor")


def _search_cells(
    vectors: DataFrame,
    queries: DataFrame,
    search_tile: Callable[[pa.Table, pa.Table], pa.Table],
    shard_values: int,
    block_values: int,
) -> DataFrame:
    """Cogroup queries and vectors by cell and search, splitting skewed cells on either side."""

    def count_splits(df: DataFrame, split_values: int, name: str) -> DataFrame:
        return df.groupBy(*_CELL).agg(
            F.ceil(F.sum("dimensions") / split_values).alias(name)
        )

    def group_by_tile(df: DataFrame, salt_col: str, other: str) -> GroupedData:
        return (
            skew_join(df, layout, _CELL)
            .withColumn(
                salt_col,
                F.pmod(F.xxhash64("vec_id", "embedding"), F.col(f"{salt_col}s")),
            )
            .withColumn(
                other,
                F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)),
            )
            .drop("shards", "blocks")
            .groupBy(*_CELL, "shard", "block")
        )

    shards = count_splits(vectors, shard_values, "shards")
    blocks = count_splits(queries, block_values, "blocks")
    layout = broadcast_if_small(materialize(shards.join(blocks, _CELL), "cell-layout"))
    tiles = group_by_tile(vectors, "shard", "block").cogroup(
        group_by_tile(queries, "block", "shard")
    )
    return tiles.applyInArrow(search_tile, "query_id long, vec_id long, score double")
