"""Exact top-k search by inner product with a Voronoi join.

Queries are grouped by their nearest pivot. A group's summary is its radius,
the largest distance of a query to the pivot. For a candidate x, every query q
of the group then has a score within radius * |x| of pivot * x. The k-th best
lower bound over all candidates is a score that every query of the group is
sure to reach, so only candidates whose upper bound reaches it are sent to the
group, where they are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.sources.storage import cut_lineage

# One pivot for so many queries, and at least MIN_PIVOTS.
QUERIES_PER_PIVOT = 1000
MIN_PIVOTS = 16
# Most queries and, on average, candidates that are solved in one group.
QUERY_BLOCK = 2000
CANDIDATE_BLOCK = 20_000


def _matrix(vectors, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _array(column) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _nearest(pivots: np.ndarray):
    """Task that gives each query its nearest pivot and the distance to it."""

    def run(batches):
        for batch in batches:
            points = _matrix(batch["vector"], pivots.shape[1]).astype(float)
            distances = np.stack([np.linalg.norm(points - pivot, axis=1) for pivot in pivots])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], pa.array(distances.argmin(axis=0)), pa.array(distances.min(axis=0))],
                ["id", "vector", "cell", "distance"],
            )

    return run


def _bounds(points: np.ndarray, pivots: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of each candidate's score for the queries of each cell."""
    middle = points @ pivots.T
    slack = np.linalg.norm(points, axis=1)[:, None] * (radii + 1e-9 * np.linalg.norm(pivots, axis=1)) + 1e-6
    return middle - slack, middle + slack


def _sure_scores(pivots: np.ndarray, radii: np.ndarray, k: int):
    """Task that yields its k largest lower bounds for each cell."""

    def run(batches):
        best = np.zeros((0, len(pivots)))
        for batch in batches:
            low, _ = _bounds(_matrix(batch["vector"], pivots.shape[1]).astype(float), pivots, radii)
            best = -np.sort(-np.concatenate([best, low]), axis=0)[:k]
        cells = np.tile(np.arange(len(pivots)), len(best))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(best.ravel())], ["cell", "low"])

    return run


def _send(pivots: np.ndarray, radii: np.ndarray, sure: np.ndarray, parts: np.ndarray, blocks: int):
    """Task that sends each candidate to the groups it may matter to."""

    def run(batches):
        for batch in batches:
            _, high = _bounds(_matrix(batch["vector"], pivots.shape[1]).astype(float), pivots, radii)
            for cell in np.flatnonzero(parts):
                wanted = np.flatnonzero(high[:, cell] >= sure[cell])
                if not len(wanted):
                    continue
                rows = batch.take(pa.array(wanted))
                for part in range(parts[cell]):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(wanted), cell)), pa.array(np.full(len(wanted), part)),
                            pa.array(rows["hash"].to_numpy() % blocks), rows["id"], rows["vector"],
                        ],
                        ["cell", "part", "block", "id", "vector"],
                    )

    return run


def _solve(width: int, k: int):
    """Exact top k of a group's queries among one block of its candidates."""

    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, found = candidates["id"].to_numpy(), []
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        asked = queries["id"].to_numpy()
        if len(ids) and len(asked):
            right = _matrix(_array(candidates["vector"]), width)[order]
            left = _matrix(_array(queries["vector"]), width)
            exact = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width < 2.0**53
            kind = np.float64 if exact else np.int64
            right = right.astype(kind).T
            for query, vector in zip(asked, left.astype(kind), strict=True):
                others = ids != query
                scores, names = (vector @ right)[others], ids[others]
                if len(scores) > k:
                    near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                    scores, names = scores[near], names[near]
                top = np.argsort(-scores, kind="stable")[:k]
                found.append((np.full(len(top), query), names[top], scores[top].astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), columns, strict=True)))

    return run


def top_inner_products(
    vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``is_query`` holds.

    ``vector_col`` is an array of longs. Every row but those with the query's
    own id is a candidate; ties go to the smaller id. Returns ``query_id``,
    ``rank`` (from 1), ``id`` and ``score``. Rows whose id or vector is null or
    whose vector holds a null take no part; vectors of different lengths are
    compared as if filled with zeros. Rows that repeat an id are candidates
    each, and a repeated query is answered once. Scores beyond 64 bits wrap.
    An empty table gives an empty result.
    """
    schema = "query_id long, rank int, id long, score long"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    rows = cut_lineage(rows.where("id is not null and vector is not null and not exists(vector, x -> x is null)"))
    queries = rows.where("asks").dropDuplicates(["id"]).select("id", "vector")
    total, asked, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    if not asked:
        return vectors.sparkSession.createDataFrame([], schema)

    pivot_rows = queries.orderBy(F.xxhash64("id")).limit(max(MIN_PIVOTS, asked // QUERIES_PER_PIVOT)).select("vector")
    pivots = _matrix(_array(pivot_rows.toArrow()["vector"]), width).astype(float)
    placed = queries.mapInArrow(_nearest(pivots), "id long, vector array<long>, cell long, distance double")
    radii, parts = np.zeros(len(pivots)), np.zeros(len(pivots), dtype=np.int64)
    for cell, radius, count in placed.groupBy("cell").agg(F.max("distance"), F.count("*")).collect():
        radii[cell], parts[cell] = radius, -(-count // QUERY_BLOCK)

    candidates = rows.select("id", "vector", F.abs(F.xxhash64("id") % (1 << 40)).alias("hash"))
    # One row per id: the query's own id takes one place, however often it is in the table.
    lows = candidates.dropDuplicates(["id"]).mapInArrow(_sure_scores(pivots, radii, k + 1), "cell long, low double")
    by_low = Window.partitionBy("cell").orderBy(F.desc("low"))
    sure = np.full(len(pivots), -np.inf)
    for cell, low in lows.withColumn("nth", F.row_number().over(by_low)).where(F.col("nth") == k + 1).select("cell", "low").collect():
        sure[cell] = low

    blocks = -(-total // CANDIDATE_BLOCK)
    sent = candidates.mapInArrow(
        _send(pivots, radii, sure, parts, blocks), "cell long, part long, block long, id long, vector array<long>"
    )
    part_count = F.element_at(F.array(*(F.lit(int(n)) for n in parts)), (F.col("cell") + 1).cast("int"))
    asking = placed.select(
        "cell", F.pmod(F.xxhash64("id"), part_count).alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "id", "vector",
    )
    group = ["cell", "part", "block"]
    near = asking.groupBy(group).cogroup(sent.groupBy(group)).applyInArrow(_solve(width, k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )
