"""Cutting vectors into bounded shards of nearby ones, and bringing queries to those they need.

Vectors go to the cell of their nearest centre, and a crowded cell is dealt into several shards. The
centres are fitted on a bounded sample, which decides only how much a search can skip: the radius of
a cell is measured on all its vectors, so a skipped cell never holds a better score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from termwarp.functions.common import total
from termwarp.kernels.ragged import list_lengths
from termwarp.llm.frames import written
from termwarp.llm.kernels.cells import (
    BoundingBalls,
    nearest_centres,
    radius,
    fit_centres,
)
from termwarp.plans.joins import lookup, stage_with_size
from termwarp.plans.ranking import top_n_per_group
from termwarp.plans.shipping import broadcast_by_value
from termwarp.plans.staging import cores, checkpoint_with_metrics

QUERY_BLOCK = 8192
# With no more shards than this, a second pass costs more than it can save.
ONE_PASS_SHARDS = 16
# The sample has about so many vectors for each shard, and so many components at most.
SAMPLE_PER_SHARD, MAX_SAMPLE_VALUES = 32, 1 << 22
MAX_CELLS = 1024

VALID_VECTOR_FILTER = "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
_CELL_KEYS = ["width", "cell"]
_SEARCH_GROUP_KEYS = [*_CELL_KEYS, "shard", "block"]

# Turns vectors into the points whose inner products are their scores.
PositionFn = Callable[[np.ndarray], np.ndarray]


def select_finite_vectors(rows: DataFrame) -> DataFrame:
    """The ``id`` and ``vector`` of rows with a ``vec_id`` and a wholly finite ``embedding``."""
    vectors = rows.selectExpr(
        "cast(vec_id AS bigint) AS id", "cast(embedding AS array<double>) AS vector"
    )
    return vectors.where(VALID_VECTOR_FILTER)


def build_shards(
    vectors: DataFrame,
    shard_rows: int,
    build: Callable[[pa.Table], pa.Table],
    columns: str,
    positions: PositionFn,
) -> DataFrame:
    """Deal the distinct rows of each length into shards, and index each shard with ``build``.

    ``build`` gets the rows ``id`` and ``vector`` ordered by id, and returns ``columns``. Within a
    cell both decide, so neither the copies of one vector nor the rows of one id crowd a shard. A
    shard's first row also has its cell's ``centre`` and its own ``radius``.
    """
    centres = broadcast_by_value(
        vectors.sparkSession, _fit_centroids(vectors, shard_rows, positions)
    )

    @F.arrow_udf("int")
    def nearest_cell(lists: pa.Array) -> pa.Array:
        cells = np.zeros(len(lists), np.int32)
        for width, rows, points in _group_by_dimension(lists, positions):
            if width in centres.value:
                cells[rows] = nearest_centres(points, centres.value[width])
        return pa.array(cells)

    def index(key: tuple, shard: pa.Table) -> pa.Table:
        built = build(shard.sort_by("id"))
        ball = (None, None)
        if (own := centres.value.get(key[0].as_py())) is not None:
            centre = own[key[1].as_py()]
            ball = centre, radius(positions(to_matrix(shard["vector"])), centre)
        kinds = pa.list_(pa.float64()), pa.float64()
        for name, value, kind in zip(("centre", "radius"), ball, kinds):
            built = built.append_column(
                name, pa.array([value] + [None] * (len(built) - 1), kind)
            )
        for name, value in zip(_SEARCH_GROUP_KEYS, key):
            built = built.append_column(name, pa.repeat(value, len(built)))
        return built

    cell = {"width": F.size("vector"), "cell": nearest_cell("vector")}
    placed = written(vectors.distinct().withColumns(cell))
    counts = placed.groupBy(_CELL_KEYS).agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    counts = stage_with_size(counts, groups=F.sum("shards"))
    dealt = lookup(placed, counts.frame, _CELL_KEYS, size=counts.facts["bytes"])
    dealt = dealt.select(*_CELL_KEYS, _part("shards").alias("shard"), "id", "vector")
    added = "centre array<double>, radius double, width int, cell int, shard bigint"
    shards = _grouped(dealt, [*_CELL_KEYS, "shard"], counts.facts["groups"])
    return written(shards.applyInArrow(index, f"{columns}, {added}"))


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: pa.DataType,
    positions: PositionFn,
) -> DataFrame:
    """Run ``search`` on shards and blocks of queries, and rank each query's ``k`` best.

    A query's ``floor`` is a score that ``k`` vectors are known to reach, or null. If shards are
    many, √n of the n in its likeliest cell are searched ahead to find it. The query then visits
    only the cells that can reach its floor, and ``search`` may skip whatever lies below it.
    """
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )

    def answer(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return schema.empty_table()
        found = search(shard, block)
        floors = block["floor"].take(pc.index_in(found["query_id"], block["id"]))
        return found.filter(pc.greater_equal(found["score"], floors).fill_null(True))

    def visit(visits: DataFrame, opened: Column, chosen: Column) -> DataFrame:
        """Queries go to the ``chosen`` of their ``cell``'s shards, all of which are ``opened``."""
        blocks = visits.groupBy(_CELL_KEYS).agg(
            F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks")
        )
        grid = blocks.join(cells.frame.select(*_CELL_KEYS, "shards"), _CELL_KEYS)
        grid = stage_with_size(grid, pairs=F.expr("sum(blocks * shards)"))
        with_grid = partial(
            lookup, table=grid.frame, keys=_CELL_KEYS, size=grid.facts["bytes"]
        )
        shards = with_grid(index.drop("centre", "radius")).withColumn(
            "block", _explode_range("blocks")
        )
        blocks = with_grid(visits).withColumn("block", _part("blocks"))
        blocks = blocks.withColumn("shard", _explode_range("shards"))
        shards, blocks = (
            _grouped(
                side.drop("blocks", "shards"), _SEARCH_GROUP_KEYS, grid.facts["pairs"]
            )
            for side in (shards.where(opened), blocks.where(chosen))
        )
        return shards.cogroup(blocks).applyInArrow(answer, from_arrow_schema(schema))

    def best(found: DataFrame) -> DataFrame:
        distinct = found.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        ranked = top_n_per_group(distinct, ["query_id"], [F.desc("score"), "vec_id"], k)
        return ranked.select("query_id", "rank", "vec_id", "score")

    summary = (
        "first(centre, true) AS centre",
        "max(radius) AS radius",
        "max(shard) + 1 AS shards",
    )
    cells = checkpoint_with_metrics(
        index.groupBy(_CELL_KEYS).agg(*map(F.expr, summary)), shards=total("shards")
    )
    likeliest, reaching = _route_queries(cells.frame, positions)
    queries = written(queries.distinct().withColumn("width", F.size("vector")))
    unbounded = queries.withColumn(
        "floor", F.lit(None).cast(from_arrow_type(score_type))
    )
    every = F.lit(True)
    ahead = F.col("shard") < F.sqrt("shards")
    if cells.facts["shards"] <= ONE_PASS_SHARDS:
        return best(
            visit(unbounded.withColumn("cell", F.explode(reaching)), every, every)
        )

    leading = written(
        best(visit(unbounded.withColumn("cell", likeliest), ahead, ahead))
    )
    floors = leading.where(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    bounded = lookup(queries, floors, ["id"], "left")
    visits = bounded.withColumns({"home": likeliest, "cell": F.explode(reaching)})
    others = visit(visits, every, ~ahead | (F.col("cell") != F.col("home")))
    return best(leading.drop("rank").unionByName(others))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


def _group_by_dimension(lists: pa.Array, positions: PositionFn) -> Iterator[tuple]:
    """Each length that occurs, with the rows that have it and their points."""
    widths = list_lengths(lists)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        yield width, rows, positions(to_matrix(lists.take(rows)))


def _fit_centroids(
    vectors: DataFrame, shard_rows: int, positions: PositionFn
) -> dict[int, np.ndarray]:
    """About one centre per shard, for each length in the sample. Others make up a single cell."""
    (values,) = vectors.select(total(F.size("vector") + 1)).first()
    one_in = max(shard_rows // SAMPLE_PER_SHARD, values // MAX_SAMPLE_VALUES + 1)
    lots = vectors.select("vector", F.xxhash64("vector", "id").alias("lot"))
    sample = lots.where(F.col("lot") % one_in == 0).distinct().toArrow().sort_by("lot")
    return {
        width: fit_centres(
            points, min(len(points) * one_in // shard_rows + 1, MAX_CELLS)
        )
        for width, _, points in _group_by_dimension(sample["vector"], positions)
    }


def _route_queries(cells: DataFrame, positions: PositionFn) -> tuple[Column, Column]:
    """A query's likeliest cell, and all that can reach its floor.

    There are no more centres than the sample had vectors.
    """
    known = cells.dropna(subset="centre").toArrow().sort_by("cell")
    numbers = known["cell"].to_numpy()
    radii = known["radius"].to_numpy()
    centres = _group_by_dimension(known["centre"], np.asarray)
    balls = broadcast_by_value(
        cells.sparkSession,
        {w: BoundingBalls(numbers[r], own, radii[r]) for w, r, own in centres},
    )

    def routed(lists: pa.Array, route: Callable, default: object) -> list:
        found = [default] * len(lists)
        for width, rows, points in _group_by_dimension(lists, positions):
            for row, point in zip(rows, points) if width in balls.value else ():
                found[row] = route(balls.value[width], point, row)
        return found

    @F.arrow_udf("int")
    def likeliest(lists: pa.Array) -> pa.Array:
        return pa.array(
            routed(lists, lambda own, point, _: own.likeliest(point), 0), pa.int32()
        )

    @F.arrow_udf("array<int>")
    def reaching(lists: pa.Array, floors: pa.Array) -> pa.Array:
        floors = floors.fill_null(-np.inf).to_numpy()
        found = routed(
            lists, lambda own, point, row: own.reaching(point, floors[row]), [0]
        )
        return pa.array(found, pa.list_(pa.int32()))

    return likeliest("vector"), reaching("vector", F.col("floor").cast("double"))


def _part(parts: str) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), parts)


def _explode_range(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def _grouped(frame: DataFrame, keys: list[str], groups: int | None) -> GroupedData:
    """Groups that take long for their size, which adaptive execution must not merge by bytes."""
    tasks = min(4 * (groups or 1), 64 * cores(frame))
    return frame.repartition(tasks, *keys).groupBy(*keys)
