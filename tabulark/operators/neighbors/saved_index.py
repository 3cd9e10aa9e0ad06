"""A persisted index of dense vectors, built once and reused for exact Euclidean searches with new query vectors.

The index has two levels. Region pivots are few enough to broadcast. Each region is split into cells in proportion to
its size, and the cells are stored as a table. Points are partitioned by region and sorted by cell and by `offset`, the
distance to the cell's pivot. A search bounds each query's k-th distance using its nearest cell, then prunes regions,
cells and offsets with the triangle inequality. Only the remaining partitions and row groups are read.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.functions.arrow import to_matrix
from tabulark.functions.geometry import nearest_centroid, squared_norms
from tabulark.functions.splits import uniform_draw
from tabulark.operators.joins import prefilter_by_keys
from tabulark.operators.neighbors import common, vectors
from tabulark.operators.neighbors.common import Candidates
from tabulark.operators.neighbors.scoring import TIE_TOLERANCE
from tabulark.operators.neighbors.vectors import Cells
from tabulark.operators.ranking import first_per_group
from tabulark.operators.tiles import TileScorer, TileSize, score_in_tiles
from tabulark.runtime import checkpoint, run_concurrently, create_local_df
from tabulark.sources.tables import JobOutput

_TABLES = ("regions", "cells", "points")
_REGION_SCHEMA = "region bigint, size bigint, radius double, lowest_draw double, pivot array<double>, max_neighbors int"
_CELL_ASSIGNMENT_SCHEMA = "region bigint, cell bigint, offset double"


@dataclass(frozen=True)
class IndexLayout:
    """Index settings. `cell_points` is the target number of points per cell. `max_neighbors` is the largest supported
    k, which also limits how many duplicates of a vector are stored."""

    cell_points: int = 1_024
    max_neighbors: int = 100


@dataclass(frozen=True)
class SavedIndex:
    """The tables of a persisted index."""

    regions: DataFrame
    cells: DataFrame
    points: DataFrame

    @classmethod
    def build(
        cls,
        points: DataFrame,
        output: JobOutput,
        name: str,
        layout: IndexLayout = IndexLayout(),
    ) -> "SavedIndex":
        """Index rows with a unique `id` and a `vector` in the subdirectory `name`, overwriting any existing index."""
        spark = points.sparkSession
        candidates, size, _ = Candidates.among(
            points.select("id", "vector"), ["vector"], layout.max_neighbors
        )
        pivots = (
            vectors.choose_pivots(
                candidates, size, math.ceil(math.sqrt(size / layout.cell_points))
            )
            if size
            else ()
        )
        nearest_region = vectors.assign_nearest_cell(
            spark.sparkContext.broadcast(pivots)
        )
        region_points = checkpoint(
            candidates.withColumn("home", nearest_region).select(
                "id", "vector", "home.*"
            )
        )
        stats = region_points.groupBy("bucket").agg(
            F.count("*"), F.max("offset"), F.min(uniform_draw("id", seed=1))
        )
        region_rows = (
            (*row, pivots[row.bucket].tolist(), layout.max_neighbors)
            for row in stats.collect()
        )
        regions = create_local_df(spark, region_rows, _REGION_SCHEMA)

        cells, assigned = _assign_to_cells(region_points, regions, layout.cell_points)
        ordered = assigned.repartitionByRange(
            "region", "cell", "offset"
        ).sortWithinPartitions("region", "cell", "offset")
        # Skip partitioning for an empty index: a partitioned write would leave no file to read the schema from.
        write_points = partial(
            output.write,
            f"{name}/points",
            ordered,
            layout.cell_points,
            ["region"] * bool(size),
        )
        writes = [
            partial(output.write, f"{name}/{table}", df)
            for table, df in zip(_TABLES, (regions, cells))
        ]
        return cls(*run_concurrently(spark, [*writes, write_points]))

    @classmethod
    def among(cls, tables: Mapping[str, DataFrame], name: str) -> "SavedIndex":
        """Load the index that `build` wrote under `name` from a mapping of output table names to DataFrames."""
        return cls(*(tables[f"{name}/{table}"] for table in _TABLES))

    def nearest(
        self, queries: DataFrame, k: int, tile: TileSize = TileSize()
    ) -> DataFrame:
        """Return the k nearest indexed points for each query.

        `queries` has a unique `id`, a `vector`, and `besides`, the nullable id of a point to exclude. The output has
        the same format as the other searches in this package.
        """
        spark = queries.sparkSession
        regions = self.regions.toArrow().sort_by("region")
        id_types = (
            side.schema["id"].dataType.simpleString() for side in (queries, self.points)
        )
        schema = "id {}, neighbor {}, distance double".format(*id_types)
        if not len(regions):
            return common.rank_neighbors(create_local_df(spark, [], schema), k)
        if not 1 <= k <= (max_neighbors := regions["max_neighbors"][0].as_py()):
            raise ValueError(f"the index was built for 1 to {max_neighbors} neighbours")
        region_ids = regions["region"].to_numpy()
        pivots = to_matrix(regions["pivot"])
        radii = regions["radius"].to_numpy()

        def route_to_cells(
            rows: DataFrame, probe_regions: Column, select_cells: TileScorer
        ) -> DataFrame:
            """Emit each row once per selected `cell` in `probe_regions`, with its `offset` from that cell's pivot."""
            routed = checkpoint(rows.withColumn("bucket", probe_regions)).withColumn(
                "bucket", F.explode("bucket")
            )
            cells = prefilter_by_keys(self.cells, routed.selectExpr("bucket AS region"))
            cells = cells.selectExpr(
                "region AS bucket", "cell AS id", "pivot AS vector", "size", "radius"
            )
            return checkpoint(
                score_in_tiles(
                    routed,
                    cells,
                    select_cells,
                    f"{rows.schema.toDDL()}, {_CELL_ASSIGNMENT_SCHEMA}",
                    tile,
                )
            )

        def search_cells(probes: DataFrame) -> DataFrame:
            points = prefilter_by_keys(
                prefilter_by_keys(self.points, probes.select("region")),
                probes.select("cell"),
            )
            # By the triangle inequality, the difference in offsets is a lower bound on the query-to-point distance.
            points = points.selectExpr(
                "id", "vector", "cell AS bucket", "-offset AS floor"
            )
            probes = probes.selectExpr(
                "id",
                "vector",
                "besides",
                "radius",
                "cell AS bucket",
                "reach - offset AS reach",
            )
            return score_in_tiles(
                probes,
                points,
                partial(vectors.score_tile, k=k, metric="euclidean"),
                schema,
                tile,
            )

        queries, broadcast = (
            checkpoint(queries.select("id", "vector", "besides")),
            spark.sparkContext.broadcast,
        )
        nearest_region = F.lit(region_ids)[
            vectors.assign_nearest_cell(broadcast(pivots))["bucket"]
        ]
        initial_probes = route_to_cells(
            queries,
            F.array(nearest_region),
            partial(_assign_nearest_cells, min_size=k + 1),
        )
        neighbors = checkpoint(
            search_cells(
                initial_probes.withColumns(
                    dict.fromkeys(["radius", "reach"], F.lit(math.inf))
                )
            )
        )
        bounded = common.with_radius(queries, neighbors, k, math.inf).withColumn(
            "reach", F.col("radius") + TIE_TOLERANCE
        )
        regions_in_range = vectors.find_buckets_to_probe(
            broadcast((region_ids, pivots, radii)), F.col("reach"), None
        )
        extra_probes = checkpoint(
            route_to_cells(bounded, regions_in_range, _find_cells_to_probe).join(
                initial_probes, ["id", "cell"], "left_anti"
            )
        )
        return common.rank_neighbors(neighbors.union(search_cells(extra_probes)), k)


def _assign_to_cells(
    region_points: DataFrame, regions: DataFrame, cell_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return the cells table and the points with their `_CELL_ASSIGNMENT_SCHEMA` columns.

    One in `cell_points` points is sampled as a pivot, with at least one per region, so dense areas get smaller cells.
    """
    min_draws = F.broadcast(regions.selectExpr("region AS bucket", "lowest_draw"))
    is_pivot = uniform_draw("id", seed=1) <= F.greatest(
        "lowest_draw", F.lit(1 / cell_points)
    )
    sampled = (
        region_points.join(min_draws, "bucket")
        .where(is_pivot)
        .select("bucket", "vector")
        .distinct()
    )
    pivots = checkpoint(sampled.withColumn("id", F.monotonically_increasing_id()))
    points = region_points.drop("offset")
    schema = f"{points.drop('bucket').schema.toDDL()}, {_CELL_ASSIGNMENT_SCHEMA}"
    nearest = score_in_tiles(
        points,
        pivots.withColumn("size", F.lit(0)),
        _assign_nearest_cells,
        schema,
        TileSize(),
    )
    assigned = checkpoint(first_per_group(nearest, ["id"], ["offset", "cell"]))
    stats = assigned.groupBy("region", "cell").agg(
        F.count("*").alias("size"), F.max("offset").alias("radius")
    )
    cells = stats.join(pivots.selectExpr("id AS cell", "vector AS pivot"), "cell")
    return cells.orderBy("region"), assigned


def _split_by_region(
    rows: pa.Table, cells: pa.Table
) -> Iterator[tuple[pa.Table, pa.Table]]:
    for region in np.unique(rows["bucket"]):
        yield tuple(side.filter(pc.field("bucket") == region) for side in (rows, cells))


def _with_cell_assignment(rows: pa.Table, cells: pa.Table) -> pa.Table:
    """Append the `_CELL_ASSIGNMENT_SCHEMA` columns, assigning each row to the cell at the same index in `cells`."""
    offsets = np.sqrt(
        squared_norms(to_matrix(rows["vector"]) - to_matrix(cells["vector"]))
    )
    with_cell = (
        rows.drop_columns("bucket")
        .append_column("region", rows["bucket"])
        .append_column("cell", cells["id"])
    )
    return with_cell.append_column("offset", [offsets])


def _assign_nearest_cells(
    rows: pa.Table, cells: pa.Table, min_size: int = 0
) -> pa.Table:
    """Assign each row to the nearest cell in its region with at least `min_size` points, or else to the largest."""
    assignments = []
    for region_rows, region_cells in _split_by_region(rows, cells):
        region_cells = region_cells.filter(
            pc.field("size") >= min(min_size, pc.max(region_cells["size"]).as_py())
        )
        nearest = nearest_centroid(
            to_matrix(region_rows["vector"]), to_matrix(region_cells["vector"])
        )
        assignments.append(
            _with_cell_assignment(region_rows, region_cells.take(nearest))
        )
    return pa.concat_tables(assignments)


def _find_cells_to_probe(rows: pa.Table, cells: pa.Table) -> pa.Table:
    probes = []
    for queries, region_cells in _split_by_region(rows, cells):
        geometry = Cells(
            region_cells["id"].to_numpy(),
            to_matrix(region_cells["vector"]),
            region_cells["radius"].to_numpy(),
        )
        query_idx, cell_idx = np.nonzero(
            geometry.within_reach(
                to_matrix(queries["vector"]), queries["reach"].to_numpy(), None
            )
        )
        probes.append(
            _with_cell_assignment(queries.take(query_idx), region_cells.take(cell_idx))
        )
    return pa.concat_tables(probes)
