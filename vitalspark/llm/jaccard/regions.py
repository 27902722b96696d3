"""Distributed stages of the similarity join: split regions until each fits in a single task."""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.arrow import (
    arrow_schema,
    iter_record_batches,
    iter_rows,
    cluster_by_keys,
)
from vitalspark.llm.frames import checkpoint_table, skew_aware_join, uniform_hash
from vitalspark.llm.jaccard.voronoi import (
    PIVOT_CANDIDATES,
    STALL_RATIO,
    JoinRule,
    RegionMember,
    Pivots,
    join_region,
)
from vitalspark.operators.ordering import get_top_n_per_group

_MEMBER = ("node", "shingles", "resident", "probe")
_LINKS = "left long, right long, similarity double"
_ROUTED = (
    "parent long, child int, node long, shingles binary, resident boolean, probe boolean, "
    "pivot long"
)
# Fixed memory and time overhead per member, expressed as an equivalent number of shingles.
_MEMBER_OVERHEAD = 64
_DEEPEST_SPLIT = 8


def join_regions(members: DataFrame, rule: JoinRule, task_shingles: int) -> DataFrame:
    """Return the edges (``left``, ``right``, ``similarity``) between matching ``shingles`` sets.

    Sets are compared within each ``region``. A region with more than ``task_shingles`` shingles is
    partitioned around pivots across multiple tasks. If splitting stalls because the members are
    roughly equidistant, the region is instead divided into tiles that cover all of its pairs. The
    result may contain duplicate edges and self-loops.
    """
    members = members.withColumns(
        {"resident": F.lit(True), "probe": F.lit(True), "parent": F.col("region")}
    )
    edge_dfs, parents = [], None
    for depth in range(_DEEPEST_SPLIT + 1):
        region_loads = checkpoint_table(
            _compute_region_loads(
                members, parents, task_shingles, depth < _DEEPEST_SPLIT
            )
        )
        leaf_regions = region_loads.where(~F.col("split"))
        large_regions = region_loads.where("split")
        edge_dfs.append(
            checkpoint_table(
                _join_tiles(_assign_tiles(members, leaf_regions, task_shingles), rule)
            )
        )
        if large_regions.count() == 0:
            break
        routed = checkpoint_table(
            _split_regions(members, large_regions, rule, task_shingles)
        )
        is_edge = F.col("pivot").isNotNull()
        pivot_edges = routed.where(is_edge).select(
            "node", "pivot", F.lit(None).cast("double")
        )
        edge_dfs.append(pivot_edges.toDF(*edge_dfs[0].columns))
        members = routed.where(~is_edge).withColumn(
            "region", F.xxhash64("parent", "child")
        )
        parents = large_regions.select(
            F.col("region").alias("parent"), F.col("work").alias("before")
        )
    return reduce(DataFrame.union, edge_dfs)


def _compute_region_loads(
    members: DataFrame, parents: DataFrame | None, task_shingles: int, allow_split: bool
) -> DataFrame:
    """Return the load and ``split`` flag of each region that needs at least one comparison."""
    load = F.octet_length("shingles") / 8 + _MEMBER_OVERHEAD
    region_loads = members.groupBy("region", "parent").agg(
        F.sum(load).alias("load"),
        F.sum(F.when(F.col("resident"), load)).alias("resident_load"),
        F.sum(F.when(F.col("probe"), load)).alias("probe_load"),
        F.count_if("resident").alias("residents"),
        (F.count_if("resident").cast("double") * F.count_if("probe")).alias("work"),
    )
    should_split = F.lit(allow_split) & (F.col("load") > task_shingles)
    if parents is not None:
        region_loads = region_loads.join(parents, "parent")
        should_split &= F.col("work") <= STALL_RATIO * F.col("before")
    return (
        region_loads.where(F.col("work") > 0)
        .withColumn("split", should_split)
        .drop("parent", "before")
    )


def _assign_chunk(load_col: str, task_shingles: int) -> tuple[Column, Column]:
    """Hash a member to a task-sized chunk; return its chunk ID and the array of all chunk IDs."""
    num_chunks = F.ceil(F.col(load_col) / task_shingles)
    return F.pmod(F.xxhash64("node", F.lit(load_col)), num_chunks), F.sequence(
        F.lit(0), num_chunks - 1
    )


def _split_regions(
    members: DataFrame, large_regions: DataFrame, rule: JoinRule, task_shingles: int
) -> DataFrame:
    """Route members to child regions, with one row per assignment and per edge to a ``pivot``.

    Every chunk of a region receives the same candidates, so all derive the same pivots. These
    regions are always mutual: every resident starts as a probe, and a split only clears that flag
    for an entire core.
    """
    schema = arrow_schema(_ROUTED)

    def route_chunk(
        key: tuple[pa.Scalar, ...], chunk: pa.Table, candidates: pa.Table
    ) -> pa.Table:
        pivots = Pivots(
            _parse_members(sorted(iter_rows([candidates.select(_MEMBER)]))),
            rule,
            mutual=True,
        )
        region, rows = key[0].as_py(), []
        for assignments, edges in map(
            pivots.route, _parse_members(iter_rows([chunk.select(_MEMBER)]))
        ):
            for child, (node, shingles, is_resident, is_probe) in assignments:
                rows.append(
                    (
                        region,
                        child,
                        node,
                        shingles.tobytes(),
                        is_resident,
                        is_probe,
                        None,
                    )
                )
            rows += [
                (region, None, node, None, None, None, pivot)
                for node, pivot, _ in edges
            ]
        return pa.Table.from_batches(iter_record_batches(rows, schema), schema)

    chunk_id, all_chunk_ids = _assign_chunk("load", task_shingles)
    members = skew_aware_join(members, large_regions, "region")
    # Oversample pivot candidates by a safe margin that is independent of the region size.
    sample_hash = uniform_hash("node", "region")
    oversampled = members.where(
        F.col("resident") & (sample_hash * F.col("residents") <= 8 * PIVOT_CANDIDATES)
    )
    sample = get_top_n_per_group(
        oversampled, ["region"], [sample_hash, "node"], PIVOT_CANDIDATES, "draw"
    )
    # Re-alias the columns so that Spark can disambiguate the two sides of the cogroup.
    keys = ("region", "piece")
    chunks, candidates = (
        df.select("region", chunk_expr, *_MEMBER).toDF(*keys, *_MEMBER).groupBy(*keys)
        for df, chunk_expr in (
            (members, chunk_id),
            (checkpoint_table(sample), F.explode(all_chunk_ids)),
        )
    )
    return chunks.cogroup(candidates).applyInArrow(route_chunk, _ROUTED)


def _assign_tiles(
    members: DataFrame, region_loads: DataFrame, task_shingles: int
) -> DataFrame:
    """Assign members to tiles, one per (resident chunk, probe chunk); most regions need only one."""
    row, rows = _assign_chunk("resident_load", task_shingles)
    column, columns = _assign_chunk("probe_load", task_shingles)
    is_resident = F.col("resident")
    is_probe = F.col("probe")

    def build_assignment(
        row: Column, column: Column, as_resident: Column, as_probe: Column
    ) -> Column:
        tile = row * F.size(columns) + column
        return F.struct(
            tile.alias("tile"), as_resident.alias("resident"), as_probe.alias("probe")
        )

    resident_tiles = F.transform(
        F.filter(columns, lambda _: is_resident),
        lambda j: build_assignment(row, j, is_resident, is_probe & (j == column)),
    )
    probe_only_tiles = F.transform(
        F.filter(rows, lambda i: is_probe & (~is_resident | (i < row))),
        lambda i: build_assignment(i, column, F.lit(False), is_probe),
    )
    return skew_aware_join(members, region_loads, "region").select(
        "region",
        "node",
        "shingles",
        F.inline(F.concat(resident_tiles, probe_only_tiles)),
    )


def _join_tiles(tiles: DataFrame, rule: JoinRule) -> DataFrame:
    schema = arrow_schema(_LINKS)

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (
            edge
            for _, rows in groupby(iter_rows(batches), itemgetter(0, 1))
            for edge in join_region(_parse_members(row[2:] for row in rows), rule)
        )
        return iter_record_batches(edges, schema)

    clustered = cluster_by_keys(
        tiles.select("region", "tile", *_MEMBER), "region", "tile"
    )
    return clustered.mapInArrow(join_partition, _LINKS)


def _parse_members(rows: Iterable[tuple]) -> list[RegionMember]:
    return [
        RegionMember(node, np.frombuffer(data, np.uint64), *roles)
        for node, data, *roles in rows
    ]
