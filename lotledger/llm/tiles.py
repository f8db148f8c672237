"""Tile groups of any size so that probe rows can be compared with every row in their group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.joins import join_materialized
from lotledger.sources.folders import materialize

TILE_KEYS = ("group", "tile")


def build_tile_grid(members_df: DataFrame, weight: Column, capacity: int) -> DataFrame:
    """Compute the number of probe and target partitions for each ``group``.

    The probe side is the rows flagged ``is_probe`` and the target side is all rows. Each partition
    has a total weight of about ``capacity``. Groups without a probe are dropped.
    """
    grid_df = members_df.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("is_probe"), weight)) / capacity).alias(
            "probe_parts"
        ),
        F.ceil(F.sum(weight) / capacity).alias("target_parts"),
    )
    return materialize(grid_df.filter("probe_parts > 0"))


def deal_tiles(members_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Replicate each member across its grid column, and each probe across its grid row as well.

    Adds ``tile``, ``as_probe`` and ``as_target``. Each probe is paired with each member of its
    group in exactly one tile, so the cost is linear in group size when there are few probes.
    """
    assigned_df = join_materialized(members_df, grid_df, ["group"]).selectExpr(
        "*",
        "pmod(xxhash64(id, 0), probe_parts) * target_parts AS row_start",
        "pmod(xxhash64(id, 1), target_parts) AS column_start",
    )
    tiles_expr = """array_union(
        sequence(column_start, probe_parts * target_parts - 1, target_parts),
        IF(is_probe, sequence(row_start, row_start + target_parts - 1), array())
    )"""
    return assigned_df.withColumn("tile", F.explode(F.expr(tiles_expr))).select(
        *members_df.columns,
        "tile",
        F.expr("is_probe AND tile - tile % target_parts = row_start AS as_probe"),
        F.expr("tile % target_parts = column_start AS as_target"),
    )
