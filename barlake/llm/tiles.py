"""Tiled pairwise comparison of probe rows with the rest of their group, with bounded task size for any group size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.joins import join_lookup


def deal_tiles(members: DataFrame) -> DataFrame:
    """Assign the members of each ``group`` to tiles, pairing every ``probe`` with every other member exactly once.

    Members are hashed into blocks by ``id``, and ``load`` is the fraction of a block that a member takes up. Each
    ``tile`` pairs a probe block (``on_left``) with a block ``on_right``; a self-paired block has both flags set.
    Non-probe members are never paired with each other, so cost is linear in group size when there are few probes.
    """
    block_counts = members.groupBy("group").agg(
        F.expr("ceil(sum(IF(probe, load, 0))) AS probe_blocks"),
        F.expr("ceil(sum(IF(probe, 0, load))) AS other_blocks"),
        F.expr("count(*) > 1 AND bool_or(probe) AS has_work"),
    )
    assignments = join_lookup(
        members, block_counts.where("has_work"), ["group"]
    ).selectExpr(
        "*",
        "IF(probe, pmod(xxhash64(id), probe_blocks), probe_blocks + pmod(xxhash64(id), other_blocks)) AS block",
        "explode(sequence(0, probe_blocks + IF(probe, other_blocks, 0) - 1)) AS opposite",
    )
    return assignments.selectExpr(
        "xxhash64(`group`, least(block, opposite), greatest(block, opposite)) AS tile",
        "block <= opposite AS on_left",
        "block >= opposite AS on_right",
        *members.drop("group", "probe", "load").columns,
    )


def get_side_indices(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right sides."""
    left, right = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("on_left", "on_right")
    )
    return left, right
