"""Helpers for comparing rows and grouping duplicates into connected components."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from swelter.llm.scratch import checkpoint_and_cleanup
from swelter.operators.components import connected_components
from swelter.operators.python_tasks import register_pickle_by_value


def compare_tiles(
    tile_pairs: GroupedData, compare: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` to the rows of each tile pair. The caller must limit the tile size."""

    def apply(rows: pa.Table) -> pa.Table:
        return compare(rows)

    register_pickle_by_value()
    return tile_pairs.applyInArrow(apply, schema)


def assign_component_ids(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component as ``component_id``.

    ``edges`` has the columns ``source`` and ``target``.
    """
    labels = connected_components(edges)
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return checkpoint_and_cleanup(
        labels.join(checkpoint_and_cleanup(component_ids), "component").select(
            "node", "component_id"
        )
    )
