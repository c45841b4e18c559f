"""Distributed union-find, in DataFrame operations only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from signalwatch.llm.staging import materialize, estimate_task_count


def find_component_roots(links: DataFrame, tasks: int) -> DataFrame:
    """The ``root`` of every ``node`` that is not the smallest of its connected component.

    ``links`` has two columns of 64-bit nodes. Direction, repeats and loops do not matter. At most
    ``tasks`` write them out; the later passes are sized by a count.

    Every node points at its smaller neighbours. Each pass shortens the paths and then unites the
    parents of each node, until all point straight at their root. These are the large-star and
    small-star steps of Kiveris et al. (2014): the pointers never grow in number, and the passes
    grow with the logarithm of the longest path. No task gathers the neighbours of a node.
    """
    ends = links.columns
    pointers = materialize(
        links.select(greatest(*ends).alias("node"), least(*ends).alias("parent"))
        .where(col("node") > col("parent"))
        .distinct()
        .coalesce(tasks)
    )
    while True:
        count, unsettled = _progress(pointers)
        if not unsettled:
            return pointers.withColumnRenamed("parent", "root")
        tasks = estimate_task_count(count)
        pointers = materialize(
            _union_parents(_compress_paths(pointers.coalesce(tasks), tasks), tasks)
        )


def with_roots(rows: DataFrame, roots: DataFrame, node: str = "node") -> DataFrame:
    """Add the ``root`` of each row's node. A node that ``roots`` lacks is its own root."""
    joined = rows.join(roots.withColumnRenamed("node", node), node, "left")
    return joined.withColumn("root", coalesce("root", node))


def _progress(pointers: DataFrame) -> tuple[int, int]:
    """The number of pointers, and of nodes that have a parent and a second parent or a child."""
    uses = (
        pointers.select(posexplode(array("node", "parent")).alias("end", "node"))
        .groupBy("node")
        .agg(count_if(col("end") == 0).alias("parents"), F.count("*").alias("uses"))
    )
    unsettled = (col("parents") > 0) & (col("uses") > 1)
    return tuple(uses.agg(F.sum("parents"), count_if(unsettled)).first())


def _min_parent_per_node(pointers: DataFrame, tasks: int) -> DataFrame:
    """Coalescing also makes the next join shuffle this side, without which no key is split."""
    return (
        pointers.groupBy("node").agg(F.min("parent").alias("smallest")).coalesce(tasks)
    )


def _compress_paths(pointers: DataFrame, tasks: int) -> DataFrame:
    grandparents = _min_parent_per_node(pointers, tasks).withColumnRenamed(
        "node", "parent"
    )
    return (
        pointers.join(grandparents, "parent", "left")
        .select("node", coalesce("smallest", "parent").alias("parent"))
        .distinct()
        .coalesce(tasks)
    )


def _union_parents(pointers: DataFrame, tasks: int) -> DataFrame:
    parent = col("parent")
    smallest = col("smallest")
    moved = when(parent == smallest, col("node")).otherwise(parent)
    return (
        pointers.join(_min_parent_per_node(pointers, tasks), "node")
        .select(moved.alias("node"), smallest.alias("parent"))
        .distinct()
        .coalesce(tasks)
    )
