"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnforge.workspace import saved

FEWEST_TASKS = 8


def _towards_least(links: DataFrame, larger: bool, tasks: int) -> DataFrame:
    """Link the neighbours of each node a to the least of them and a: those above a, or a itself and those below.

    ``tasks`` do each step.
    """
    if larger:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    if tasks == FEWEST_TASKS:  # more nodes stay where they are for the join
        least = least.coalesce(tasks)
    joined = links.join(least, "a")
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(joined.select("a", "least"))
    return moved.filter("a > b").coalesce(tasks).distinct().coalesce(tasks)


def tasks_for(links: int) -> int:
    """How many tasks handle a table of ids: they are few bytes beside the rows they come from, and as many tasks would write mostly empty files."""
    return max(FEWEST_TASKS, links // 100_000)


def components(links: DataFrame) -> DataFrame:
    """The least node of each node's component: columns node and root, for all nodes but the roots.

    ``links`` has two columns of comparable ids without nulls, in any order. Alternates between linking larger and
    smaller neighbours to the least one until nothing changes, which takes a logarithmic number of steps. A node
    with many links is never gathered in one task.
    """
    a, b = links.columns
    links = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct())
    state = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
        tasks = tasks_for(seen[0])
        links = saved(_towards_least(_towards_least(links.coalesce(tasks), True, tasks), False, tasks))
