"""Connected components of small graphs made up for the tests."""

from __future__ import annotations

from txnforge.operators.components import components


def test_small_graphs_take_few_tasks_however_many_partitions_a_shuffle_has(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = components(spark.createDataFrame([(i, i + 1) for i in range(1, 60) if i % 20], "a long, b long"))
        assert {tuple(r) for r in found.collect()} == {(i, (i - 1) // 20 * 20 + 1) for i in range(1, 61) if i % 20 != 1}
        assert found.rdd.getNumPartitions() <= 8
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
