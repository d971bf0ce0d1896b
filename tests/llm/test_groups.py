import random

import pytest

from passcast.llm import groups
from passcast.llm.groups import components


def smallest_connected(edges):
    smallest = {x: x for a, b in edges if a != b for x in (a, b)}
    for _ in smallest:
        for a, b in edges:
            if a != b:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


@pytest.mark.parametrize("edges_a_task", [30, 250_000])
def test_components_over_several_tasks(spark, monkeypatch, edges_a_task):
    monkeypatch.setattr(groups, "EDGES_A_TASK", edges_a_task)
    rng = random.Random(6)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(400, i) for i in range(401, 460)]
    got = components(spark.createDataFrame(edges, "a bigint, b bigint").repartition(7)).collect()
    want = smallest_connected(edges)
    assert len(got) == len(want) and {r["node"]: r["component"] for r in got} == want


def test_small_graphs_take_few_jobs(spark):
    spark.sparkContext.setJobGroup("small graph", "")
    components(spark.createDataFrame([(i, i + 1) for i in range(200)], "a bigint, b bigint")).collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("small graph")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 8
