"""Connected components against a plain union-find."""

import numpy as np
import pytest

from hirescope.llm import components
from hirescope.llm.components import connected_components, forest


def smallest_reachable(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {x: find(x) for x in list(root)}


CHAIN = [(i, i + 1) for i in range(300)]
STAR = [(7, i) for i in range(1000, 1400)]
RANDOM = [tuple(map(int, p)) for p in np.random.default_rng(5).integers(-400, 400, (350, 2))]


@pytest.mark.parametrize("at_once", [0, 60, components.LINKS_AT_ONCE])
@pytest.mark.parametrize("links", [CHAIN, STAR, RANDOM, RANDOM + RANDOM[:9] + [(None, 1), (2, None), (900, 900)], []],
                         ids=["chain", "star", "random", "odd rows", "empty"])
def test_components(spark, monkeypatch, links, at_once):
    # How few links end the rounds: none, some, or all of them at the start.
    monkeypatch.setattr(components, "LINKS_AT_ONCE", at_once)
    # Several partitions, so that no task sees a whole component.
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    expected = smallest_reachable(links)
    assert len(found) == len(expected)
    groups = {}
    for row in found:
        groups.setdefault(row["root"], set()).add(row["node"])
    assert all(root in nodes for root, nodes in groups.items())
    least = {node: min(nodes) for nodes in groups.values() for node in nodes}
    assert least == expected


def test_few_links_take_few_jobs(spark):
    """The number of Spark jobs, and with it the driver's memory, does not follow the length of a small chain."""
    links = spark.createDataFrame(CHAIN, "a long, b long").repartition(7)
    spark.sparkContext.setJobGroup("few-links", "")
    try:
        assert connected_components(links).count() == 301
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-links")) < 12


def test_forest_connects_the_same_nodes():
    a, b = np.array(CHAIN + RANDOM).T
    nodes, roots = forest(a, b)
    assert smallest_reachable(zip(nodes.tolist(), roots.tolist())) == smallest_reachable(CHAIN + RANDOM)
