"""Connected components against a plain search, with hubs whose links are dealt over several tasks."""

import random

import pytest

from holdmark.llm.components import connected_components


def plain(links):
    name = {node: node for link in links for node in link}
    for _ in name:
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    return name


@pytest.mark.parametrize("links_per_task", [2, 1_000_000])
def test_components_of_hubs_chains_and_loops(spark, links_per_task):
    rng = random.Random(4)
    hub = [(-7, i) for i in range(100, 160)] + [(159, 200)]
    chain = [(i, i + 1) for i in range(1000, 1020)]
    some = [(rng.randrange(300, 380), rng.randrange(300, 380)) for _ in range(45)]
    links = hub + hub[:9] + chain + some + [(5, 5), (9, 8), (8, 9)]
    rng.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a long, b long"), links_per_task).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == plain(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
