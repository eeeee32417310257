"""Connected components on shapes that are hard for label propagation."""

from __future__ import annotations

import random

from qalam.operators.components import connected_components


def components(spark, links):
    found = connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
    assert len({row["node"] for row in found}) == len(found)
    return {row["node"]: row["component"] for row in found}


def test_long_chain_in_random_order_is_one_group(spark):
    nodes = list(range(1, 401))
    random.Random(7).shuffle(nodes)
    found = components(spark, list(zip(nodes, nodes[1:], strict=False)))
    assert found == dict.fromkeys(range(1, 401), 1)


def test_repeated_self_and_null_links(spark):
    links = [(5, 3), (3, 5), (5, 3), (9, 9), (None, 4), (8, None), (20, 21), (22, 21)]
    assert components(spark, links) == {3: 3, 5: 3, 20: 20, 21: 20, 22: 20}


def test_no_links(spark):
    assert components(spark, []) == {}
