"""Connected components against a plain union of the links' ends."""

import random

import pytest

from recallhouse.operators.components import connected_components


def _plain(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in root if find(x) != x}


_PATH = random.Random(5).sample(range(120), 120)
SHAPES = {
    "none": [],
    "nulls and loops": [(None, 1), (2, None), (3, 3)],
    "a star with its smallest node outside": [(i, 500) for i in range(7, 300)] + [(1, 250)],
    "a long path in random order": list(zip(_PATH, _PATH[1:])),
    "sparse links": [(random.Random(i).randrange(200), random.Random(-i).randrange(200)) for i in range(1, 130)],
    "repeated links, both ways": [(1, 2), (2, 1), (1, 2), (4, 3), (3, 4)],
}


@pytest.mark.parametrize("shape", SHAPES)
def test_components_equal_plain_union(spark, shape):
    got = connected_components(spark.createDataFrame(SHAPES[shape], "a long, b long")).collect()
    assert len(got) == len({r["node"] for r in got})
    assert {r["node"]: r["component"] for r in got} == _plain(SHAPES[shape])
