"""Similar columns against NumPy with ties, cheapest paths against a plain search."""

import heapq
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickgrid.functions.text import validate_float_format
from tickgrid.operators import matrix as M
from tickgrid.operators.paths import cheapest_paths
from tickgrid.operators.similarity import similar_columns


def sparse(spark, a):
    cells = [(int(i), int(j), float(a[i, j])) for i, j in zip(*np.nonzero(a))]
    return M.Matrix(spark.createDataFrame(cells, M.CELL_SCHEMA), *a.shape)


@pytest.mark.parametrize("max_broadcast", [M.BROADCAST_MAX_CELLS, 0])
def test_similar_columns_equal_numpy_on_ties(spark, max_broadcast):
    draw = np.random.default_rng(2)
    x = draw.integers(-1, 3, (12, 20)) * (draw.random((12, 20)) < 0.5)
    x[:, 5], x[:, 6], x[:, 7] = 3 * x[:, 4], x[:, 4], 0  # equal directions tie; an empty column appears nowhere
    norms = np.sqrt((x**2).sum(axis=0))
    want = {}
    for i in np.flatnonzero(norms):
        scored = [(-round(float(x[:, i] @ x[:, j] / (norms[i] * norms[j])), 9), int(j)) for j in np.flatnonzero(norms) if j != i]
        for rank, (cosine, j) in enumerate(sorted(s for s in scored if s[0] < 0)[:4], 1):
            want[int(i), rank] = j, -cosine
    found = similar_columns(sparse(spark, x.astype(float)), 4, max_broadcast=max_broadcast)
    assert {(r.i, r["rank"]): (r.j, pytest.approx(r.cosine)) for r in found.collect()} == want


def search(links, nodes):
    """Cheapest costs by a search from every node."""
    out = {}
    for start in range(nodes):
        queue, done = [(0.0, start)], set()
        while queue:
            cost, node = heapq.heappop(queue)
            if node not in done:
                done.add(node)
                out[start, node] = cost
                for (i, j), more in links.items():
                    if i == node and j not in done:
                        heapq.heappush(queue, (cost + more, j))
    return {(i, j): c for (i, j), c in out.items() if i != j}


@pytest.mark.parametrize("side", [None, 1, 4, 50])
def test_paths_equal_a_plain_search(spark, side):
    draw = random.Random(6)
    links = {(draw.randrange(9), draw.randrange(9)): draw.choice([0.5, 1.25, 3.0]) for _ in range(14)}
    links |= {(n, n + 1): 1.0 for n in range(9, 20)}  # a long chain takes several products
    links = {(i, j): c for (i, j), c in links.items() if i != j}
    no_links = [(0, 20, 0.0), (3, 17, -2.0), (4, 18, float("inf")), (2, 2, 0.25)]
    cells = spark.createDataFrame([(i, j, c) for (i, j), c in links.items()] + no_links, M.CELL_SCHEMA)
    found = cheapest_paths(M.Matrix(cells, 21, 21), side).collect()
    assert {(r.i, r.j): r.cost for r in found} == search(links, 21)
    assert len(found) == len({(r.i, r.j) for r in found})


def test_no_links_give_no_paths_and_only_square_matrices_have_any(spark):
    assert cheapest_paths(M.empty(spark, 5, 5)).count() == 0
    assert similar_columns(M.empty(spark, 5, 5)).count() == 0
    with pytest.raises(ValueError):
        cheapest_paths(M.empty(spark, 5, 4))


def test_number_formats_are_those_that_java_takes(spark):
    good = ["%.3f", "%-8f", "%08.2f", "x%%%+,.1f", "%#(e", "%a"]
    bad = ["%-f", "%0f", "%-05f", "%++f", "%+ f", "%,e", "%d", "%f%f", "", None]
    assert all(map(validate_float_format, good)) and not any(map(validate_float_format, bad))
    for fmt in good:
        assert spark.range(1).select(F.format_string(fmt, F.lit(1.5))).first()[0]
