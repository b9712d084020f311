"""Vector operators against brute force on small made-up vectors."""

import numpy as np

from logwarden.llm import lattice_dedup, metric_search
from logwarden.operators.components import connected_components


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, cell int")


def sample():
    random = np.random.default_rng(3)
    base = random.standard_normal((60, 16))
    near = base[:40].repeat(4, axis=0) + 0.08 * random.standard_normal((160, 16))
    rows = [(i, v.astype(np.float32).tolist(), None, 1) for i, v in enumerate([*base, *near, base[0], base[0]])]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], []]
    return rows, [(1000 + i, v, 0, 1) for i, v in enumerate(odd)]


def test_lattice_groups_equal_brute_force(spark):
    rows, odd = sample()
    units = np.array([r[1] for r in rows], np.float64)
    units /= np.linalg.norm(units, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([group[linked[i]].min() for i in range(len(rows))])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in lattice_dedup.near_duplicates(vectors(spark, rows + odd)).collect()}
    want = {i: (int(linked[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(len(rows))}
    assert got == want | {r[0]: (0, r[0], True) for r in odd}
    assert lattice_dedup.near_duplicates(vectors(spark, rows).limit(0)).count() == 0


def test_top_inner_products_are_exact(spark):
    rows, odd = sample()
    df = vectors(spark, rows + odd)
    got = [tuple(r) for r in metric_search.top_inner_products(df, df.where("vec_id % 20 = 0"), k=5)
           .orderBy("query_id", "rank").collect() if r.query_id < 1000]
    whole = np.floor(256 * np.array([r[1] for r in rows], np.float64)).astype(np.int64)
    want = []
    for q in range(0, len(rows), 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != q][:5]
        want += [(q, k + 1, i, scores[i]) for k, i in enumerate(order)]
    assert got == want
    assert metric_search.top_inner_products(df.limit(0), df.limit(0)).count() == 0


def test_tree_with_many_pages_is_exact():
    random = np.random.default_rng(5)
    points = random.integers(-50, 50, (3000, 3))
    tree = metric_search.Tree(np.arange(3000), points)
    assert tree.root.children
    for q in range(0, 3000, 300):
        scores = points @ points[q]
        want = [(scores[i], i) for i in np.lexsort((np.arange(3000), -scores)) if i != q][:5]
        assert sorted(tree.search(q, points[q], 5), key=lambda x: (-x[0], x[1])) == want


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).selectExpr("id as a", "id - 1 as b").union(spark.sql("select 100L, 101L"))
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert got == {i: 0 for i in range(40)} | {100: 100, 101: 100}
