import numpy as np
import pyarrow as pa
import pytest

from vendra.llm.embeddings import MultiIndex, near_vectors, vectors


def made_up_vectors(seed, n=1500, width=24):
    """Vectors around a few directions, most with near copies; every tenth group is large."""
    rng = np.random.default_rng(seed)
    rows = []
    while len(rows) < n:
        base = rng.normal(size=width)
        noise = rng.choice([0.02, 0.13, 0.2])
        for _ in range(80 if rng.random() < 0.1 else rng.integers(1, 5)):
            made = base + noise * rng.normal(size=width) * (rng.random() < 0.9)
            rows.append((len(rows), [float(x) for x in made], int(rng.integers(2)) if rng.random() < 0.1 else 1))
    return rows


def by_all_pairs(rows, cosine):
    ids = [r[0] for r in rows]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    close = (unit @ unit.T >= cosine) & (label[:, None] == label)
    np.fill_diagonal(close, False)
    group = np.array(ids)
    while True:
        least = np.array([min(group[i], group[close[i]].min(initial=group[i])) for i in range(len(ids))])
        if (least == group).all():
            break
        group = least
    return {i: (int(c), int(g)) for i, c, g in zip(ids, close.sum(axis=1), group, strict=True)}


@pytest.mark.parametrize(("cell_rows", "part_rows"), [(10_000, 10_000), (10_000, 300), (60, 10_000), (60, 40)])
def test_links_equal_those_of_all_pairs(spark, cell_rows, part_rows):
    rows = made_up_vectors(1)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(df, cell_rows=cell_rows, part_rows=part_rows, recall=0.999).collect()}
    want = by_all_pairs(rows, 0.98)
    assert got.keys() == want.keys()
    if cell_rows == 10_000:
        assert got == want
    links = sum(n for n, _ in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.99 * links


def test_search_reaches_the_wanted_part_of_neighbours():
    rng = np.random.default_rng(4)
    sample = rng.normal(size=(6000, 32))
    sample /= np.linalg.norm(sample, axis=1)[:, None]
    index = MultiIndex.fit(sample[:3000], codewords=16, cosine=0.98, recall=0.95)
    here = sample[3000:]
    away = rng.normal(size=here.shape)
    away -= (away * here).sum(axis=1)[:, None] * here
    near = 0.98 * here + np.sqrt(1 - 0.98**2) * away / np.linalg.norm(away, axis=1)[:, None]
    (home, row, cell), (its, back, there) = index.visits(here), index.visits(near)
    met = home == its
    met[row[cell == its[row]]] = True
    met[back[there == home[back]]] = True
    assert met.mean() > 0.93 and len(row) < 10 * len(here)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (9, [1.0, 0.0], 1), (3, [2.0, 0.0], 1), (3, [2.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, [1.0, 0.0], None), (6, None, 1), (7, [0.0, 0.0], 1),
        (8, [nan, 1.0], 1), (10, [inf, 0.0], 1), (11, [None, 1.0], 1), (12, [], 1), (13, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.01], 1), (14, [0.0, -1e-200], 1),
        (15, [0.0, -1e200], 1),
    ]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, node string")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in near_vectors(df).collect())
    alone = [(i, 0, i, True) for i in (4, 5, 6, 7, 8, 10, 11, 12, 13)]
    assert got == sorted([(0, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (9, 3, 3, False), (14, 1, 14, True), (15, 1, 14, False), *alone])
    assert near_vectors(df.limit(0)).collect() == []


def test_vectors_are_cut_and_filled():
    got = vectors(pa.array([[3.0, 4.0], [], [0.0, 2.0, 9.0]]), 2)
    assert got.tolist() == [[0.6, 0.8], [0.0, 0.0], [0.0, 1.0]]
