import numpy as np
import pandas as pd
import pytest

from vendra.operators import nearest


def by_all_sites(points, sites):
    """Distance to, and least id of, the nearest site by the full table."""
    phi, lam = np.radians(points[["latitude", "longitude"]].to_numpy().T)
    phi2, lam2 = np.radians(sites[["latitude", "longitude"]].to_numpy().T)
    cosine = np.cos(phi)[:, None] * np.cos(phi2) * np.cos(lam2 - lam[:, None]) + np.sin(phi)[:, None] * np.sin(phi2)
    return cosine.argmax(1), cosine


@pytest.mark.parametrize("n", [12, 10_500])
def test_nearest_equals_all_distances(spark, n):
    rng = np.random.default_rng(n)
    sites = pd.DataFrame({"id": np.arange(n), "latitude": rng.uniform(-90, 90, n), "longitude": rng.uniform(-180, 180, n), "name": "s"})
    points = pd.DataFrame({"p": np.arange(300), "latitude": rng.uniform(-90, 90, 300), "longitude": rng.uniform(-180, 180, 300)})
    edges = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (89.9, 179.9)]
    points.loc[:4, ["latitude", "longitude"]] = edges
    _, cosine = by_all_sites(points, sites)
    got = nearest.nearest_sites(spark.createDataFrame(points), spark.createDataFrame(sites), "id", carry=["name"]).toPandas()
    assert len(got) == 300
    for r in got.itertuples():
        assert cosine[r.p][r.nearest["id"]] == pytest.approx(cosine[r.p].max(), abs=1e-12)


def test_ties_go_to_the_smaller_id_both_ways(spark, monkeypatch):
    sites = spark.createDataFrame([(5, 10.0, 10.0), (3, 10.0, 10.0), (1, None, 10.0), (2, 60.0, 60.0)], "id long, latitude double, longitude double")
    points = spark.createDataFrame([(1, 11.0, 10.0), (2, None, 1.0)], "p long, latitude double, longitude double")
    for limit in (200, 1):
        monkeypatch.setattr(nearest, "IN_PLAN", limit)
        got = {r.p: r.nearest and r.nearest.id for r in nearest.nearest_sites(points, sites, "id").collect()}
        assert got == {1: 3, 2: None}
    assert nearest.nearest_sites(points, sites.limit(0), "id").where("nearest is not null").count() == 0
