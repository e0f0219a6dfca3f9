"""Nearest site for every point (users to distribution centres).

A few sites become one literal array that every point scores in place: no
shuffle and no join. With more sites the globe is cut into cells. For each cell
that holds points, the sites that can be nearest to any place in it are listed:
those no further from its centre than the closest site plus the cell's width.
Points then meet only their cell's list. Both ways give the same answer; equal
distances go to the smaller site id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra.functions.columns import distance_km

#: Up to so many sites travel in the plan itself.
IN_PLAN = 200

CELL_DEGREES = 5
#: More than the length of a cell's diagonal, which no place in it exceeds from its centre twice.
CELL_WIDTH_KM = CELL_DEGREES * 160.0


def nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    site_id: str,
    lat: str = "latitude",
    lon: str = "longitude",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``nearest`` to every point: a struct of ``distance`` in km, ``id`` and the ``carry`` columns of its closest site.

    ``lat`` and ``lon`` name the coordinates in both tables. Sites without
    coordinates are ignored; ``nearest`` is NULL for points without them, and
    for all points when there is no site.
    """
    place = [F.col(c).cast("double").alias(name) for c, name in ((lat, "lat"), (lon, "lon"))]
    located = sites.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    located = located.select(F.struct(F.col(site_id).alias("id"), *place, *carry).alias("site"))
    few = located.limit(IN_PLAN + 1).collect()
    if len(few) <= IN_PLAN:
        kind = located.schema["site"].dataType
        array = F.array(*[_literal(r.site, kind) for r in few]) if few else F.array().cast(f"array<{kind.simpleString()}>")
        return points.withColumn("nearest", _closest(array, lat, lon, carry))
    cell = F.struct(*(F.floor(F.col(c).cast("double") / CELL_DEGREES).alias(c) for c in (lat, lon)))
    placed = points.withColumn("_cell", F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(), cell))
    lists = _lists(placed.where("_cell is not null").select("_cell").distinct(), located, lat, lon)
    met = placed.join(lists, "_cell", "left")
    return met.withColumn("nearest", _closest(F.col("_sites"), lat, lon, carry)).drop("_cell", "_sites")


def _literal(row, kind) -> Column:
    return F.struct(*[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in kind.fields])


def _closest(sites: Column, lat: str, lon: str, carry: Sequence[str]) -> Column:
    def scored(s: Column) -> Column:
        far = distance_km(F.col(lon), F.col(lat), s["lon"], s["lat"])
        return F.struct(far.alias("distance"), s["id"].alias("id"), *[s[c].alias(c) for c in carry])

    return F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(), F.array_min(F.transform(sites, scored)))


def _lists(cells: DataFrame, located: DataFrame, lat: str, lon: str) -> DataFrame:
    """Per cell, the sites that may be nearest to a place in it. The globe has a fixed number of cells."""
    every = cells.agg(F.collect_list("_cell").alias("c")).scalar()
    middle = lambda c: (F.col(f"_cell.{c}") + 0.5) * CELL_DEGREES
    away = located.select("site", F.explode(every).alias("_cell"))
    away = away.withColumn("far", distance_km(middle(lon), middle(lat), F.col("site.lon"), F.col("site.lat")))
    least = away.groupBy("_cell").agg((F.min("far") + CELL_WIDTH_KM).alias("reach"))
    return away.join(least, "_cell").where("far <= reach").groupBy("_cell").agg(F.collect_list("site").alias("_sites"))
