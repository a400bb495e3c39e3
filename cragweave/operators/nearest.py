"""The nearest places of every place on the globe, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cragweave.sources.tables import materialize

EARTH_KM = 6371.0
CELL_POINTS = 100
# Cell widths in km: the largest spans the globe, each further one is a quarter of the one before.
WIDTHS = [2 * EARTH_KM / 4 ** i for i in range(10)]


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere between points in degrees, to six decimals."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return F.round(2 * EARTH_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0))), 6)


def _cell(width: float) -> list[Column]:
    return [F.floor(F.col(axis) / width).alias(f"c{axis}") for axis in "xyz"]


def _first_cells(points: DataFrame) -> int:
    """Index of the widest cells that hold at most ``CELL_POINTS`` points each, else of the narrowest."""
    levels = F.array(*[F.struct(F.lit(i).alias("i"), *_cell(w)) for i, w in enumerate(WIDTHS)])
    fits = (points.select(F.explode(levels).alias("c")).groupBy("c").count()
            .groupBy("c.i").agg(F.max("count").alias("n")).filter(F.col("n") <= CELL_POINTS))
    widest = fits.agg(F.min("i")).first()[0]
    return len(WIDTHS) - 1 if widest is None else widest


def nearest_places(places: DataFrame, k: int = 10) -> DataFrame:
    """``(id, rank, near_id, near_name, km)``: the ``k`` nearest others of each of
    ``places (id, name, lat, lon)``, ties by id.

    Places at one point are searched once, and of each point only the first
    k + 1 ids can be among anyone's nearest.  Points are searched in cubic
    cells around the globe, so neither the poles nor the 180th meridian are
    special.  A point whose neighbouring cells hold k + 1 places within one
    cell width is answered; the others go on with cells four times as wide.
    These have few neighbours, so there are few of them around any full cell.
    """
    at_point = Window.partitionBy("lat", "lon").orderBy("id")
    lat, lon = F.radians("lat"), F.radians("lon")
    points = materialize(
        places.withColumn("_rn", F.row_number().over(at_point)).filter(F.col("_rn") <= k + 1)
        .groupBy("lat", "lon").agg(F.sort_array(F.collect_list(F.struct("id", "name"))).alias("who"))
        .withColumns({"x": EARTH_KM * F.cos(lat) * F.cos(lon), "y": EARTH_KM * F.cos(lat) * F.sin(lon),
                      "z": EARTH_KM * F.sin(lat)}))
    todo, answers = points, []
    for width in WIDTHS[_first_cells(points)::-1]:
        near = _within_cells(todo, points, width, k)
        reach = 2 * EARTH_KM * F.sin(F.try_element_at("near", F.lit(k + 1))["km"] / (2 * EARTH_KM))
        done = F.lit(True) if width == WIDTHS[0] else F.coalesce(reach + 1e-5 < width, F.lit(False))
        near = materialize(near.withColumn("done", done))
        answers.append(near.filter("done").select("lat", "lon", "near"))
        todo = points.join(near.filter("not done").select("lat", "lon"), ["lat", "lon"], "left_semi")
        if todo.isEmpty():
            break
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    others = F.slice(F.filter("near", lambda p: p["id"] != F.col("id")), 1, k)
    return (places.join(found, ["lat", "lon"]).select("id", F.posexplode(others).alias("pos", "p"))
            .select("id", (F.col("pos") + 1).alias("rank"), F.col("p.id").alias("near_id"),
                    F.col("p.name").alias("near_name"), F.col("p.km").alias("km")))


def _within_cells(todo: DataFrame, points: DataFrame, width: float, k: int) -> DataFrame:
    """``(lat, lon, near)``: the first k + 1 places in the cell of each point of ``todo`` and those around it."""
    around = todo.select(F.col("lat").alias("qlat"), F.col("lon").alias("qlon"), *_cell(width))
    for axis in "xyz":
        c = F.col(f"c{axis}")
        around = around.withColumn(f"c{axis}", F.explode(F.array(c - 1, c, c + 1)))
    pairs = (around.join(points.select("lat", "lon", "who", *_cell(width)), ["cx", "cy", "cz"])
             .select("qlat", "qlon", "who", great_circle_km(*map(F.col, ["qlat", "qlon", "lat", "lon"])).alias("km")))
    first = Window.partitionBy("qlat", "qlon").orderBy("km", F.col("who")[0]["id"])
    placed = F.transform("who", lambda w: F.struct(F.col("km").alias("km"), w["id"].alias("id"), w["name"].alias("name")))
    return (pairs.withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") <= k + 1)
            .groupBy(F.col("qlat").alias("lat"), F.col("qlon").alias("lon"))
            .agg(F.slice(F.sort_array(F.flatten(F.collect_list(placed))), 1, k + 1).alias("near")))
