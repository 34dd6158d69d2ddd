"""The cells that zones are cut into, against the plain polygon test. All zones are made up for the test."""

import math
import random

from pyspark.sql import functions as F

from contrail.functions.geometry import point_in_ring
from contrail.operators.geofence import zone_cover, zones_containing

ZONES = "zone_code string, vertices array<struct<lat: double, lon: double>>"


def circle(lat, lon, radius, n, wobble=0.0):
    turn = [2 * math.pi * k / n for k in range(n)]
    return [(lat + radius * (1 + wobble * (k % 2)) * math.sin(t), lon + radius * (1 + wobble * (k % 2)) * math.cos(t)) for k, t in enumerate(turn)]


def test_same_zones_as_the_plain_test(spark):
    rng = random.Random(5)
    shapes = {
        "box": [(10.0, 20.0), (10.0, 23.0), (13.0, 23.0), (13.0, 20.0)],
        "star": circle(11.0, 21.0, 1.3, 40, wobble=0.7),
        "tiny": [(10.5, 20.5), (10.5, 20.51), (10.51, 20.5)],
        "bow": [(9.0, 19.0), (12.0, 22.0), (12.0, 19.0), (9.0, 22.0)],
        "wide": circle(12.0, 22.0, 6.0, 7),
        "south": [(-1.0, -1.0), (1.0, -1.0), (1.0, 1.0), (-1.0, 1.0), (-1.0, -1.0)],
    }
    zones = spark.createDataFrame(list(shapes.items()) + [("none", None), ("line", [(1.0, 1.0), (2.0, 2.0)])], ZONES)
    points = [(rng.uniform(5, 19), rng.uniform(15, 29)) for _ in range(6000)]
    points += [(round(a, 1), round(b, 1)) for a, b in points[:3000]] + [v for s in shapes.values() for v in s]
    points += [(rng.uniform(10.49, 10.52), rng.uniform(20.49, 20.52)) for _ in range(500)] + [(0.0, 0.0), (-1.0, 0.5), (None, 1.0), (math.nan, 1.0), (1.0, math.nan)]
    rows = spark.createDataFrame([(k, *p) for k, p in enumerate(points)], "edges long, latitude double, longitude double")
    got = zones_containing(rows, zones)
    assert got.columns == ["edges", "latitude", "longitude", "zone_code"]
    rings = spark.createDataFrame([(z, s[:-1] if s[0] == s[-1] else s) for z, s in shapes.items()], ZONES)
    want = rows.crossJoin(F.broadcast(rings)).where(point_in_ring("longitude", "latitude", "vertices"))
    found = sorted((r[0], r[3]) for r in got.collect())
    assert found == sorted((r[0], r[3]) for r in want.collect()) and len(found) > 5000


def test_size_follows_vertices_and_not_vertices_times_cells(spark):
    size = {}
    for n in (2000, 8000):
        zones = spark.createDataFrame([("z", circle(20.0, 40.0, 9.0, n))], ZONES)
        cells, edges = zone_cover(zones).agg(F.count("*"), F.sum(F.size("edges"))).first()
        size[n] = cells, edges
        assert edges < 1.5 * n + 2 * cells
    assert size[8000][0] <= 1.1 * size[2000][0]
