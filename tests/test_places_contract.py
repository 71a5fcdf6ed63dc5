"""A place load with missing keys fails as a whole."""

import pytest

from layerwise.plans import mapfeatures as M

PLACE = "id string, names struct<primary:string>, categories struct<primary:string>, addresses array<struct<freeform:string>>, phones array<string>, socials array<string>, geometry_wkt string, year int, month int, day int"


def test_missing_ids_and_coordinates_stop_the_load(spark):
    country = spark.createDataFrame([("c", "country", "VN", "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))", 2024, 1, 1)], "id string, subtype string, country string, geometry_wkt string, year int, month int, day int")
    place = lambda i, wkt, name="n": (i, (name,), (None,), [], None, ["s", "t"], wkt, 2024, 1, 2)
    load = lambda *rows: M.land_and_stage(M.places_ingest(spark.createDataFrame(rows, PLACE), country), "places").collect()
    found = load(place("a", "POINT (1 1)"), place("a", "POINT (1 1)"), place("b", "POINT (2 1)"), place(None, "POINT (5 5)"), place(None, "POINT (1 1)", None))
    assert sorted((r.id, r.longitude, r.social_link, r.address) for r in found) == [("a", 1.0, "s", None)] * 2 + [("b", 2.0, "s", None)]
    for bad, message in ((place(None, "POINT (1 1)"), "no id"), (place("c", "POINT EMPTY"), "no coordinates")):
        with pytest.raises(Exception, match=message):
            load(place("a", "POINT (1 1)"), bad)
