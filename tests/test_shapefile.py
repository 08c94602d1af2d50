"""Bulk boundary-file reading: holes, several parts, null shapes, deleted rows, non-ASCII names."""

from __future__ import annotations

import tempfile

import pytest

from hailgrid.sources.shapefile import polygon_parts, scan_boundary_sets, scan_tract_boundary_files, srid_from_prj
from tests.boundary_files import write_set

FIELDS = [("STATEFP", "C"), ("COUNTYFP", "C"), ("TRACTCE", "C"), ("GEOID", "C"), ("NAME", "C"),
          ("ALAND", "N"), ("AWATER", "N"), ("INTPTLON", "C")]


def _row(geoid, name, aland):
    return {"STATEFP": geoid[:2], "COUNTYFP": geoid[2:5], "TRACTCE": geoid[5:], "GEOID": geoid,
            "NAME": name, "ALAND": aland, "AWATER": 0, "INTPTLON": "-097.5000000"}


def test_two_sets_decode_into_tract_rows(spark):
    folder = tempfile.mkdtemp(prefix="hailgrid-boundaries-")
    # Tract codes and names are made up for the test; one name is non-ASCII on purpose.
    square = [[0, 0], [0, 4], [4, 4], [4, 0], [0, 0]]
    hole = [[1, 1], [3, 1], [3, 3], [1, 3], [1, 1]]
    rows = [_row("20001000100", "Tract 1", 3_000_000), _row("20001000200", "Zürich Süd", 5),
            _row("20001000300", "gone", 1), _row("20001000400", "no shape", 7)]
    shapes = [[[square, hole]], [[[[5, 0], [6, 0], [6, 1], [5, 0]]], [[[7, 0], [8, 0], [8, 1], [7, 0]]]],
              [[square]], None]
    write_set(folder + "/ks", "tl_2024_20_tract", FIELDS, rows, shapes, deleted=frozenset({2}))
    write_set(folder + "/ia", "tl_2024_19_tract", FIELDS, [_row("19001000100", "Iowa 1", 9)],
              [[[square]]], encoding="latin-1")
    got = {r["GEOID"]: r for r in scan_boundary_sets(spark, folder).collect()}
    assert sorted(got) == ["19001000100", "20001000100", "20001000200", "20001000400"]
    t1 = got["20001000100"]
    assert len(t1["geometry"]) == 1 and len(t1["geometry"][0]) == 2
    assert t1["ALAND"] == 3_000_000 and t1["srid"] == 4269
    assert len(got["20001000200"]["geometry"]) == 2
    assert got["20001000200"]["NAME"] == "Zürich Süd"
    assert got["20001000400"]["geometry"] is None
    assert got["19001000100"]["STATEFP"] == "19"


def test_hole_before_its_shell_goes_to_the_shell_around_it():
    near = [[0, 0], [0, 4], [4, 4], [4, 0], [0, 0]]
    far = [[10, 0], [10, 4], [14, 4], [14, 0], [10, 0]]
    hole = [[11, 1], [12, 1], [12, 2], [11, 1]]
    assert polygon_parts([hole, near, far]) == [[near], [far, hole]]


def test_projected_coordinates_have_no_srid():
    degrees = 'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984"]]'
    assert srid_from_prj(degrees) == 4326
    assert srid_from_prj(f'PROJCS["WGS_1984_Web_Mercator",{degrees}]') is None


def test_set_without_a_required_field_fails_by_name(spark):
    folder = tempfile.mkdtemp(prefix="hailgrid-boundaries-")
    write_set(folder, "tl_short", [("GEOID", "C")], [{"GEOID": "20001000100"}], [None])
    with pytest.raises(Exception, match="tl_short is missing required fields: STATEFP"):
        scan_boundary_sets(spark, folder).collect()


def test_landed_sets_give_tracts_with_closed_rings(spark, data_root):
    rows = scan_tract_boundary_files(spark, f"{data_root}/sf0.001").collect()
    assert rows and {r.srid for r in rows} <= {4269, 4326, None}
    assert all(len(r.GEOID) == 11 and r.GEOID.startswith(r.STATEFP + r.COUNTYFP) for r in rows)
    assert all(ring[0] == ring[-1] for r in rows for part in r.geometry or [] for ring in part)
