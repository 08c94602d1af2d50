"""Delivered CSV files: both report layouts, empty days, undated names, attribute files."""

from __future__ import annotations

import os
import tempfile

import pytest

from hailgrid.functions.columns import align_srid, null_infinities
from hailgrid.sources.csv_files import (
    parse_report_files, landed_report_files, scan_income, scan_ownership, scan_raw_report_csv, scan_report_csv,
)
from hailgrid.sources.tables import BUCKET_COLUMNS

HEADER = "Time,Size,Location,County,State,Lat,Lon,Comments\n"
RAW_HEADER = "Time,Size(1/100in.),Location,County,State,LAT,LON,Remarks\n"


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture(scope="module")
def landing():
    folder = tempfile.mkdtemp(prefix="hailgrid-csv-")
    # Invented report lines, made up for the test.
    _write(folder, "2026-06-14.csv", HEADER + '0915,100,3 N Town,Cnty,KS,38.5,-97.5,"pea, then quarter"\n'
                                              "915,125,3 N Town,Cnty,KS,38.5,-97.5,\n"
                                              '1200,,Town,Cnty,KS,,-97.5,"two\nlines"\n')
    _write(folder, "2026-06-15.csv", HEADER)
    _write(folder, "today_filtered_hail (1).csv", HEADER + "1300,100,Town,Cnty,KS,39,-97.5,x\n")
    raw = tempfile.mkdtemp(prefix="hailgrid-raw-")
    _write(raw, "2026-06-16.csv", "Raw Hail LSR for 260616 12Z to 11:59Z the next day\n" + RAW_HEADER
           + "0005,175,Town,Cnty,NE,41.2,-100.1,Remark\n" + "UNK,100,Town,Cnty,NE,41.2,-100.1,bad time\n")
    return folder, raw


def test_plain_layout_keeps_text_times_and_quoted_fields(spark, landing):
    folder, _ = landing
    rows = scan_report_csv(spark, folder).orderBy("file_name", "Time").collect()
    dated = [r for r in rows if r["report_day"] is not None]
    assert [(r["Time"], r["Size"], r["Lat"]) for r in dated] == [("0915", 100, 38.5), ("1200", None, None),
                                                                 ("915", 125, 38.5)]
    assert dated[0]["Comments"] == "pea, then quarter" and dated[1]["Comments"] == "two\nlines"
    undated = [r for r in rows if r["report_day"] is None]
    assert [r["file_name"] for r in undated] == ["today_filtered_hail (1).csv"]


def test_landed_listing_shows_header_only_days(spark, landing):
    folder, _ = landing
    files = {r["file_name"]: r for r in landed_report_files(spark, folder).collect()}
    assert set(files) == {"2026-06-14.csv", "2026-06-15.csv", "today_filtered_hail (1).csv"}
    assert str(files["2026-06-15.csv"]["report_day"]) == "2026-06-15"
    assert files["today_filtered_hail (1).csv"]["report_day"] is None


def test_raw_layout_is_read_by_position(spark, landing):
    _, raw = landing
    rows = scan_raw_report_csv(spark, raw).collect()
    assert [(r["Time"], r["Size"], r["Lat"], r["Lon"], r["Comments"], str(r["report_day"])) for r in rows] == \
        [("0005", 175, 41.2, -100.1, "Remark", "2026-06-16")]


def test_ownership_files_are_padded_and_checked_per_state(spark):
    folder = tempfile.mkdtemp(prefix="hailgrid-own-")
    cols = ["tract_geoid", *BUCKET_COLUMNS]
    _write(folder, "ks.csv", ",".join(reversed(cols)) + "\n" + ",".join(["1"] * 8 + ["20001000100"]) + "\n")
    _write(folder, "ia.csv", ",".join(cols) + "\n" + ",".join(["9001000100"] + ["2"] * 8) + "\n")
    own = scan_ownership(spark, {"KS": os.path.join(folder, "ks.csv"), "IA": os.path.join(folder, "ia.csv")})
    got = sorted((r["tract_geoid"], r["households_with_1_vehicle"]) for r in own.collect())
    assert got == [("09001000100", 2), ("20001000100", 1)]
    _write(folder, "ne.csv", ",".join(cols[:-1]) + "\n" + ",".join(["31001000100"] + ["1"] * 7) + "\n")
    with pytest.raises(ValueError, match="state NE"):
        scan_ownership(spark, {"NE": os.path.join(folder, "ne.csv")})


def test_income_codes_are_repadded_never_truncated(spark):
    folder = tempfile.mkdtemp(prefix="hailgrid-inc-")
    _write(folder, "income.csv", "state,county,tract_geoid,per_capita_income,median_income,total_population\n"
                                 "20,7,20007000100,100.5,-666666666,12\n20,1234,20001000100,,,\n")
    got = sorted((r["state"], r["county"], r["median_income"], r["total_population"])
                 for r in scan_income(spark, os.path.join(folder, "income.csv")).collect())
    assert got == [("20", "007", -666666666.0, 12), ("20", "1234", None, None)]


def test_srid_alignment_and_infinities(spark):
    df = spark.createDataFrame([(4326, float("inf")), (4269, 1.0)], "srid int, x double")
    assert [r[0] for r in df.select(align_srid("srid", 4269)).collect()] == [4269, 4269]
    with pytest.raises(Exception):
        spark.createDataFrame([(3857,)], "srid int").select(align_srid("srid", 4269)).collect()
    assert [r["x"] for r in null_infinities(df).collect()] == [None, 1.0]


def test_quotes_inside_fields_are_characters(spark):
    # A made-up delivery: inch marks, a quoted field with a line break and doubled quotes, and a quote that never closes.
    header = "Time,Size,Location,County,State,Lat,Lon,Comments"
    lines = ['1200,150,Town,Marwick,KS,39.1,-95.2,1.5" hail', '1205,100,"A, B",Marwick,KS,39.1,-95.2,"say ""2"" \nlines"',
             '1210,100,5" N,Marwick,KS,39.1,-95.2,', '1215,100,C,Marwick,KS,39.1,-95.2,"open']
    text = "\r\n".join([header, *lines])
    files = spark.createDataFrame([(1, "hail_reports/KAAA/20270602T130000/2027-06-01.csv", text)], "file_id long, path string, content string")
    got = sorted((r.Time, r.Location, r.Comments) for r in parse_report_files(files).collect())
    assert got[:3] == [("1200", "Town", '1.5" hail'), ("1205", "A, B", 'say "2" \nlines'), ("1210", '5" N', None)]
    assert (len(got), got[3][:2]) == (4, ("1215", "C"))
