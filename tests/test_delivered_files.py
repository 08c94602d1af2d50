"""Landed files as table rows against the standard CSV reader, and saved tables without rows."""

import csv
import io
import os

import pytest

from hailgrid.plans import outputs
from hailgrid.sources import csv_files
from hailgrid.sources.sinks import read_parquet, write_partitions
from hailgrid.sources.tables import read_table
from tests.conftest import tables_dir


def plain_rows(path, content):
    records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    for r in records[2 if content.startswith("Raw ") else 1:]:
        size, lat, lon = (float(v) if v else None for v in (r[1], r[5], r[6]))
        yield (path.split("/")[3], r[0] or None, None if size is None else int(size), r[2] or None, r[3] or None, r[4] or None,
               lat, lon, r[7] or None)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_files_equal_the_standard_reader(spark, data_root, name):
    folder = tables_dir(data_root, name)
    files = spark.read.parquet(f"{folder}/report_csv_files.parquet").collect()
    want = sorted((row for f in files for row in plain_rows(f.path, f.content)), key=repr)
    got = csv_files.scan_report_csv_files(spark, folder).drop("file_id", "feed", "landed", "layout", "report_day").collect()
    assert sorted(map(tuple, got), key=repr) == want


def test_a_saved_table_without_rows_keeps_its_columns(spark, tmp_path):
    df = spark.createDataFrame([], "day date, code string, n long")
    write_partitions(df, str(tmp_path / "t"), ["day"])
    assert read_parquet(spark, str(tmp_path / "t")).select("day", "code", "n").collect() == []


def test_a_day_without_covered_reports(spark, data_root, tmp_path):
    folder, out = tables_dir(data_root, "sf0.001"), str(tmp_path / "out")
    day = "1999-01-01"
    outputs.run_per_state(spark, folder, out, day)
    assert outputs.reload_covered_reports(spark, folder, out, day).count() == 0
    assert outputs.reload_scored_with_income(spark, folder, out, day).count() > 0
    with pytest.raises(FileNotFoundError):
        outputs.reload_scored_with_income(spark, folder, out, day, states=["99"])
    with pytest.raises(FileNotFoundError):
        outputs.reload_covered_reports(spark, folder, out, day, states=["99"])


def test_a_missing_column_is_an_error(spark, data_root, tmp_path):
    folder = tables_dir(data_root, "sf0.001")
    spark.read.parquet(f"{folder}/ownership.parquet").drop("households_with_3_vehicles").write.parquet(str(tmp_path / "ownership.parquet"))
    with pytest.raises(ValueError, match="ownership.*households_with_3_vehicles"):
        read_table(spark, str(tmp_path), "ownership")
