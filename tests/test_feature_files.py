"""GeoJSON documents written by other tools: many lines, any member order, plain polygons, missing values."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import types as T

from hailgrid.sources.geojson import (
    _top_level_parts, import_feature_collections, point_geometry, read_feature_collections, write_feature_collections,
)

PROPERTIES = T.StructType([T.StructField("GEOID", T.StringType()), T.StructField("risk", T.DoubleType())])
# Made up for the test.
DOCUMENT = """{
  "features": [
    {"geometry": {"coordinates": [[[0, 0], [0, 1.5],
                                   [1, 1], [0, 0]]], "type": "Polygon"},
     "type": "Feature",
     "properties": {"risk": 2.5, "GEOID": "20001000100"}},
    {"type": "Feature", "properties": {"GEOID": "20001000200"}, "geometry": null}
  ],
  "crs": {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::4269"}},
  "type": "FeatureCollection"
}
"""


def test_document_over_many_lines_gives_all_features(spark, tmp_path):
    (tmp_path / "ks.geojson").write_text(DOCUMENT)
    rows = sorted(import_feature_collections(spark, str(tmp_path), PROPERTIES).collect())
    assert [(r.GEOID, r.risk, r.geometry, r.srid) for r in rows] == [
        ("20001000100", 2.5, [[[[0.0, 0.0], [0.0, 1.5], [1.0, 1.0], [0.0, 0.0]]]], 4269), ("20001000200", None, None, 4269)]


@pytest.mark.parametrize("text", ['{"type": "Feature", "properties": {}}', "no JSON", ""])
def test_file_without_a_collection_is_an_error(spark, tmp_path, text):
    (tmp_path / "other.geojson").write_text(text)
    with pytest.raises(Exception, match="no FeatureCollection in .*other.geojson"):
        import_feature_collections(spark, str(tmp_path), PROPERTIES).collect()


def test_rows_of_features_do_not_hold_their_document(spark, tmp_path):
    (tmp_path / "ks.geojson").write_text(DOCUMENT)
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved" / "ks.txt").write_text(" ".join(DOCUMENT.split()))
    for features, beside in ((import_feature_collections(spark, str(tmp_path), PROPERTIES), "srid"),
                             (read_feature_collections(spark, str(tmp_path / "saved")), "collection_name")):
        plan = features._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("from_json(StructField(") == 1
        assert re.search(r"Generate posexplode\(features#\d+\), \[" + beside + r"#\d+\]", plan)


def test_document_is_cut_into_its_features(spark, tmp_path):
    """No part holds more than one feature, whatever stands in strings, other members and other lists."""
    # Made up for the test.
    names = ['plain', 'a } b { c', '"}, {"', 'ends with \\', '], "features": [', 'ü\n}']
    features = [{"type": "Feature", "id": {"n": [{}]}, "properties": {"GEOID": n, "risk": i, "more": {"GEOID": "x"}},
                 "geometry": {"type": "Point", "coordinates": [i, 0.5]}} for i, n in enumerate(names)]
    links = [{"properties": {"GEOID": "no feature"}}] * 2
    documents = [{"links": links, "type": "FeatureCollection", "features": features, "bbox": [0, 1], "more": [links, links]},
                 {"features": features, "links": links, "name": "} [", "type": "FeatureCollection"},
                 {"type": "FeatureCollection", "links": links, "features": []}]
    for i, document in enumerate(documents):
        (tmp_path / f"{i}.geojson").write_text(json.dumps(document, indent=i or None, ensure_ascii=i == 0))
    rows = import_feature_collections(spark, str(tmp_path), PROPERTIES).collect()
    assert sorted((r.GEOID, r.risk, r.lon, r.srid) for r in rows) == sorted((n, i, i, 4326) for i, n in enumerate(names) for _ in range(2))
    assert max(r.text.count('"Feature"') for r in _top_level_parts(spark, str(tmp_path)).collect()) == 1


def test_document_that_breaks_off_is_an_error(spark, tmp_path):
    (tmp_path / "cut.geojson").write_text('{"type": "FeatureCollection", "features": [{"properties": {}, "geometry": null}, {"prop')
    with pytest.raises(ValueError, match="no FeatureCollection in .*cut.geojson"):
        import_feature_collections(spark, str(tmp_path), PROPERTIES)


def test_long_features_share_no_shard(spark, tmp_path):
    notes = spark.range(6).selectExpr("id", "0D AS Lon", "0D AS Lat", "repeat('x', 1500000) AS note")
    write_feature_collections(notes, str(tmp_path / "notes"), point_geometry(), ["id", "note"], "notes")
    lines = spark.read.text(str(tmp_path / "notes"))
    assert lines.count() > 1 and read_feature_collections(spark, str(tmp_path / "notes")).count() == 6
