"""Archives give back what was written, and say what is wrong with broken ones."""

import glob

import zstandard

from hailgrid.llm import warc

SCHEMA = "page_id long, url string, html string, record_id string"
# Made-up pages: repeats, nulls, an empty one, a url with a line break, a long one.
PAGES = [(1, "http://a.example/1", "<p>same</p>", "x"), (2, None, "<p>same</p>", "x"), (5, "http://a.example/\r\nX: 1", "<p>same</p>", None),
         (3, "http://b.example/ñ", None, None), (4, "", "", None), (7, "http://c.example", "é" * 200_000, None),
         (7, "http://c.example", "é" * 200_000, None), (None, "http://d.example", "lost", None)]


def test_round_trip(spark, tmp_path):
    warc.write_archives(spark.createDataFrame(PAGES, SCHEMA), str(tmp_path / "w"), archive_bytes=100_000)
    rows = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert [r.problem for r in rows] == [None] * 7
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows)
    assert got == [("<urn:page:1>", "revisit", "<urn:page:5>", 11), ("<urn:page:2>", "revisit", "<urn:page:5>", 11),
                   ("<urn:page:3>", "revisit", "<urn:page:4>", 0), ("<urn:page:4>", "response", None, 0),
                   ("<urn:page:5>", "response", None, 11), ("<urn:page:7>", "response", None, 400_000),
                   ("<urn:page:7>", "response", None, 400_000)]
    texts = {p[0]: (p[2] or "").encode() for p in PAGES}
    for r in rows:
        text = texts[int(r.record_id[10:-1])]
        assert r.payload_digest == warc.payload_digest(text)
        assert r.payload == (text if r.record_type == "response" else None)


def test_dictionary_frame_leads_and_other_readers_understand_the_archive(spark, tmp_path):
    pages = [(i, None, f"<html><body><h1>Title {i}</h1>" + "".join(f"<p>line {i * j}</p>" for j in range(40)), None)
             for i in range(400)]
    warc.write_archives(spark.createDataFrame(pages, SCHEMA), str(tmp_path / "w"))
    [name] = glob.glob(str(tmp_path / "w" / "part-*"))
    content = open(name, "rb").read()
    assert int.from_bytes(content[:4], "little") == warc.DICTIONARY_MAGIC
    size = int.from_bytes(content[4:8], "little")
    reader = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content[8:8 + size])) \
        .stream_reader(content[8 + size:], read_across_frames=True)
    assert reader.read().count(b"WARC/1.1\r\n") == 400
    alone = [zstandard.compress(warc.warc_record(i, None, text.encode(), None, "1970-01-01T00:00:00Z"), 6)
             for i, _, text, _ in pages]
    assert len(content) - size < sum(map(len, alone))


def test_small_payloads_may_stay_responses(spark, tmp_path):
    warc.write_archives(spark.createDataFrame(PAGES, SCHEMA), str(tmp_path / "w"), least_revisit_bytes=5)
    kinds = {r.record_id: r.record_type for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert (kinds["<urn:page:3>"], kinds["<urn:page:1>"]) == ("response", "revisit")


def test_broken_archives_are_reported():
    record = warc.warc_record(1, None, b"text", None, "2020-01-01T00:00:00Z")
    good = zstandard.compress(record)
    short = zstandard.compress(record.replace(b"Content-Length: 4", b"Content-Length: 5"))
    rows = list(warc.archive_records("a", good + short + good + good[:-3]))
    assert [r.get("problem") is None for r in rows] == [True, False, True, False]
    assert "ends inside" in rows[3]["problem"]


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "w"))
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 0
