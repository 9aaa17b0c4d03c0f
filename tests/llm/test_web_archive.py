"""Web archive round trip, and reading by other means."""

import io

import zstandard

from farelens.llm import warc


def test_round_trip_with_revisits(spark, tmp_path):
    html = ["<p>one</p>", None, "", "<p>one</p>", "é\r\n\r\nx", "<p>one</p>", "y" * 300_000]
    rows = [(i, None if i == 2 else f"http://a/{i}?q=a b\r\nX: 1", h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    warc.write_archive(pages.repartition(2), path, frame_bytes=100, bundle_bytes=1000)
    got = {int(r["page"]): r for r in warc.read_archive(spark, path).collect()}
    last = {h or "": i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        data, first = (h or "").encode(), last[h or ""]
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), warc.payload_digest(data))
        assert got[i]["refers_to"] == (None if first == i else str(first))
        assert got[i]["payload"] == (data if first == i else None)
    assert got[2]["url"] is None and got[0]["url"] == "http://a/0?q=a%20b%0D%0AX:%201"


def test_bundles_are_plain_zstandard_and_seekable(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"page {i} " * 40) for i in range(50)], "page_id long, url string, html string")
    path = tmp_path / "archive"
    warc.write_archive(pages.coalesce(1), str(path), frame_bytes=2000)
    (file,) = path.glob("part-*")
    bundle = file.read_bytes()
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(bundle), read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == 50 and len(warc.seek_table(bundle)) > 5
    assert warc.read_record(bundle, warc.ID.format(31)) in whole
    assert b"page 31 " in warc.read_record(bundle, warc.ID.format(31))
