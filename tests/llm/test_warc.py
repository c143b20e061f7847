"""Archives read back as written, whatever the payloads contain."""

import hashlib
from pathlib import Path

import pytest

from tidemark.llm import warc as W


@pytest.fixture
def pages():
    # Made-up pages, some of which hold whole records or version lines of their own.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rows = [(i, f"http://a.example/{i}", f"<p>{i}</p>" * (i * 7 % 90)) for i in range(60)]
    rows += [(100, None, fake * 40), (101, "u\r\nX: y", fake), (102, "u", "WARC/1.1\r\n" * 300), (103, "", None), (104, "u", "é" * 90_000)]
    return rows + [(200 + i, "same", "copy " * 250) for i in range(5)] + [(210 + i, "small", "copy") for i in range(3)]


@pytest.mark.parametrize("range_bytes", [1000, 10_000, W.RANGE_BYTES])
def test_round_trip(spark, scratch, pages, range_bytes):
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    W.write_archives(frame, f"{scratch}/warc")
    got = {int(r.record_id[10:-1]): r for r in W.read_archives(spark, f"{scratch}/warc", range_bytes).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        body, r = (html or "").encode(), got[page]
        assert (r.payload_length, r.payload_digest) == (len(body), "sha1:" + hashlib.sha1(body).hexdigest())
        if 200 <= page < 204:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "<urn:page:204>", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, body)


def test_headers_of_any_length(spark, scratch):
    rows = [(i, "http://a.example/" + "x" * (5_000_000 if i == 4 else 9), f"<p>{i}</p>") for i in range(10)]
    W.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{scratch}/warc")
    for range_bytes in (100_000, W.RANGE_BYTES):
        got = {r.record_id: len(r.target_uri) for r in W.read_archives(spark, f"{scratch}/warc", range_bytes).collect()}
        assert got == {f"<urn:page:{i}>": len(url) for i, url, _ in rows}


def record(version, body):
    return b"WARC/%s\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (version, len(body), body)


def test_older_versions(spark, scratch):
    Path(scratch, "old.warc").write_bytes(record(b"1.0", b"one") + record(b"1.1", b"WARC/1.0\r\n") + record(b"1.0", b""))
    assert sorted(bytes(r.payload) for r in W.read_archives(spark, scratch, 50).collect()) == [b"", b"WARC/1.0\r\n", b"one"]


@pytest.mark.parametrize("damaged", [b"junk\r\n" + record(b"1.1", b"two"), record(b"1.1", b"two")[:-8], b"WARC/1.1\r\nno colon\r\n\r\n"])
def test_damage_is_named(spark, scratch, damaged):
    first = record(b"1.1", b"one" * 30)
    Path(scratch, "bad.warc").write_bytes(first + damaged)
    for range_bytes in (40, W.RANGE_BYTES):
        with pytest.raises(Exception, match=rf"bad\.warc: no whole WARC record at offset {len(first)}"):
            W.read_archives(spark, scratch, range_bytes).collect()


def test_no_pages(spark, scratch):
    W.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/warc")
    assert W.read_archives(spark, f"{scratch}/warc").count() == 0
