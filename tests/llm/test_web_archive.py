"""Web archives: exact round trips, revisits and lookups through the index. All pages are made up for the test."""

import gzip
import re

from edgeforge.llm import web_archive
from edgeforge.llm.web_archive import look_up, read_archive, url_key, write_archive

SCHEMA = "page_id long, url string, html string, key string"


def test_round_trip_revisits_and_lookup(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_RECORDS", 7)
    rows = [(i, f"https://www.site{i % 9}.example.org/p{i}?q=a b%20\n", f"<p>é {i % 40}\r\n\r\nWARC/1.1</p>", "x") for i in range(100)]
    rows += [(200, None, None, None), (201, "", "", None), (202, "no address", "", None), (203, "http://EX.org", "w " * 300_000, None), (None, "http://ex.org/n", "", None)]
    pages = spark.createDataFrame(rows, SCHEMA)
    folder = str(tmp_path / "archive")
    directory = write_archive(pages, folder)
    got = {r.record_id.removeprefix("urn:page:"): r for r in read_archive(directory, folder).collect()}
    assert len(got) == len(rows)
    first = {}
    for page_id, _, html, _ in sorted(r for r in rows if r[0] is not None):
        first.setdefault(html or "", page_id)
    for page_id, url, html, _ in rows[:-1]:
        r, payload = got[str(page_id)], (html or "").encode()
        assert r.url == url and r.payload_bytes == len(payload)
        again = first[html or ""] != page_id
        assert (r.record_type, r.refers_to) == (("revisit", f"urn:page:{first[html or '']}") if again else ("response", None))
        assert r.payload == (None if again else payload)
    keys = [r[0] for r in pages.where("page_id in (3, 203)").select(url_key(pages.url)).collect()]
    assert keys[0].startswith("org,example,site3,www)/p3")
    found = read_archive(directory, folder, keys=[*keys, "zz)/none"]).collect()
    assert sorted(r.record_id for r in found) == ["urn:page:203", "urn:page:3"]
    archives = list((tmp_path / "archive").glob("*.warc.gz"))
    assert sum(gzip.open(a).read().count(b"WARC-Record-ID: ") for a in archives) == len(rows)


def test_small_payloads_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab", ""), (2, "u", "ab", ""), (2, "u", "abc", ""), (3, "u", "abc", "")], SCHEMA)
    records = read_archive(write_archive(pages, str(tmp_path), least_revisit_bytes=3), str(tmp_path), with_payload=False).collect()
    assert sorted((r.record_id[-1], r.record_type) for r in records) == [("1", "response"), ("2", "response"), ("2", "response"), ("3", "revisit")]
    assert read_archive(write_archive(pages.limit(0), str(tmp_path)), str(tmp_path)).count() == 0


def test_records_are_dated(spark, tmp_path):
    write_archive(spark.createDataFrame([(1, "http://a.example", "x", "")], SCHEMA), str(tmp_path / "dated"))
    (warc,) = (tmp_path / "dated").glob("*.warc.gz")
    assert re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", gzip.decompress(warc.read_bytes()))


def test_looking_up_many_addresses(spark, tmp_path, monkeypatch):
    """Every asked record comes once, also where one address fills many blocks and ranges."""
    monkeypatch.setattr(web_archive, "BLOCK_RECORDS", 5)
    monkeypatch.setattr(web_archive, "RANGE_BLOCKS", 3)
    urls = [f"http://s{i % 13}.example/{i % 70}" if i % 3 else "http://hot.example/" for i in range(600)]
    pages = spark.createDataFrame([(i, url, f"page {i % 400}", None) for i, url in enumerate([*urls, None, "", "é", "\U0001f600", "\uffee"])], SCHEMA)
    folder = str(tmp_path / "many")
    directory = write_archive(pages, folder)
    everything = sorted(map(tuple, read_archive(directory, folder).collect()), key=repr)
    keys = pages.select(url_key(pages.url).alias("range"))  # clashes with a helper column
    assert sorted(map(tuple, look_up(directory, folder, keys.union(keys)).collect()), key=repr) == everything
    some = pages.where("page_id % 50 = 3 or url like '%hot%'")
    asked = {r[0] for r in some.select("url").collect()}
    found = look_up(directory, folder, some.select(url_key(some.url)).union(spark.sql("select 'zz)/none' union all select null"))).collect()
    assert sorted(int(r.record_id.split(":")[-1]) for r in found) == [r.page_id for r in pages.orderBy("page_id").collect() if r.url in asked]
    assert look_up(directory, folder, keys.limit(0)).count() == 0
    assert look_up(write_archive(pages.limit(0), folder), folder, keys).count() == 0
