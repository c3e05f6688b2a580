"""Tests for WARC parsing and revisit resolution. All crawl records are synthetic."""

import gzip
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from foldspar.llm import revisits
from foldspar.llm.jobs import crawl_revisits
from foldspar.llm.revisits import as_of_self_join, resolve_revisits
from foldspar.llm.warc import canonical_url, parse_records, read_warc
from foldspar.runtime import settings
from tests.helpers import assert_same_rows

DIGEST_HEADER_PREFIX = "WARC-Payload-Digest: sha1:"
PROFILE_HEADER_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"


def record(record_type, record_id, url, day, http_lines, body=b"", warc=()):
    block = (
        "\r\n".join([*http_lines, "", ""]).encode("latin-1") + body
        if http_lines
        else body
    )
    fields = [f"WARC-Type: {record_type}", f"WARC-Record-ID: {record_id}", *warc]
    fields += [f"WARC-Target-URI: {url}"] if url else []
    fields += [f"WARC-Date: 2024-01-{day}T00:00:00Z", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block


def response(record_id, url, day, *headers, status=200, warc=()):
    http_lines = [f"HTTP/1.1 {status} OK", *headers]
    return record(
        "response",
        record_id,
        url,
        day,
        http_lines,
        b"\xff\r\n\r\n" + record_id.encode(),
        warc,
    )


def revisit(record_id, url, day, *headers, profile="server-not-modified", warc=()):
    http_lines = ["HTTP/1.1 304 Not Modified", *headers] if headers else []
    return record(
        "revisit",
        record_id,
        url,
        day,
        http_lines,
        warc=[PROFILE_HEADER_PREFIX + profile, *warc],
    )


@pytest.fixture
def resolve(table):
    def parse_and_resolve(records):
        raw_df = table(
            "record binary, payload int, id int", [(r, 0, 0) for r in records]
        )
        return resolve_revisits(parse_records(raw_df))

    return parse_and_resolve


def test_canonicalises_urls(table):
    expected_by_url = {
        "HTTPS://user@WWW.Example.org:443/A?b=2&utm_source=x&a=1#top": "example.org/A?a=1&b=2",
        "<http://example.org>": "example.org/",
        "http://example.org.:8080/?": "example.org.:8080/",
        "http://m.example.org/a@b/": "m.example.org/a@b/",
        None: None,
    }
    urls_df = table("url string", zip(expected_by_url))
    assert (
        dict(urls_df.select("url", canonical_url(F.col("url"))).collect())
        == expected_by_url
    )


def test_as_of_join_matches_across_hot_key_partitions(table, large_plans):
    rng = random.Random(1)
    keys = rng.choices(["hot", "a", "b", "z"], [30, 1, 1, 1], k=1500)
    events = [
        (key, rng.randrange(200), rng.random() < 0.004, n) for n, key in enumerate(keys)
    ]
    sources = [(key, time, n) for key, time, is_source, n in events if is_source]
    expected = [
        (
            n,
            max((s for s in sources if s[0] == key and s[1] < time), default=[None])[
                -1
            ],
        )
        for key, time, is_source, n in events
        if not is_source
    ]
    events_df = table("key string, time int, is_source boolean, id int", events)
    assert_same_rows(as_of_self_join(events_df), expected)


def test_resolves_original_responses_and_checks_cache_validators(resolve, large_plans):
    url = "http://example.org/é"
    bare_url = "http://example.org/plain"
    last_modified = "Last-Modified: Monday"
    records = [
        response("old", url, "01", 'ETag: "1"'),
        response(
            "new",
            url,
            "10",
            'ETag: "2"',
            last_modified,
            warc=[DIGEST_HEADER_PREFIX + "A"],
        ),
        response(
            "new",
            url,
            "10",
            'ETag: "2"',
            last_modified,
            warc=[DIGEST_HEADER_PREFIX + "A"],
        ),
        response("partial", url, "11", 'ETag: "2"', status=206),
        response("cut", url, "11", 'ETag: "2"', warc=["WARC-Truncated: length"]),
        response("bare", bare_url, "01"),
        revisit(
            "other profile", url, "20", 'ETag: "2"', profile="identical-payload-digest"
        ),
        None,
        b"not a record",
    ]
    cases = {
        revisit("a", "https://www.example.org/é#x", "05", 'ETag: "1"'): (
            "resolved",
            "old",
        ),
        revisit("b", url, "10", 'ETag: "1"'): ("resolved", "old"),
        revisit("c", url, "20", 'etag: W/"2"'): ("resolved", "new"),
        revisit("d", url, "20", last_modified): ("resolved", "new"),
        revisit("e", bare_url, "20"): ("resolved", "bare"),
        revisit("f", url, "20", 'ETag: "1"', last_modified): (
            "validator_mismatch",
            "new",
        ),
        revisit("g", url, "20"): ("validator_mismatch", "new"),
        revisit("h", url, "20", last_modified, warc=[DIGEST_HEADER_PREFIX + "B"]): (
            "validator_mismatch",
            "new",
        ),
        revisit("i", url, "01", 'ETag: "1"'): ("no_earlier_response", None),
        revisit("j", None, "20", 'ETag: "1"'): ("no_earlier_response", None),
        revisit("k", url, "99", 'ETag: "1"'): ("no_earlier_response", None),
    }
    expected = [
        (record_id, *outcome)
        for record_id, outcome in zip("abcdefghijk", cases.values())
    ]
    result = resolve([*records, *cases, *cases])
    assert_same_rows(result.select("record_id", "status", "original_id"), expected * 2)
    assert result.filter("(status = 'resolved') != (payload IS NOT NULL)").isEmpty()


def test_only_permitted_headers_are_merged(resolve):
    url, etag = "http://example.org/", 'ETag: "1"'
    original = response(
        "r", url, "01", etag, "Content-Type: a/b;", "\tv=é", "Vary: a", "Expires: 1"
    )
    header_updates = [
        "Content-Type: none",
        "Vary: b",
        "Vary: c",
        "Expires: 2",
        "Connection: x, Expires",
    ]
    result = resolve([original, revisit("v", url, "02", etag, *header_updates)]).first()
    preserved_headers = [("content-type", "a/b; v=é"), ("expires", "1")]
    assert result.http_headers == [
        *preserved_headers,
        ("etag", '"1"'),
        ("vary", "b"),
        ("vary", "c"),
    ]
    assert result.payload == b"\xff\r\n\r\nr"


def test_shuffles_payloads_only_for_resolved_revisits(resolve, monkeypatch):
    lookup_tables = []
    original_lookup = revisits.lookup

    def lookup_spy(facts, table, *args, **kwargs):
        lookup_tables.append(table)
        return original_lookup(facts, table, *args, **kwargs)

    monkeypatch.setattr(revisits, "lookup", lookup_spy)
    urls = [f"http://example.org/{n}" for n in range(40)]
    records = [response(f"r{n}", url, "01", 'ETag: "0"') for n, url in enumerate(urls)]
    records += [
        revisit(f"v{n}", url, "02", f'ETag: "{n}"') for n, url in enumerate(urls[:20])
    ]
    assert (
        resolve(records).filter("payload IS NOT NULL").count()
        == lookup_tables[-1].count()
        == 1
    )


@pytest.mark.parametrize("lead, gap", [(b"", b"\r\n\r\n"), (b"", b""), (b"\n", b" \n")])
def test_gzip_records_are_split_by_content_length(spark, tmp_path, lead, gap):
    bodies = [b"a\r\n", b"", b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n", b"b"]
    records = [record("resource", "r", None, "01", [], body) for body in bodies]
    (tmp_path / "a.gz").write_bytes(gzip.compress(lead + gap.join(records)))
    assert_same_rows(read_warc(spark, str(tmp_path)), zip(records))
    (tmp_path / "b.gz").write_bytes(gzip.compress(lead + records[0][:-1]))
    with pytest.raises(PythonException, match="middle of a record"):
        read_warc(spark, str(tmp_path / "b.gz")).collect()


def test_files_are_split_into_records(spark, tmp_path):
    records = [response(f"r{n}", "http://example.org/", "01") for n in range(100)]
    records.append(
        record("resource", "big", None, "01", [], b"WARC/1.1\r\n\r\n" * 100_000)
    )
    (tmp_path / "a.warc").write_bytes(b"".join(r + b"\r\n\r\n" for r in records))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(gzip.compress(r + b"\r\n\r\n") for r in records)
    )
    assert_same_rows(read_warc(spark, str(tmp_path)), zip(records * 2))
    (tmp_path / "c.warc").write_bytes(records[0][:-1])
    with pytest.raises(PythonException, match="middle of a record"):
        read_warc(spark, str(tmp_path / "c.warc")).collect()


def test_gzip_files_are_streamed(spark, tmp_path):
    rng = random.Random(2)
    nested_record = response("inner", "http://example.org/", "01") + b"\r\n\r\n"
    bodies = [
        rng.randbytes(20_000) + nested_record * (n % 3) + b"WARC/"[: n % 6]
        for n in range(60)
    ]
    records = [
        record("resource", f"r{n}", None, "01", [], body)
        for n, body in enumerate(bodies)
    ]
    for part in range(3):
        members = [gzip.compress(r + b"\r\n\r\n") for r in records[part::3]]
        (tmp_path / f"{part}.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    conf = {
        "spark.sql.sources.binaryFile.maxLength": "10",
        "spark.sql.files.minPartitionNum": "1",
    }
    with settings(spark, conf):
        assert_same_rows(read_warc(spark, str(tmp_path)), zip(records))
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(records[0][:-1]))
    with pytest.raises(PythonException, match="middle of a record"):
        read_warc(spark, str(tmp_path)).collect()


def test_resolves_revisits_across_files(spark, tmp_path):
    url = "http://example.org/"
    etag = 'ETag: "1"'
    body = b"x" * (5 << 20)
    records = [record("response", "r", url, "01", ["HTTP/1.1 200 OK", etag], body)]
    records.append(response("other", f"{url}other", "01"))
    (tmp_path / "first.warc.gz").write_bytes(gzip.compress(b"\r\n\r\n".join(records)))
    (tmp_path / "second.warc").write_bytes(revisit("v", url, "02", etag))
    result = crawl_revisits(spark, str(tmp_path))
    result = result.selectExpr("record_id", "status", "original_id", "length(payload)")
    assert_same_rows(result, [("v", "resolved", "r", len(body))])


def test_empty_input(resolve):
    assert resolve([]).collect() == []
