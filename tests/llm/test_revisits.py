"""Tests for WARC parsing and revisit resolution. All records are synthetic, and some are intentionally malformed."""

import datetime as dt
import gzip
import random

import pytest
from pyspark.sql.functions import col

from decant.llm.revisits import canonical_url, resolve_revisits
from decant.llm.warc import parse_warc, read_warc
from tests.builders import evaluate_expression, create_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns

PROFILE_HEADER_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
START_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)


def build_warc_record(
    record_id, record_type, url, offset_seconds, block, *fields
) -> bytes:
    date = (
        "never"
        if offset_seconds is None
        else (START_TIME + dt.timedelta(seconds=offset_seconds)).isoformat()
    )
    headers = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
        *fields,
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def build_response_record(
    record_id, url, offset_seconds, *headers, status=200, body=None, fields=()
) -> bytes:
    message = "\r\n".join([f"HTTP/1.1 {status} Fine", *headers, "", ""]).encode()
    return build_warc_record(
        record_id,
        "response",
        url,
        offset_seconds,
        message + (record_id.encode() if body is None else body),
        *fields,
    )


def build_revisit_record(record_id, url, offset_seconds, *headers, fields=()) -> bytes:
    message = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return build_warc_record(
        record_id,
        "revisit",
        url,
        offset_seconds,
        message,
        f"{PROFILE_HEADER_PREFIX}server-not-modified",
        *fields,
    )


def parse_and_resolve_revisits(spark, records):
    parsed_df = parse_warc(
        create_df(spark, "content binary", [(record,) for record in records])
    )
    return resolve_revisits(
        with_conflicting_columns(parsed_df).selectExpr(
            "*", "1 AS slice", "2 AS record", "3 AS resolution"
        )
    )


def test_canonical_urls(spark):
    urls = {
        " HTTP://User:pw@Example.COM.:80?b=2&utm_source=x&a=1#top": "http://example.com/?a=1&b=2",
        "https://example.com:443/A/b?": "https://example.com/A/b",
        "https://example.com:80/@me?q=a?": "https://example.com:80/@me?q=a?",
        "http://example.com:8080/?fbclid=1&&": "http://example.com:8080/",
        "dns:Example.com": "dns:Example.com",
        " ": None,
        None: None,
    }
    assert evaluate_expression(
        spark, canonical_url(col("x")), "string", list(urls)
    ) == list(urls.values())


def test_read_warc_returns_one_row_per_record(spark, tmp_path):
    body = b"\x00\xff\r\n\r\nWARC/1.1\r\n" * 300_000
    records = [
        build_response_record("a", "<http://a/>", 1, "X-Long: one", "\ttwo", body=body),
        build_warc_record("b", "warcinfo", "", 2, b"k: v"),
    ]
    (tmp_path / "2024").mkdir()
    (tmp_path / "2024" / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "cut.warc").write_bytes(
        build_response_record("cut", "http://c/", 3, body=b"whole")[:-6]
    )
    (tmp_path / "other.warc").write_bytes(b"<html>")
    records_df = read_warc(spark, str(tmp_path)).selectExpr(
        "record_id", "type", "url", "truncated", "status", "headers.value", "payload"
    )
    expected = [
        ("a", "response", "http://a/", False, 200, ["one two"], body),
        ("b", "warcinfo", None, False, None, None, b"k: v"),
        ("cut", "response", "http://c/", True, 200, [], b"who"),
        (None, "unreadable", None, None, None, None, None),
    ]
    assert_same_rows(records_df, expected)


def test_resolves_source_responses_and_checks_validators(spark):
    last_modified = "Last-Modified: Mon"
    digest_prefix = "WARC-Payload-Digest: sha1:"
    records = [
        build_response_record("old", "http://a/", 1, 'ETag: "1"'),
        *[
            build_response_record(
                "new",
                "http://a/",
                5,
                'ETag: "2"',
                last_modified,
                fields=[f"{digest_prefix}AAA"],
            )
        ]
        * 2,
        build_response_record("failed", "http://a/", 6, status=500),
        build_response_record(
            "partial", "http://a/", 6, fields=["WARC-Truncated: length"]
        ),
        build_response_record("undated", "http://a/", None),
        build_response_record("tie 1", "http://b/", 1),
        build_response_record("tie 2", "http://b/", 1, 'ETag: W/"3"', body=b""),
        build_response_record("nowhere", "", 1),
        build_warc_record(
            "same digest",
            "revisit",
            "http://a/",
            9,
            b"",
            f"{PROFILE_HEADER_PREFIX}identical-payload-digest",
        ),
        None,
        b"",
    ]
    cases = [
        (
            build_revisit_record("between", "HTTP://A:80#x", 3, 'etag: "1"'),
            "resolved",
            "old",
        ),
        (
            build_revisit_record("same instant", "http://a/", 5, 'ETag: "1"'),
            "resolved",
            "old",
        ),
        (
            build_revisit_record("stale", "http://a/", 9, 'ETag: "1"', last_modified),
            "validator_mismatch",
            "new",
        ),
        *[
            (
                build_revisit_record("weak", "http://a/", 9, 'ETag: W/"2"'),
                "resolved",
                "new",
            )
        ]
        * 2,
        (
            build_revisit_record("strong against weak", "http://b/", 9, 'ETag: "3"'),
            "validator_mismatch",
            "tie 2",
        ),
        (
            build_revisit_record("empty body", "http://b/", 9, 'ETag: W/"3"'),
            "resolved",
            "tie 2",
        ),
        (
            build_revisit_record(
                "by date", "http://a/", 9, last_modified, fields=[f"{digest_prefix}aaa"]
            ),
            "resolved",
            "new",
        ),
        (
            build_revisit_record("other date", "http://a/", 3, last_modified),
            "validator_mismatch",
            "old",
        ),
        (
            build_revisit_record(
                "other digest", "http://a/", 9, fields=[f"{digest_prefix}BBB"]
            ),
            "validator_mismatch",
            "new",
        ),
        (
            build_warc_record(
                "bare",
                "revisit",
                "http://a/",
                9,
                b"",
                f"{PROFILE_HEADER_PREFIX}server-not-modified",
            ),
            "resolved",
            "new",
        ),
        (
            build_revisit_record("too early", "http://a/", 1),
            "no_earlier_response",
            None,
        ),
        (
            build_revisit_record("no date", "http://a/", None),
            "no_earlier_response",
            None,
        ),
        (build_revisit_record("no url", "", 9), "no_earlier_response", None),
    ]
    payloads = {"old": b"old", "new": b"new", "tie 2": b""}
    record_ids = [
        record.split(b"ID: ")[1].splitlines()[0].decode() for record, *_ in cases
    ]
    result_df = parse_and_resolve_revisits(
        spark, records + [record for record, *_ in cases]
    )
    expected = [
        (
            record_id,
            resolution,
            source_id,
            payloads[source_id] if resolution == "resolved" else None,
        )
        for record_id, (_, resolution, source_id) in zip(record_ids, cases)
    ]
    assert_same_rows(
        result_df.select("record_id", "resolution", "source_record_id", "payload"),
        expected,
    )


def test_merges_only_allowed_headers(spark):
    response_headers = [
        "Content-Length: 3",
        "Content-Encoding: gzip",
        "Date: Mon",
        "Link: a",
        "Link: b",
        "Vary: x",
    ]
    revisit_headers = [
        "content-length: 0",
        "DATE: Tue",
        "Link: c",
        "Link: d",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 0",
    ]
    merged = parse_and_resolve_revisits(
        spark,
        [
            build_response_record("old", "http://a/", 1, *response_headers),
            build_revisit_record("new", "http://a/", 2, *revisit_headers),
        ],
    ).first()
    expected_headers = [
        "Content-Length: 3",
        "Content-Encoding: gzip",
        "Vary: x",
        "DATE: Tue",
        "Link: c",
        "Link: d",
        "Age: 0",
    ]
    assert (merged.status, [": ".join(header) for header in merged.headers]) == (
        200,
        expected_headers,
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_url_across_many_slices_matches_brute_force(spark):
    rng = random.Random(4)
    events = [
        (f"r{n:03}", f"http://{rng.choice('aaaabcd')}/", rng.randrange(200))
        for n in range(400)
    ]
    responses, revisits = events[:10], events[10:]
    result_df = parse_and_resolve_revisits(
        spark,
        [build_response_record(*event) for event in responses]
        + [build_revisit_record(*event) for event in revisits],
    )

    def find_latest_response_id(url, revisit_time):
        earlier_responses = [
            (response_time, source_id)
            for source_id, response_url, response_time in responses
            if response_url == url and response_time < revisit_time
        ]
        return max(earlier_responses, default=(0, None))[1]

    expected = [
        (record_id, find_latest_response_id(url, revisit_time))
        for record_id, url, revisit_time in revisits
    ]
    assert_same_rows(result_df.select("record_id", "source_record_id"), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(parse_and_resolve_revisits(spark, [])) == []
