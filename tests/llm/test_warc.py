"""Tests for deriving WARC metadata and conversion records from synthetic responses, including corrupt ones."""

import gzip
import json
import random
from email import message_from_bytes
from html.parser import HTMLParser

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tallyhouse.llm.html_text import BLOCK_TAGS, parse_page
from tallyhouse.llm.warc import (
    derive_records,
    digest,
    read_warc,
    serialise_record,
    split_message,
    write_warc,
)
from tests.support import assert_same_rows, rows_of

SAMPLE_HTML = (
    '<!DOCTYPE html><title>T &amp; U</title><meta name=robots content="a>b"><script>x = "</p>"</script><!-- no -->'
    "<p>Grü<b>ße</b>,\n  1 < 2<br><a HREF='/a?x=1&amp;y=2'>see <i>this</i></a><img src=i.png>"
)
EXPECTED_TEXT = "T & U\nGrüße, 1 < 2\nsee this"


def response(name, body, *http_headers, declared=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    headers = [
        ("WARC-Type", "response"),
        ("WARC-Record-ID", f"<urn:test:{name}>"),
        ("WARC-Date", "2026-07-01T00:00:00Z"),
        ("WARC-Target-URI", name),
        ("WARC-Block-Digest", digest(block)),
        ("WARC-Payload-Digest", declared or digest(body)),
    ]
    return serialise_record(headers, block)


def derived(spark, *records):
    records_df = spark.createDataFrame(
        [(record,) for record in records], "record binary"
    )
    return derive_records(records_df.withColumn("problem", lit(1)))


def parse_warc_record(record):
    raw_headers, _, rest = (
        bytes(record).removeprefix(b"WARC/1.1\r\n").partition(b"\r\n\r\n")
    )
    headers = message_from_bytes(raw_headers)
    assert rest[int(headers["Content-Length"]) :] == b"\r\n\r\n" and headers[
        "WARC-Block-Digest"
    ] == digest(rest[:-4])
    return headers, rest[:-4].decode()


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    source = response(
        "page",
        SAMPLE_HTML.encode(),
        "Set-Cookie: a",
        "Set-Cookie: b,\r\n folded",
        "Content-Type: text/html",
    )
    rows = derived(spark, source, source).collect()
    assert rows[:2] == rows[2:]
    (metadata, metadata_json), (conversion, text) = (
        parse_warc_record(row.record) for row in rows[:2]
    )
    assert text == EXPECTED_TEXT and (
        metadata["WARC-Type"],
        conversion["WARC-Type"],
    ) == ("metadata", "conversion")
    for headers, other_headers in ((metadata, conversion), (conversion, metadata)):
        assert (
            headers["WARC-Refers-To"] == "<urn:test:page>"
            and headers["WARC-Concurrent-To"] == other_headers["WARC-Record-ID"]
        )
        assert (
            headers["Source-Payload-Digest"] == digest(SAMPLE_HTML.encode())
            and headers["WARC-Date"] == "2026-07-01T00:00:00Z"
        )
    envelope = json.loads(metadata_json)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == [
        list(header) for header in split_message(source)[1]
    ]
    assert envelope["HTTP-Response-Metadata"]["Headers"][:2] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, folded"],
    ]
    assert envelope["HTML-Metadata"] == {
        "Title": "T & U",
        "Metas": [{"name": "robots", "content": "a>b"}],
        "Links": [
            {"path": "A@/href", "url": "/a?x=1&y=2", "text": "see this"},
            {"path": "IMG@/src", "url": "i.png"},
        ],
    }


def test_handles_encoded_corrupt_and_non_response_records(spark):
    gzipped = gzip.compress(SAMPLE_HTML.encode())
    chunked = b"%x\r\n%b\r\n%x;ext\r\n%b\r\n0\r\n\r\n" % (
        9,
        gzipped[:9],
        len(gzipped) - 9,
        gzipped[9:],
    )
    rows = derived(
        spark,
        response(
            "packed", chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        response(
            "latin",
            SAMPLE_HTML.encode("latin-1"),
            "Content-Type: text/html; charset=ISO-8859-1",
        ),
        response(
            "plain", b"<a>\r\n\r\nb\xff", "Content-Type: text/plain; charset=nonsense"
        ),
        response("empty", b""),
        response("long", b"<p>word" * 300_000),
        response("image", b"\x89PNG", "Content-Type: image/png"),
        response("broken", gzipped[:-20], "Content-Encoding: gzip"),
        response("altered", b"x", declared=digest(b"y")),
        response("cut", b"abcdef")[:-7],
        serialise_record([("WARC-Type", "request")], b"GET /"),
        None,
        b"junk",
    ).collect()
    assert {
        row.target_uri: parse_warc_record(row.record)[1]
        for row in rows
        if row.warc_type == "conversion"
    } == {
        "packed": EXPECTED_TEXT,
        "latin": EXPECTED_TEXT,
        "plain": "<a>\r\n\r\nb\ufffd",
        "empty": "",
        "long": "\n".join(["word"] * 300_000),
        "altered": "x",
        "cut": "abc",
    }
    assert [row.problem for row in rows if row.warc_type != "conversion"] == [
        *[None] * 6,
        "undecodable_body",
        "digest_mismatch",
        "truncated",
        "not_warc",
        "not_warc",
    ]


def test_large_compressed_body_converts_or_fails_with_record_id(spark):
    source = response(
        "large",
        gzip.compress(b"<p>a" + b" " * 140_000_000 + b"z", 1),
        "Content-Encoding: gzip",
    )
    assert parse_warc_record(derived(spark, source).collect()[1].record)[1] == "a z"
    with pytest.raises(PythonException, match="<urn:test:large> inflates to more than"):
        derive_records(
            spark.createDataFrame([(source,)], "record binary"), max_inflated_bytes=1000
        ).collect()


class VisibleTextParser(HTMLParser):
    text = ""

    def handle_starttag(self, tag, attributes=None):
        self.text += "\0" * (tag in BLOCK_TAGS)

    handle_endtag = handle_starttag

    def handle_data(self, data):
        self.text += data * (self.cdata_elem is None)


def test_extracted_text_matches_stdlib_parser():
    rng = random.Random(15)
    fragments = "<p>|</P>|<br/>|<b>|</b>|<style-guide>|</style-guide>|<scripted>|one|two |&amp;|&#233;|\n| 1 < 2".split(
        "|"
    )
    fragments += [
        '<a title="x < y > z">',
        "<img alt='<!--'>",
        "<script>'<p>'</script>",
        "<style\n>a</style>",
        "<!--<p>-->",
    ]
    for page in ("".join(rng.choices(fragments, k=30)) for _ in range(500)):
        parser = VisibleTextParser()
        parser.feed(page + "\n")
        assert parse_page(page).text == "\n".join(
            filter(None, (" ".join(line.split()) for line in parser.text.split("\0")))
        )


@pytest.mark.parametrize(
    "broken", ["<a b='", "<!--", "<script>", "<a ", '<a "=', "<", '<a " b="']
)
def test_parses_malformed_markup_in_linear_time(broken):
    assert parse_page("start" + broken * 200_000).text.startswith("start")


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_files_round_trip(spark, tmp_path, compression):
    sources = [response(f"page{i}", b"\xff\r\n\r\nWARC/1.1\r\n" * i) for i in range(5)]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*sources[:2], b"noise\r\n", *sources[2:]]))
    )
    records_df = read_warc(spark, str(tmp_path / "crawl.warc.gz"))
    assert [record for [record] in rows_of(records_df, "record")] == [
        *sources[:2],
        b"noise\r\n",
        *sources[2:],
    ]
    write_warc(derive_records(records_df), str(tmp_path / "out"), compression)
    written_rows = rows_of(read_warc(spark, str(tmp_path / "out")), "record")
    assert_same_rows(
        written_rows,
        rows_of(derive_records(records_df).filter("problem IS NULL"), "record"),
    )


def test_empty_input_returns_no_records(spark):
    assert derived(spark).collect() == []
