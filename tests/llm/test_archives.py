"""Tests for WARC archives and their WAT/WET derivatives. All captures, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import json

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from seatwise.llm.derivatives import derive_records, write_derivatives
from seatwise.llm.jobs import archive_derivatives
from seatwise.llm.warc import (
    RECORD_SCHEMA,
    build_record,
    parse_fields,
    read_archives,
    write_archives,
)
from seatwise.llm.web_pages import Page, Response
from seatwise.session import create_literal_df

HTML_PAGE = (
    '<!DOCTYPE html><html><head><meta name=robots content="a > b"><title>Caf&eacute;</title><style>p{}</style>'
    '<script>var t = "</p>";</script></head><body><!-- <p>hidden --><P>One  <b>two</b>,\n1 < 2<br>three'
    "<p><a class='x' HREF='/next?a=1&amp;b=2'>go <i>on</i></a><img src=pic.png></body>"
)
CAPTURE_TIMESTAMP = "2025-03-04T05:06:07Z"
EXPECTED_TEXT = "Café\nOne two, 1 < 2\nthree\ngo on"


def make_http_response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 All OK", *headers, "", ""]).encode() + body


def make_response_record(record_id: int, block: bytes, *extra_fields: tuple[str, str]):
    fields = [
        ("WARC-Type", "response"),
        ("WARC-Record-ID", f"<urn:test:{record_id}>"),
        ("WARC-Date", CAPTURE_TIMESTAMP),
    ]
    return build_record(
        [
            *fields,
            ("WARC-Target-URI", f"https://example.org/{record_id}"),
            *extra_fields,
        ],
        block,
    )


def index_by_source_and_type(records_df):
    parsed = [
        (dict(parse_fields(row.header)), bytes(row.block))
        for row in records_df.collect()
    ]
    return {
        (fields["WARC-Refers-To"], fields["WARC-Type"]): (fields, block)
        for fields, block in parsed
    }


def test_extracts_text_title_metas_and_links():
    page = Page.from_html(HTML_PAGE)
    assert (page.text, page.title, page.metas) == (
        EXPECTED_TEXT,
        "Café",
        [{"name": "robots", "content": "a > b"}],
    )
    links = [tuple(link.values()) for link in page.links]
    assert links == [("A@/href", "/next?a=1&b=2", "go on"), ("IMG@/src", "pic.png", "")]


@pytest.mark.parametrize(
    "unit",
    ["<!--", "<script>", "<a href='", "<", '<p "', "&", "<b>some words of a link"],
)
def test_parses_unclosed_markup_in_linear_time(unit):
    assert Page.from_html("<a href=x>start " + unit * 100_000).text.startswith("start")


@pytest.mark.parametrize(
    "block, text",
    [
        (
            make_http_response(
                b"caf\xe9", "Content-Type: text/html; charset=ISO-8859-1"
            ),
            "café",
        ),
        (make_http_response(b"<meta charset=cp1252>caf\xe9"), "café"),
        (
            make_http_response(b"caf\xe9", "Content-Type: text/html; charset=nonsense"),
            "caf�",
        ),
        (
            make_http_response(
                b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
            ),
            "abc",
        ),
        (
            make_http_response(gzip.compress(b"<p>packed"), "Content-Encoding: gzip"),
            "packed",
        ),
        (make_http_response(b"a <b>", "content-type: text/plain"), "a <b>"),
        (b"<p>no status line", "no status line"),
        (make_http_response(b"damaged", "Content-Encoding: gzip"), None),
        (make_http_response(b"\x89PNG", "Content-Type: image/png"), None),
    ],
    ids=range(9),
)
def test_payloads_are_decoded(block, text):
    page = Response.parse(block).page()
    assert (page and page.text) == text


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark, tmp_path):
    block = make_http_response(
        HTML_PAGE.encode(), "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"
    )
    source = make_response_record(
        1,
        block,
        ("WARC-IP-Address", "192.0.2.1"),
        ("WARC-Payload-Digest", "sha1:GIVEN"),
    )
    rows = [
        source,
        make_response_record(2, make_http_response(b"", "Content-Type: image/png")),
        build_record([("WARC-Type", "request")], b"GET /"),
    ]
    write_archives(
        create_literal_df(spark, rows, RECORD_SCHEMA).coalesce(1),
        str(tmp_path / "crawl"),
    )
    manifest = archive_derivatives(
        spark, str(tmp_path / "crawl"), str(tmp_path / "a b+c")
    ).collect()
    assert {row.file.split(".", 1)[1]: row.n_records for row in manifest} == {
        "warc.wat.gz": 2,
        "warc.wet.gz": 1,
    }

    derived = index_by_source_and_type(read_archives(spark, str(tmp_path / "a b+c")))
    (conversion, text), (metadata, wat_json) = (
        derived["<urn:test:1>", warc_type] for warc_type in ("conversion", "metadata")
    )
    assert (
        text.decode() == EXPECTED_TEXT
        and metadata["WARC-Concurrent-To"] == conversion["WARC-Record-ID"]
    )
    for fields, content in ((conversion, text), (metadata, wat_json)):
        assert (
            fields["WARC-Block-Digest"]
            == f"sha256:{hashlib.sha256(content).hexdigest()}"
        )
        assert (
            fields["WARC-Refers-To-Block-Digest"]
            == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
        assert (
            fields["WARC-Refers-To-Payload-Digest"] == "sha1:GIVEN"
            and fields["WARC-IP-Address"] == "192.0.2.1"
        )
        assert (fields["WARC-Target-URI"], fields["WARC-Date"]) == (
            "https://example.org/1",
            CAPTURE_TIMESTAMP,
        )
    envelope = json.loads(wat_json)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(parse_fields(source[0]))
    assert envelope["Payload-Metadata"]["HTTP-Response-Metadata"]["Headers"][
        "Set-Cookie"
    ] == ["a", "b"]
    assert len({fields["WARC-Record-ID"] for fields, _ in derived.values()}) == 3


def test_handles_edge_case_records(spark):
    large_record = make_response_record(2, make_http_response(b"<p>word" * 200_000))
    rows = [
        (None, b"x"),
        (make_response_record(1, b"")[0], None),
        large_record,
        large_record,
        ("WARC/1.0\nwarc-type: Response", b"bare"),
    ]
    derived_df = derive_records(
        create_literal_df(spark, rows, RECORD_SCHEMA).withColumn("extension", lit(1))
    )
    texts = {
        key: block
        for (key, warc_type), (_, block) in index_by_source_and_type(derived_df).items()
        if warc_type == "conversion"
    }
    assert sorted(texts.values(), key=len) == [
        b"",
        b"bare",
        b"\n".join([b"word"] * 200_000),
    ]
    assert (derived_df.count(), derived_df.distinct().count()) == (8, 6)


def test_archives_round_trip_and_are_standard_gzip(spark, tmp_path):
    blocks = [b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", b"", bytes(range(256))]
    rows = [
        make_response_record(record_id, block) for record_id, block in enumerate(blocks)
    ]
    [entry] = write_archives(
        create_literal_df(spark, rows, RECORD_SCHEMA).coalesce(1),
        str(tmp_path / "packed"),
    ).collect()
    (tmp_path / "plain.warc").write_bytes(
        gzip.decompress((tmp_path / "packed" / entry.file).read_bytes())
    )
    for name in ("packed", "plain.warc"):
        assert [
            (row.header, bytes(row.block))
            for row in read_archives(spark, str(tmp_path / name)).collect()
        ] == rows


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 30\r\n\r\nshort")
    with pytest.raises(PythonException, match="cut.warc: a record is cut short"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_files(spark, tmp_path):
    assert (
        write_derivatives(
            create_literal_df(spark, [], RECORD_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )
    assert read_archives(spark, str(tmp_path)).collect() == []
