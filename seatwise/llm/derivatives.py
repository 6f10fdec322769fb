"""Derive metadata (WAT) and plain-text (WET) records from WARC response records, without a shuffle."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, trim, when

from seatwise.llm.runtime import Batches, map_batches
from seatwise.llm.warc import (
    RECORD_SCHEMA,
    Fields,
    Record,
    compute_digest,
    header_field,
    batch_records,
    build_record,
    parse_fields,
    write_archives,
)
from seatwise.llm.web_pages import Page, Response

# These fields describe the record itself rather than the capture, so derived records do not inherit them.
_NON_INHERITED_FIELDS = frozenset(
    "content-length content-type warc-block-digest warc-concurrent-to warc-identified-payload-type "
    "warc-payload-digest warc-record-id warc-refers-to warc-segment-number warc-type warc-warcinfo-id".split()
)
_JSON_ENCODER = json.JSONEncoder(separators=(",", ":"))


def derive_records(records_df: DataFrame) -> DataFrame:
    """Return a ``metadata`` record for each response, plus a ``conversion`` record if its payload is HTML or text.

    Both reference the response in WARC-Refers-To, inherit its URI, date and other capture fields, and store its
    digests in WARC-Refers-To-Block-Digest and WARC-Refers-To-Payload-Digest. The metadata record references the
    conversion record in WARC-Concurrent-To. Its JSON contains all WARC and HTTP headers, the title and the links.

    New ids are derived deterministically from the response, so reruns and duplicate rows produce identical
    records. A missing id or digest is computed from the content. A null block is treated as an empty page, and
    long pages are converted in full. Non-response records and rows without a header are skipped. Only ``header``
    and ``block`` are read. An empty input produces no records.
    """

    def derive_from_batches(batches: Batches) -> Iterator[Record]:
        for batch in batches:
            for header, block in zip(batch["header"], batch["block"], strict=True):
                yield from _derive_from_response(header.as_py(), block.as_py() or b"")

    responses_df = records_df.select("header", "block").filter(
        lower(trim(header_field("WARC-Type"))) == "response"
    )
    return map_batches(
        responses_df,
        lambda batches: batch_records(derive_from_batches(batches)),
        RECORD_SCHEMA,
    )


def write_derivatives(records_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the derived records as ``.warc.wat.gz`` and ``.warc.wet.gz`` files, and return their manifest."""
    extension = when(header_field("WARC-Type") == "metadata", "warc.wat.gz").otherwise(
        "warc.wet.gz"
    )
    return write_archives(derive_records(records_df), output_dir, extension)


def _derive_from_response(header: str, block: bytes) -> Iterator[Record]:
    fields = parse_fields(header)
    response = Response.parse(block)
    fields_by_name = {name.lower(): value for name, value in fields}
    block_digest = fields_by_name.get("warc-block-digest") or compute_digest(block)
    source_id = fields_by_name.get("warc-record-id") or _make_record_id(
        header, block_digest
    )
    inherited_fields = [
        ("WARC-Refers-To", source_id),
        *(
            (name, value)
            for name, value in fields
            if name.lower() not in _NON_INHERITED_FIELDS
        ),
        ("WARC-Refers-To-Block-Digest", block_digest),
        (
            "WARC-Refers-To-Payload-Digest",
            fields_by_name.get("warc-payload-digest")
            or compute_digest(response.payload),
        ),
    ]
    page = response.page()
    conversion_id = _make_record_id(source_id, "conversion")
    record_fields = [
        ("WARC-Type", "metadata"),
        ("WARC-Record-ID", _make_record_id(source_id, "metadata")),
    ]
    concurrent_to = [("WARC-Concurrent-To", conversion_id)] if page else []
    envelope = _JSON_ENCODER.encode(_build_envelope(fields, response, page)).encode()
    yield build_record(
        [
            *record_fields,
            *concurrent_to,
            *inherited_fields,
            ("Content-Type", "application/json"),
        ],
        envelope,
    )
    if page:
        record_fields = [("WARC-Type", "conversion"), ("WARC-Record-ID", conversion_id)]
        content_type = ("Content-Type", "text/plain; charset=utf-8")
        yield build_record(
            [*record_fields, *inherited_fields, content_type],
            page.text.encode(errors="replace"),
        )


def _build_envelope(fields: Fields, response: Response, page: Page | None) -> dict:
    version, status, reason = (*response.status_line.split(None, 2), None, None, None)[
        :3
    ]
    http_metadata = {
        "Response-Message": {"Version": version, "Status": status, "Reason": reason},
        "Headers": _group_fields_by_name(response.headers),
        "Entity-Length": len(response.payload),
    }
    if page:
        http_metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    payload_metadata = {"HTTP-Response-Metadata": http_metadata}
    return {
        "Envelope": {
            "WARC-Header-Metadata": _group_fields_by_name(fields),
            "Payload-Metadata": payload_metadata,
        }
    }


def _group_fields_by_name(fields: Fields) -> dict[str, str | list[str]]:
    """Map each field name to its value, or to a list of values if the field is repeated."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }


def _make_record_id(*parts: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"
