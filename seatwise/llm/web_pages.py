"""Parse archived HTTP responses and extract their headers, page text, title and links."""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass, field

from seatwise.llm.warc import Fields, parse_fields

MAX_DECOMPRESSED_BYTES = 64 * 2**20

# HTML elements that start a new line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption footer form h1 h2 h3 h4 h5 h6 header hr li main nav "
    "ol p pre section table td th tr ul".split()
)
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}

# To avoid rescanning input, unclosed comments and scripts match to the end, and tags cannot contain "<".
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|template|title)(?=[\s>])[^<>]*+>(.*?)(?:</\1\s*>|\Z)"
    r"""|(/?[a-z][^\s/<>]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>"""
    r"|[!?][^<>]*+>)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?"""
)
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n")


@dataclass(frozen=True)
class Response:
    """An HTTP response. A block without a status line is treated entirely as payload."""

    status_line: str
    headers: Fields
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> Response:
        if not block.startswith(b"HTTP/"):
            return cls("", [], block)
        header_bytes, payload = (*_BLANK_LINE_PATTERN.split(block, maxsplit=1), b"")[:2]
        header = header_bytes.decode("latin-1")
        return cls(header.partition("\n")[0].strip(), parse_fields(header), payload)

    def page(self) -> Page | None:
        """Parse the payload as a page. Return None if it is not HTML or plain text, or cannot be decompressed."""
        headers = {name.lower(): value.lower() for name, value in self.headers}
        content_type = headers.get("content-type", "text/html")
        if not content_type.startswith(
            ("text/html", "application/xhtml", "text/plain")
        ):
            return None
        body = (
            _decode_chunked(self.payload)
            if "chunked" in headers.get("transfer-encoding", "")
            else self.payload
        )
        if (
            headers.get("content-encoding", "identity") != "identity"
            and (body := _decompress(body)) is None
        ):
            return None
        charset_match = _CHARSET_PATTERN.search(
            content_type
        ) or _CHARSET_PATTERN.search(body[:1024].decode("latin-1"))
        try:
            text = body.decode(
                charset_match[1] if charset_match else "utf-8", "replace"
            )
        except (LookupError, UnicodeError):
            text = body.decode(errors="replace")
        return (
            Page(text)
            if content_type.startswith("text/plain")
            else Page.from_html(text)
        )


@dataclass
class Page:
    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)

    @classmethod
    def from_html(cls, source: str) -> Page:
        """Extract the text, title, meta tags and links from HTML.

        The text is the title followed by one line per block element, without markup, scripts or extra whitespace.
        """
        page, parts = cls(), _MARKUP_PATTERN.split(source)
        lines = [[parts[0]]]
        link_texts = []
        anchor_text = None
        for hidden_tag, content, tag, attributes, text in zip(
            *(parts[n::5] for n in range(1, 6)), strict=True
        ):
            tag = (tag or hidden_tag or "").lower()
            if tag.lstrip("/") in _BLOCK_TAGS:
                lines.append([])
            elif tag == "/a":
                anchor_text = None
            elif tag in _LINK_ATTRIBUTES and (
                url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
            ):
                page.links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
                link_texts.append([])
                anchor_text = link_texts[-1] if tag == "a" else anchor_text
            elif tag == "meta":
                page.metas.append(_parse_attributes(attributes))
            elif hidden_tag and tag == "title" and page.title is None:
                page.title = _normalize_text(content)
            if text:
                lines[-1].append(text)
                if anchor_text is not None:
                    anchor_text.append(text)
        for link, fragments in zip(page.links, link_texts, strict=True):
            link["text"] = _normalize_text("".join(fragments))
        page.text = "\n".join(
            filter(
                None,
                [
                    page.title,
                    *(_normalize_text("".join(line)) for line in lines if line),
                ],
            )
        )
        return page


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): html.unescape("".join(values))
        for name, *values in _ATTRIBUTE_PATTERN.findall(source)
        if name != "/"
    }


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the body unchanged if it has no chunks.

    Some crawlers store the decoded body but keep the Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        offset = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress(body: bytes) -> bytes | None:
    """Decompress a gzip or zlib body. Return None if it is corrupt or exceeds ``MAX_DECOMPRESSED_BYTES``."""
    decompressor = zlib.decompressobj(32 + zlib.MAX_WBITS)
    try:
        content = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
    except zlib.error:
        return None
    return content if decompressor.eof else None
