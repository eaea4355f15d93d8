"""Parse an archived HTTP response into headers and payload, and extract the page's title, links and plain text."""

import re
import zlib
from html import unescape
from typing import NamedTuple

from logsilt.llm.warc import Headers, headers_to_dict, parse_headers

# Payloads that decompress to more than this raise an error, since they would exhaust a task's memory.
_MAX_DECOMPRESSED_BYTES = 1 << 28

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)

# Matches the rest of a tag after its name. Like the patterns below, it also accepts end of input to avoid rescanning.
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+>?"""
_HIDDEN_CONTENT = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(script|style|template|title)(?=[\s/>]){_TAG_REST}(.*?)(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_TAG = re.compile(rf"<(/?[a-zA-Z][^\s/>]*+|[!?])({_TAG_REST})")
_LINK_TARGET = re.compile(
    r"""[\s"'](?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE
)

# HTML elements that link to other resources, and block-level elements that introduce line breaks.
_LINK_TAGS = frozenset("a area audio embed frame iframe img link source video".split())
_BLOCK_TAGS = (
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul"
).split()
_LINE_BREAKS = {slash + name: "\0" for name in _BLOCK_TAGS for slash in ("", "/")}


class Response(NamedTuple):
    """An HTTP response. ``payload`` is the body with any chunked transfer encoding removed."""

    status_line: str
    headers: Headers
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> "Response":
        if not block.startswith(b"HTTP/"):
            raise ValueError("not an HTTP response")
        head, body = (*_HEADER_END.split(block, maxsplit=1), b"")[:2]
        status_line, *header_lines = head.splitlines()
        headers = parse_headers(header_lines)
        is_chunked = (
            "chunked" in headers_to_dict(headers).get("transfer-encoding", "").lower()
        )
        return cls(
            status_line.decode(errors="replace"),
            headers,
            _decode_chunked(body) if is_chunked else body,
        )

    def page(self) -> "Page | None":
        """Parse the payload as a page, or return None if it is neither HTML nor plain text.

        A missing content type is treated as HTML.
        """
        headers = headers_to_dict(self.headers)
        content_type = headers.get("content-type") or "text/html"
        media_type = content_type.partition(";")[0].strip().lower()
        if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
            return None
        text = _decoded(
            _decompress(self.payload, headers.get("content-encoding", "").lower()),
            content_type,
        )
        return (
            Page(None, [], text) if media_type == "text/plain" else Page.of_html(text)
        )


class Page(NamedTuple):
    title: str | None
    links: list[dict[str, str]]
    text: str

    @classmethod
    def of_html(cls, html: str) -> "Page":
        """Extract the title, links and plain text from HTML.

        The text is the title followed by one line per block element, excluding scripts, styles and comments.
        """
        segments = _HIDDEN_CONTENT.split(html.replace("\0", ""))
        titles = [
            content
            for name, content in zip(segments[1::3], segments[2::3])
            if name and name.lower() == "title"
        ]
        title = " ".join(unescape(titles[0]).split()) if titles else None
        parts = _TAG.split("".join(segments[::3]))
        tag_names = [name.lower() for name in parts[1::3]]
        links = [
            {"element": name, "url": unescape(url_match[url_match.lastindex])}
            for name, attrs in zip(tag_names, parts[2::3])
            if name in _LINK_TAGS and (url_match := _LINK_TARGET.search(attrs))
        ]
        parts[1::3] = [_LINE_BREAKS.get(name, "") for name in tag_names]
        del parts[2::3]
        lines = [
            title,
            *(
                " ".join(unescape(line).split())
                for line in "".join(parts).split("\0")
                if line
            ),
        ]
        return cls(title, links, "\n".join(filter(None, lines)))


def _decode_chunked(body: bytes) -> bytes:
    """Decode a body that uses chunked transfer encoding.

    Some crawlers store the body already decoded but keep the header; such bodies are returned unchanged.
    """
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE.match(body, pos):
        length = int(size_match[1], 16)
        pos = size_match.end() + length
        chunks.append(body[size_match.end() : pos])
        if length == 0 or 0 <= len(body) - pos <= 2:
            return b"".join(chunks)
    return body


def _decompress(payload: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    # Servers send "deflate" both with and without the zlib wrapper.
    for wbits in (
        (zlib.MAX_WBITS, -zlib.MAX_WBITS)
        if encoding == "deflate"
        else (zlib.MAX_WBITS | 16,)
    ):
        try:
            content = zlib.decompressobj(wbits).decompress(
                payload, _MAX_DECOMPRESSED_BYTES + 1
            )
        except zlib.error:
            continue
        if len(content) > _MAX_DECOMPRESSED_BYTES:
            raise ValueError(
                f"the payload unpacks to over {_MAX_DECOMPRESSED_BYTES} bytes"
            )
        return content
    raise ValueError(f"the payload is not valid {encoding}")


def _decoded(content: bytes, content_type: str) -> str:
    """Decode using the Content-Type charset, falling back to one declared in the first 1024 bytes, then UTF-8."""
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        content[:1024].decode("latin-1")
    )
    try:
        text = content.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = content.decode("utf-8", "replace")
    return text.removeprefix("\N{BYTE ORDER MARK}")
