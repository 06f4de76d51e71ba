"""A fallback extractor for simple PDFs with uncompressed objects and WinAnsi-encoded literal strings.

It only locates and decompresses page content streams; ``extract_pdf_text`` extracts their text in Spark. Unsupported
features raise an error rather than produce a guess. For such files, pass an extractor backed by a full PDF library.
"""

import re
import zlib
from collections.abc import Iterator

_OBJECT = re.compile(
    rb"(?<!\d)(\d+)\s+\d+\s+obj\b(.*?)(?:\bendobj\b|\b(stream)\r?\n)", re.DOTALL
)
_DIRECT_LENGTH = re.compile(rb"/Length\s+(\d++)(?!\s+\d+\s+R)")
_UNSUPPORTED = re.compile(rb"/(Encrypt|ObjStm|Type0)\b")
_ESCAPE_OR_PAREN = re.compile(rb"\\.|[()]", re.DOTALL)
_NESTED_PAREN = re.compile(rb"\((?<![^\\]\\\()(?:[^()\\]++|\\.)*+\(", re.DOTALL)

type _Objects = dict[int, tuple[bytes, bytes]]


class SimplePdfExtractor:
    """Extracts each page's decoded content stream."""

    def __call__(self, content: bytes) -> list[bytes]:
        objects = _parse_objects(content)
        trailer = content[content.rfind(b"trailer") :]
        if feature := _UNSUPPORTED.search(
            b" ".join([trailer, *(entries for entries, _ in objects.values())])
        ):
            raise ValueError(f"/{feature[1].decode()} needs a full PDF extractor")
        try:
            catalog, _ = objects[_parse_references(trailer, b"Root")[0]]
            pages = _iter_pages(objects, _parse_references(catalog, b"Pages")[0], set())
            streams = [
                b"\n".join(
                    _decode_stream(*objects[ref])
                    for ref in _parse_references(page, b"Contents")
                )
                for page in pages
            ]
        except LookupError as error:
            raise ValueError("the page tree is broken") from error
        return [
            _escape_nested_parens(stream) if _NESTED_PAREN.search(stream) else stream
            for stream in streams
        ]


def _parse_objects(content: bytes) -> _Objects:
    """Map each object number to the object's dictionary and raw stream."""
    objects, position = {}, 0
    while match := _OBJECT.search(content, position):
        position = match.end()
        if match[3]:
            length = _DIRECT_LENGTH.search(match[2])
            position = (
                position + int(length[1])
                if length
                else content.index(b"endstream", position)
            )
        objects[int(match[1])] = match[2], content[match.end() : position]
    return objects


def _parse_references(entries: bytes, name: bytes) -> list[int]:
    """Return the object numbers referenced by a dictionary entry."""
    entry = re.search(rb"/" + name + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", entries)
    return (
        [int(number) for number in re.findall(rb"(\d+)\s+\d+\s+R", entry[1])]
        if entry
        else []
    )


def _iter_pages(objects: _Objects, node: int, visited: set[int]) -> Iterator[bytes]:
    if node in visited:
        raise ValueError("the page tree has a loop")
    visited.add(node)
    entries, _ = objects[node]
    if b"/Kids" not in entries:
        yield entries
    for child in _parse_references(entries, b"Kids"):
        yield from _iter_pages(objects, child, visited)


def _decode_stream(entries: bytes, stream: bytes) -> bytes:
    for filter_name in re.findall(rb"/(\w+)Decode\b", entries):
        if filter_name != b"Flate":
            raise ValueError(
                f"/{filter_name.decode()}Decode needs a full PDF extractor"
            )
        stream = zlib.decompress(stream)
    return stream


def _escape_nested_parens(stream: bytes) -> bytes:
    """Escape parentheses nested in string literals, since a regular expression cannot match balanced pairs."""
    depth = 0

    def escape_if_nested(match: re.Match[bytes]) -> bytes:
        nonlocal depth
        prev_depth, depth = depth, max(
            depth + (match[0] == b"(") - (match[0] == b")"), 0
        )
        return (
            b"\\" + match[0]
            if prev_depth != depth and min(prev_depth, depth)
            else match[0]
        )

    return _ESCAPE_OR_PAREN.sub(escape_if_nested, stream)
