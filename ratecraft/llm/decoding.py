"""Decoders that remove one layer of encoding from a text and map decoded characters back to their source offsets.

Binary data is represented as Latin-1 text (one character per byte), so decoders can be chained in any order.

To keep decoded layers small, only the segment around a group of escapes is unescaped, and streams are decompressed in
chunks. Both are split only in plain text that shows no sign of an encoding, so nested payloads stay intact.
"""

import binascii
import bz2
import lzma
import re
import sys
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from html import unescape
from typing import NamedTuple

import numpy as np
import zstandard

Span = tuple[int, int]


class DecodedText(NamedTuple):
    """Decoded text, with a function that maps a decoded span to the corresponding source span."""

    encoding: str
    text: str
    source_span: Callable[[int, int], Span]


class _ZstdDecompressor:
    """Adapter that exposes a Zstandard frame through the standard library's decompressor interface.

    A few input bytes decompress to at most a few 128 KiB blocks.
    """

    def __init__(self) -> None:
        self.frame = zstandard.ZstdDecompressor().decompressobj()
        self.eof = False
        self.unused_data = b""

    def decompress(self, data: memoryview, max_length: int) -> bytes:
        content = self.frame.decompress(data)
        self.eof, self.unused_data = self.frame.eof, self.frame.unused_data
        return content[:max_length]


# Single-character encodings: percent, backslash and HTML escapes, UTF-8 bytes, and full-width or styled homoglyphs.
_ESCAPE_PATTERN = (
    r"%[0-9A-Fa-f]{2}|\\x[0-9A-Fa-f]{2}|[\\%]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}"
    r"""|&#[xX][0-9A-Fa-f]{1,6};|&#[0-9]{1,7};|&(?:amp|quot|apos|equals|colon);|\\["'/\\]"""
    "|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3}"
    "|[\xa0\u2000-\u200a\u3000\uff01-\uff5e\U0001d400-\U0001d7ff]"
)
# Non-printing characters. Stripping NUL also turns UTF-16 into plain text.
_INVISIBLE_CHARS = "\x00\xad\u200b\u200c\u200d\u2060\ufeff"
_BASE64 = "[A-Za-z0-9+/_-]"
# Magic bytes and decompressor factory for each compression format.
_COMPRESSION_FORMATS = {
    "gzip": ("\x1f\x8b\x08", partial(zlib.decompressobj, 31)),
    "zlib": ("\x78[\x01\\^\x9c\xda]", zlib.decompressobj),
    "bzip2": ("BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    "xz": ("\xfd7zXZ\x00", lzma.LZMADecompressor),
    "zstd": ("[(]\xb5/\xfd", _ZstdDecompressor),
    "zip": ("PK\x03\x04[\x00-\xff]{4}\x08\x00", partial(zlib.decompressobj, -15)),
}

# The shortest secret is 12 bytes, which encodes to 16 base64 characters.
_BASE64_START = _BASE64 + "{16}"
# Matches every text that any decoder would act on.
ENCODED_PATTERN = "|".join(
    [
        _ESCAPE_PATTERN,
        f"[{_INVISIBLE_CHARS}]",
        _BASE64_START,
        *(magic for magic, _ in _COMPRESSION_FORMATS.values()),
    ]
)

# Form encoding writes a space as "+". Treat it as one only next to a percent-encoded colon or equals sign.
_ESCAPE_RE = re.compile(
    rf"{_ESCAPE_PATTERN}|[{_INVISIBLE_CHARS}]+|\+(?=%3[AaDd])|\+(?<=%3[AaDd]\+)"
)
# Emails and key files wrap base64 in lines of 60 characters or more.
_BASE64_RUN_RE = re.compile(
    rf"{_BASE64_START}{_BASE64}*(?:(?<={_BASE64}{{60}})\r?\n{_BASE64}+)*"
)
_URL_SAFE = bytes.maketrans(b"-_", b"+/")

COMPRESSIONS = frozenset(_COMPRESSION_FORMATS)
_PIECE_BYTES = 2**22
# Text counts as plain where this many characters contain no control code, escape marker or base64 line.
_QUIET_CHARACTERS = 256
_ENCODING_HINT_RE = re.compile(rf"[\x00-\x08\x0e-\x1f%&\\]|{_BASE64}{{60}}")
_TOKEN_SEPARATOR_RE = re.compile("[^A-Za-z0-9+/_.=-]")


def layers_under(text: str, max_bytes: int) -> Iterator[DecodedText]:
    """Yield every result of decoding one layer of ``text``. Each stream is decompressed to at most ``max_bytes``."""
    yield from _decode_base64_runs(text)
    yield from _decompress_streams(text, max_bytes)
    yield from _decode_escaped_segments(text)


def _find_safe_boundary(text: str, start: int, direction: int) -> int | None:
    """Find the first token separator past a plain-text window, scanning forward (1) or backward (-1) from ``start``."""
    for window_start in range(
        start, len(text) if direction > 0 else 0, direction * _QUIET_CHARACTERS
    ):
        window_end = window_start + direction * _QUIET_CHARACTERS
        search_end = window_end + direction * _QUIET_CHARACTERS
        if search_end >= 0 and not _ENCODING_HINT_RE.search(
            text, *sorted([window_start, search_end])
        ):
            if separator := _TOKEN_SEPARATOR_RE.search(
                text, *sorted([window_end, search_end])
            ):
                return separator.start()
    return None


def _decode_escape(escape: str) -> str:
    """Decode one escape sequence. Invisible characters are dropped, and invalid escapes are returned unchanged."""
    if escape[0] in _INVISIBLE_CHARS:
        return ""
    if len(escape) == 1:
        return " " if escape == "+" else unicodedata.normalize("NFKC", escape)[:1]
    if escape[0] == "&":
        return unescape(escape)
    if escape[0] not in "%\\":
        return escape.encode("latin-1").decode(errors="ignore") or escape
    if len(escape) == 2:
        return escape[1]
    code_point = int(escape.strip("%\\xuU{}"), 16)
    return (
        chr(code_point)
        if code_point <= sys.maxunicode and not 0xD800 <= code_point <= 0xDFFF
        else escape
    )


class _UnescapedSegment:
    """Builder for an unescaped text segment. Source offsets are stored only for the escapes."""

    def __init__(self, start: int) -> None:
        self.parts: list[str] = []
        # One entry per replacement, after a leading sentinel: decoded end offset, source end offset and decoded length.
        self.ends = array("q", [0])
        self.source_ends = array("q", [start])
        self.lengths = array("b", [0])

    def add(self, unchanged: str, decoded: str, source_end: int) -> None:
        self.parts.append(unchanged + decoded)
        self.ends.append(self.ends[-1] + len(self.parts[-1]))
        self.source_ends.append(source_end)
        self.lengths.append(len(decoded))

    def finish(self, suffix: str) -> DecodedText:
        text, self.parts = "".join([*self.parts, suffix]), []
        return DecodedText("escapes", text, self.source_span)

    def source_span(self, start: int, end: int) -> Span:
        """Map a decoded span to its source span, excluding invisible characters just outside it."""
        start_index, end_index = (
            bisect_right(self.ends, offset) - 1 for offset in (start, end)
        )
        start += self.source_ends[start_index] - self.ends[start_index]
        end_index -= self.ends[end_index] == end and not self.lengths[end_index]
        return start, end + self.source_ends[end_index] - self.ends[end_index]


def _decode_escaped_segments(text: str) -> Iterator[DecodedText]:
    """Decode all escapes in each segment in one pass, yielding one layer rather than one per decoding order."""
    segment, cursor = None, 0
    for match in _ESCAPE_RE.finditer(text):
        if (decoded := _decode_escape(match[0])) == match[0]:
            continue
        unchanged = text[cursor : match.start()]
        if (
            segment
            and len(unchanged) > 4 * _QUIET_CHARACTERS
            and (end := _find_safe_boundary(unchanged, 0, 1))
        ):
            yield segment.finish(unchanged[:end])
            segment = None
        if not segment:
            n_skipped = _find_safe_boundary(unchanged, len(unchanged), -1) or 0
            segment = _UnescapedSegment(cursor + n_skipped)
            unchanged = unchanged[n_skipped:]
        segment.add(unchanged, decoded, cursor := match.end())
    if (
        segment
        and (
            last_segment := segment.finish(
                text[cursor : _find_safe_boundary(text, cursor, 1)]
            )
        ).text
    ):
        yield last_segment


def _decode_base64_runs(text: str) -> Iterator[DecodedText]:
    """Decode each base64 run at all four alignments, since a path or word may directly precede the payload."""
    for match in _BASE64_RUN_RE.finditer(text):
        wrapped = match[0].encode()
        positions = match.start() + np.flatnonzero(
            np.frombuffer(wrapped, np.uint8) > 0x20
        )
        encoded = wrapped.translate(_URL_SAFE, b"\r\n")
        for offset in range(min(4, len(encoded) - 15)):
            n_bytes = (len(encoded) - offset) * 3 // 4
            data = binascii.a2b_base64(
                encoded[offset:] + b"A" * ((offset - len(encoded)) % 4)
            )[:n_bytes]
            yield DecodedText(
                "base64",
                data.decode("latin-1"),
                partial(_base64_source_span, positions[offset:]),
            )


def _base64_source_span(places: np.ndarray, start: int, end: int) -> Span:
    return int(places[start * 4 // 3]), int(places[(end * 4 - 1) // 3]) + 1


def _decompress_streams(text: str, max_bytes: int) -> Iterator[DecodedText]:
    """Decompress embedded streams. Spans map to the whole stream, since any part may depend on any earlier part."""
    data = None
    for encoding, (magic, factory) in _COMPRESSION_FORMATS.items():
        for header in re.finditer(magic, text):
            data = data or memoryview(text.encode("latin-1", "replace"))
            start = (
                _zip_entry_start(data, header.start())
                if encoding == "zip"
                else header.start()
            )
            n_read = sum(
                n_consumed
                for _, n_consumed in _read_stream(factory(), data[start:], max_bytes)
            )
            stream_span = header.start(), start + n_read
            for chunk in _iter_overlapping_chunks(
                content
                for content, _ in _read_stream(factory(), data[start:], max_bytes)
            ):
                yield DecodedText(
                    encoding, chunk, lambda *_, stream_span=stream_span: stream_span
                )


def _iter_overlapping_chunks(blocks: Iterator[bytes]) -> Iterator[str]:
    """Yield overlapping chunks of a few megabytes, each starting at the previous chunk's last safe boundary."""
    buffer, target_size = bytearray(), _PIECE_BYTES
    for block in blocks:
        buffer += block
        if len(buffer) >= target_size:
            chunk = buffer.decode("latin-1")
            if boundary := _find_safe_boundary(chunk, len(chunk), -1):
                yield chunk
                del buffer[:boundary]
            target_size = max(2 * len(buffer), _PIECE_BYTES)
    if buffer:
        yield buffer.decode("latin-1")


def _zip_entry_start(data: memoryview, header_start: int) -> int:
    """Return the offset of a ZIP entry's data.

    The local file header is 30 bytes long, and its last four bytes hold the lengths of the two fields that follow it.
    """
    return (
        header_start
        + 30
        + sum(
            int.from_bytes(
                data[header_start + offset : header_start + offset + 2], "little"
            )
            for offset in (26, 28)
        )
    )


def _read_stream(
    decompressor, data: memoryview, max_bytes: int
) -> Iterator[tuple[bytes, int]]:
    """Yield ``(content, bytes consumed)`` in small steps, so a corrupt stream still yields data up to the error."""
    for offset in range(0, len(data), 16):
        chunk = data[offset : offset + 16]
        try:
            content = decompressor.decompress(chunk, max_bytes)
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            return
        yield content, len(chunk) - len(decompressor.unused_data)
        max_bytes -= len(content)
        if decompressor.eof or not max_bytes:
            return
