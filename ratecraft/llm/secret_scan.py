"""Detect credentials in text, including inside arbitrarily nested escapes, base64 and compression.

Each document has a worklist of layers. Each layer is scanned and then decoded into child layers until no new ones are
found. Findings are mapped back through the layers to code point offsets in the document. The scan needs no shuffle.
"""

import hashlib
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ratecraft.llm.corpus import text_or_empty
from ratecraft.llm.decoding import (
    COMPRESSIONS,
    ENCODED_PATTERN,
    DecodedText,
    Span,
    layers_under,
)

# Patterns by kind: a value assigned to a credential-like name, a cloud access key id, and a long hexadecimal key.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
_MIN_VALUE_LENGTH = 6
UNSCANNED = "unscanned"
_KINDS = (*PATTERNS, UNSCANNED)
# Twice the maximum compression ratio of a single gzip, zlib or zip layer.
MAX_EXPANSION = 2048
_MIN_DECODE_BUDGET = 2**24

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)


class _Layer(NamedTuple):
    """Offset mapping from a decoded layer back to the document. Does not retain the layer's text."""

    encoding: str
    source_span: Callable[[int, int], Span] | None
    parent: "_Layer | None"


def scan_secrets(
    docs: DataFrame, max_expansion: int | None = MAX_EXPANSION
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each input row, with findings sorted by start, kind and end.

    A finding has a ``kind``, the ``start`` and exclusive ``end`` of the match in code points of the original text,
    and its enclosing ``encodings``, outermost first (empty for a plaintext secret). Null and empty texts have no
    findings. Rows are scanned independently, so null ids and duplicate rows need no special handling. Other columns
    are ignored, and empty input returns an empty result.

    Nesting depth is unlimited. To guard against decompression bombs, each outermost stream, including its nested
    streams, may expand to ``max_expansion`` times the document's length or 16 MiB, whichever is larger. A stream over
    the limit is scanned up to it and also reported as ``unscanned``; the rest of the document is unaffected. Pass None
    to disable the limit. Memory use is a small multiple of the longest run of encoded data, and does not grow with
    decompressed size or escape depth.
    """
    return docs.select(
        "doc_id", findings(text_or_empty(), max_expansion).alias("findings")
    )


def findings(text: Column, max_expansion: int | None = MAX_EXPANSION) -> Column:
    """Return the findings for a non-null text column, as described in ``scan_secrets``."""
    result_type = DataType.fromDDL(_FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(result_type)
    prefilter_pattern = "|".join([*PATTERNS.values(), ENCODED_PATTERN])

    @arrow_udf(result_type)
    def scan(texts: pa.Array) -> pa.Array:
        results: list[list[dict]] = [[] for _ in range(len(texts))]
        # Prefilter with one vectorised search to skip texts that have nothing to match or decode.
        for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter_pattern)):
            results[row] = scan_layers(texts[row].as_py(), max_expansion)
        return pa.array(results, arrow_type)

    return scan(text)


def _find_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if not match.lastindex or len(match[1]) >= _MIN_VALUE_LENGTH:
                yield kind, *match.span()


def _map_span_to_document(
    layer: _Layer, start: int, end: int
) -> tuple[int, int, list[str]]:
    encodings = []
    while layer.parent:
        start, end = layer.source_span(start, end)
        encodings.append(layer.encoding)
        layer = layer.parent
    return start, end, encodings[::-1]


def scan_layers(document: str, max_expansion: int | None = MAX_EXPANSION) -> list[dict]:
    """Scan a document and its decoded layers depth first, and return the findings."""
    decode_budget = (
        sys.maxsize - 1
        if max_expansion is None
        else max(max_expansion * len(document), _MIN_DECODE_BUDGET)
    )
    encodings_by_match: dict[tuple[int, int, int], list[str]] = {}
    seen: set[tuple[bytes, Span]] = set()
    decompressed_sizes: Counter[Span] = Counter()
    # Each entry holds a layer, its next decoded child, and an iterator over its remaining children.
    worklist: list[tuple[_Layer, DecodedText, Iterator[DecodedText]]] = []

    def record_finding(layer: _Layer, kind: str, start: int, end: int) -> None:
        start, end, encodings = _map_span_to_document(layer, start, end)
        match_key = start, _KINDS.index(kind), end
        encodings_by_match[match_key] = min(
            encodings_by_match.get(match_key, encodings), encodings, key=len
        )

    def push_next_child(layer: _Layer, children: Iterator[DecodedText]) -> None:
        # Prefetching one child lets a layer's text be freed before its last child is processed.
        if decoded := next(children, None):
            worklist.append((layer, decoded, children))

    def scan(layer: _Layer, text: str) -> None:
        for match in _find_matches(text):
            record_finding(layer, *match)
        push_next_child(layer, layers_under(text, decode_budget + 1))

    scan(_Layer("", None, None), document)
    while worklist:
        parent, (encoding, text, source_span), children = worklist.pop()
        layer = _Layer(encoding, source_span, parent)
        start, end, encodings = _map_span_to_document(layer, 0, len(text))
        # Nested content maps to the outermost stream's span, and is skipped once that stream exceeds its budget.
        doc_span = start, end
        over_budget = (
            encoding in COMPRESSIONS and decompressed_sizes[doc_span] > decode_budget
        )
        if not over_budget or COMPRESSIONS.isdisjoint(encodings[:-1]):
            push_next_child(parent, children)
        if over_budget:
            continue
        if encoding in COMPRESSIONS:
            decompressed_sizes[doc_span] += len(text)
            if decompressed_sizes[doc_span] > decode_budget:
                record_finding(layer, UNSCANNED, 0, len(text))
        # Identical content at the same span indicates a cycle or another path to an already scanned layer.
        if (
            layer_key := (hashlib.sha256(text.encode()).digest(), doc_span)
        ) not in seen:
            seen.add(layer_key)
            scan(layer, text)
    return [
        {"kind": _KINDS[kind], "start": start, "end": end, "encodings": encodings}
        for (start, kind, end), encodings in sorted(encodings_by_match.items())
    ]
