"""Tests for secret scanning through nested encodings."""

import base64
import bz2
import gzip
import hashlib
import io
import lzma
import random
import re
import tracemalloc
import zipfile
import zlib
from urllib.parse import quote, quote_plus

import pandas as pd
import zstandard

from ratecraft.llm import decoding, secret_scan
from ratecraft.llm.decoding import DecodedText
from ratecraft.llm.queries import secret_findings
from ratecraft.llm.secret_scan import scan_secrets
from tests.llm.corpora import documents, generate_text

# Fake credentials for testing; they do not grant access to anything.
PASSWORD_ASSIGNMENT = "password=madeUp123"
ACCESS_KEY = "AKIA" + "MADEUP0" * 3


def collect_findings(spark, texts, **options):
    rows = (
        scan_secrets(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(finding) for finding in row.findings] for row in rows]


def reference_matches(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assign_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def b64(data):
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


def test_plaintext_findings_match_reference_on_random_texts(spark):
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "abc",
        "0123456789ab",
        "AKIA",
        "Q7Q7Q7Q7",
        "é😀",
        " ",
        "%41",
    ]
    rng = random.Random(3)
    texts = [
        "token=token: abcdefg",
        *("".join(rng.choices(parts, k=60)) for _ in range(300)),
    ]
    plaintext_findings = [
        [finding[:3] for finding in row if not finding[3]]
        for row in collect_findings(spark, texts)
    ]
    assert plaintext_findings == [reference_matches(text) for text in texts]
    assert {kind for row in plaintext_findings for kind, *_ in row} == {
        "assign",
        "access",
        "hex",
    }


def test_each_encoding_is_decoded_and_mapped_to_source_offsets(spark):
    raw = PASSWORD_ASSIGNMENT.encode()
    encodings_by_blob = {
        quote(PASSWORD_ASSIGNMENT): ["escapes"],
        quote_plus(PASSWORD_ASSIGNMENT.replace("=", " = ")): ["escapes"],
        quote(quote(quote(PASSWORD_ASSIGNMENT))): ["escapes"] * 3,
        "".join(f"\\u{byte:04x}" for byte in raw): ["escapes"],
        "".join(f"&#{byte};" for byte in raw): ["escapes"],
        "".join(chr(byte + 0xFEE0) for byte in raw): ["escapes"],
        "\N{ZERO WIDTH SPACE}".join(PASSWORD_ASSIGNMENT): ["escapes"],
        b64(b64(raw)): ["base64", "base64"],
        b64(PASSWORD_ASSIGNMENT.encode("utf-16-be")[1:]).rstrip("="): [
            "base64",
            "escapes",
        ],
        quote(zlib.compress(raw, 9)): ["escapes", "zlib"],
        b64(bz2.compress(raw)).rstrip("="): ["base64", "bzip2"],
        b64(lzma.compress(raw + b" " * 300)).rstrip("="): ["base64", "xz"],
        quote(
            zstandard.compress(
                raw + b" password made up" * 20 + generate_text("filler", 300).encode()
            )
        ): ["escapes", "zstd"],
        b64(gzip.compress(b64(quote(PASSWORD_ASSIGNMENT)).encode(), mtime=0)).rstrip(
            "="
        ): ["base64", "gzip", "base64", "escapes"],
    }
    findings = collect_findings(
        spark, [f"😀é {blob} end" for blob in encodings_by_blob]
    )
    assert findings == [
        [("assign", 3, 3 + len(blob), encodings)]
        for blob, encodings in encodings_by_blob.items()
    ]


def test_base64_span_covers_only_the_secret(spark):
    wrapped = base64.encodebytes(b"." * 48 + ACCESS_KEY.encode() + b"." * 50).decode()
    truncated = b64(
        gzip.compress(f"{ACCESS_KEY} {generate_text('tail', 200)}".encode(), mtime=0)[
            :-40
        ]
    )
    wrapped_findings, prefixed_findings, truncated_findings = collect_findings(
        spark, [wrapped, "keys/" + b64(ACCESS_KEY), truncated]
    )
    assert wrapped_findings == [("access", 64, 99, ["base64"])]
    assert prefixed_findings == [("access", 5, 39, ["base64"])]
    assert [(finding[0], finding[3]) for finding in truncated_findings] == [
        ("access", ["base64", "gzip"])
    ]


def test_scans_every_zip_entry(spark):
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, content in {
            "app.env": PASSWORD_ASSIGNMENT,
            "notes/é.txt": generate_text("notes", 50),
            "key": ACCESS_KEY,
        }.items():
            zip_file.writestr(name, content)
    (first, second), truncated_findings = collect_findings(
        spark, [b64(archive.getvalue()), b64(archive.getvalue()[:27])]
    )
    assert (first[0], second[0]) == ("assign", "access") and first[3] == second[3] == [
        "base64",
        "zip",
    ]
    assert 0 == first[1] < first[2] < second[1] and not truncated_findings


def test_reports_zstandard_decompression_bomb():
    findings = secret_scan.scan_layers(
        b64(zstandard.compress(b" " * 50_000_000)), max_expansion=4
    )
    assert {finding["kind"] for finding in findings} == {"unscanned"}


def test_reports_decompression_bomb_but_not_random_data(spark):
    bomb = b64(gzip.compress(gzip.compress(b" " * 30_000_000)))
    bomb_findings, noise_findings = collect_findings(
        spark,
        [f"{PASSWORD_ASSIGNMENT} {bomb}", b64(random.Random(1).randbytes(60_000))],
    )
    assert [finding[0] for finding in bomb_findings][:2] == [
        "assign",
        "unscanned",
    ] and not noise_findings


def test_skips_only_content_beyond_expansion_limit():
    blob = b64(
        gzip.compress(
            f"{PASSWORD_ASSIGNMENT} {'filler ' * 3_000_000}{ACCESS_KEY}".encode()
        )
    )
    document = f"{blob} and then {b64(b64('0123456789abcdef' * 2))}"
    limited_kinds, unlimited_kinds = (
        {finding["kind"] for finding in secret_scan.scan_layers(document, limit)}
        for limit in (4, None)
    )
    assert limited_kinds == {"assign", "unscanned", "hex"} and unlimited_kinds == {
        "assign",
        "access",
        "hex",
    }


def test_finds_secrets_across_stream_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(decoding, "_PIECE_BYTES", 2_000)
    inner = gzip.compress(f"{generate_text('inner', 900)} {ACCESS_KEY}".encode())
    for payload in (
        ACCESS_KEY.encode(),
        inner,
        base64.encodebytes(inner),
        quote(inner).encode(),
    ):
        for n_words in range(255, 285, 2):
            stream = zlib.compress(
                b" ".join(
                    [
                        generate_text(0, n_words).encode(),
                        payload,
                        generate_text(1, 600).encode(),
                    ]
                )
            )
            assert [
                finding["kind"] for finding in secret_scan.scan_layers(b64(stream))
            ] == ["access"]


def test_decodes_deeply_nested_escapes_in_long_text_with_bounded_memory():
    prefix = generate_text("before", 35_000)
    payload = PASSWORD_ASSIGNMENT.replace("=", f"%{'25' * 299}3D")
    document = f"{prefix} {payload} {generate_text('after', 35_000)} {quote(PASSWORD_ASSIGNMENT)}"
    tracemalloc.start()
    deep, shallow = (
        finding
        for finding in secret_scan.scan_layers(document)
        if finding["kind"] == "assign"
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (document[deep["start"] : deep["end"]], deep["encodings"]) == (
        payload,
        ["escapes"] * 300,
    )
    assert document[shallow["start"] : shallow["end"]] == quote(
        PASSWORD_ASSIGNMENT
    ) and peak < 5 * len(document)


def test_segmented_unescaping_matches_full_text_unescaping(monkeypatch):
    rng = random.Random(5)
    payloads = [
        quote(PASSWORD_ASSIGNMENT),
        quote(quote(b64(ACCESS_KEY))),
        "\u200b" + ACCESS_KEY + "\u200b",
        "ab12" * 70,
        "&amp;",
    ]
    payloads += [
        quote(zlib.compress(f"{generate_text(0, 200)} {PASSWORD_ASSIGNMENT}".encode())),
        "token = " + "x." * 400,
        "%zz",
    ]
    parts = [
        f"{generate_text(i, rng.randint(0, 300))} {rng.choice(payloads)}"
        for i in range(360)
    ]
    texts = [" ".join(parts[start::30]) for start in range(30)]
    segmented_findings = list(map(secret_scan.scan_layers, texts))
    monkeypatch.setattr(decoding, "_QUIET_CHARACTERS", 10**6)
    assert segmented_findings == list(map(secret_scan.scan_layers, texts))


def test_cyclic_decoding_terminates(monkeypatch):
    def reverse_text(text, max_bytes):
        yield DecodedText(
            "mirror",
            text[::-1],
            lambda start, end: (len(text) - end, len(text) - start),
        )

    monkeypatch.setattr(secret_scan, "layers_under", reverse_text)
    findings = secret_scan.scan_layers("a " + ACCESS_KEY[::-1], max_expansion=1)
    assert findings == [
        {"kind": "access", "start": 2, "end": 27, "encodings": ["mirror"]}
    ]


def test_handles_edge_case_rows_and_empty_table(spark):
    long_text = f"{generate_text('long', 200_000)} {PASSWORD_ASSIGNMENT}"
    rows = [
        (1, None),
        (2, ""),
        (2, "\x00"),
        (None, PASSWORD_ASSIGNMENT),
        (3, PASSWORD_ASSIGNMENT),
        (3, PASSWORD_ASSIGNMENT),
        (4, long_text),
    ]
    actual = [
        (row.doc_id, [finding.end for finding in row.findings])
        for row in scan_secrets(documents(spark, rows)).collect()
    ]
    assert actual == [
        (1, []),
        (2, []),
        (2, []),
        (None, [18]),
        (3, [18]),
        (3, [18]),
        (4, [len(long_text)]),
    ]
    assert scan_secrets(documents(spark, [])).count() == 0


def test_query_reports_digest_spans_and_counts_of_plaintext_matches(spark, medium):
    result = (
        secret_findings(spark, medium)
        .toPandas()
        .merge(pd.read_parquet(f"{medium}/documents.parquet"))
    )
    assert len(result) == 1000 and result.n_assign.sum() > 0
    for row in result.itertuples():
        matches = reference_matches(row.text)
        spans = ",".join(":".join(map(str, match)) for match in matches)
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            spans.count(kind) for kind in ("assign", "access", "hex")
        ]
