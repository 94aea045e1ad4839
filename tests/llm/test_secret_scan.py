"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starledger.llm import checksums, queries
from starledger.llm.secret_scan import (
    FORMAT_RULES,
    GENERIC_RULES,
    SecretScanner,
    scan_secrets,
)
from starledger.sources.tables import read_table
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import column, make_documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
TEXT_FRAGMENTS = [
    "token",
    "PassWord",
    "secre",
    "api_",
    "Key",
    "toKen",
    "=",
    ": ",
    "'",
    " ",
    "🎬",
    "AKIA",
]
TEXT_FRAGMENTS += ["0123abcd", "ABCDEF12", "x", "9", "passwd='"]


def find_reference_secrets(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(value, alphabet, length):
    base = len(alphabet)
    return "".join(
        alphabet[value // base**power % base] for power in reversed(range(length))
    )


def make_token_with_crc(prefix):
    body = "MadeUpForTheTest".ljust(30, "x")
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)


def make_wallet_key():
    raw = bytes.fromhex("0488ade4") + bytes(74)
    raw += hashlib.sha256(hashlib.sha256(raw).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(raw, "big"), checksums.BASE58, 111)


@settings(deadline=None, derandomize=True, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=10, max_size=40).map("".join))
def test_keyword_prefiltered_scan_matches_full_scan(text):
    assert SecretScanner(GENERIC_RULES).find(text) == find_reference_secrets(text)


@pytest.mark.parametrize(
    ("kind", "token"),
    [
        ("github", make_token_with_crc("ghp_")),
        ("npm", make_token_with_crc("npm_")),
        ("wallet", make_wallet_key()),
    ],
)
def test_token_detection_requires_valid_checksum(kind, token):
    scanner = SecretScanner(FORMAT_RULES)
    corrupted_token = token[:20] + "Z" + token[21:]
    assert scanner.find(f"é {token}.") == [(kind, 2, 2 + len(token))]
    assert scanner.find(f"é {corrupted_token}.") == []


def test_bech32_validates_spec_test_vectors():
    assert checksums.passes_bech32("A12UEL5L") and not checksums.passes_bech32(
        "A12UEL5M"
    )
    assert checksums.passes_bech32(f"abcdef1{checksums.BECH32}mqqqxw")


def test_overlapping_secrets_are_redacted_as_one_span(spark):
    key = "-----BEGIN EC PRIVATE KEY-----\nTWFkZSB1cA==\n-----END EC PRIVATE KEY-----"
    texts = [
        f"🎬 token = '{'ab' * 10}' and\n{key}\n",
        "z" * 2_000_000 + "AKIA" + "X" * 16,
        "clean",
        None,
    ]
    scanned_df = scan_secrets(make_documents(spark, texts))
    kinds = [[span.kind for span in spans] for spans in column(scanned_df, "secrets")]
    assert kinds == [["assign", "hex", "pem"], ["access"], [], []]
    expected = [
        "🎬 [SECRET]' and\n[SECRET]\n",
        "z" * 2_000_000 + "[SECRET]",
        "clean",
        None,
    ]
    assert column(scanned_df, "redacted_text") == expected


def test_secret_findings_match_full_scan(spark, medium_dir):
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, medium_dir, "documents").select("doc_id", "text")
    ):
        spans = find_reference_secrets(text or "")
        spans_str = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans_str.encode()).hexdigest(), spans_str)
        )
    assert any(row[-1] for row in expected)
    assert_rows(queries.secret_findings(spark, medium_dir), expected)
