"""Detect credentials using a keyword prefilter, regexes anchored at each hit, and checksums."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from starledger.llm.batches import TextTransform, annotate
from starledger.llm.checksums import (
    BASE58,
    passes_base58check,
    passes_bech32,
    passes_crc32_base62,
)
from starledger.llm.spans import SPANS_TYPE, Span, rewrite


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Every valid match of ``pattern`` must start with one of ``keywords``. Keyword matching is
    case-insensitive and treats all hexadecimal digits as equivalent. A match is accepted if its
    ``value`` group (or the full match, if there is none) has at least ``min_length`` characters and
    passes ``checksum``.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    min_length: int = 0
    checksum: Callable[[str], bool] | None = None

    @cached_property
    def compiled(self) -> re.Pattern:
        """The compiled pattern, with ASCII-only case folding and character classes."""
        return re.compile(self.pattern, re.ASCII)

    def accepts(self, match: re.Match) -> bool:
        """Return whether ``match`` meets the minimum length and passes the checksum, if any."""
        value = match.groupdict().get("value") or match[0]
        return len(value) >= self.min_length and (
            self.checksum is None or self.checksum(value)
        )


# Generic credential patterns: assignments, cloud access key IDs and hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_length=12,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", ("0" * 16,), r"[0-9a-f]+", min_length=16),
)

# Published token and private key formats.
FORMAT_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36,}",
        checksum=passes_crc32_base62,
    ),
    SecretRule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", checksum=passes_crc32_base62),
    SecretRule(
        "wallet", ("xprv",), f"xprv[{BASE58}]{{107}}", checksum=passes_base58check
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}",
        checksum=passes_bech32,
    ),
    SecretRule(
        "pem",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z]+ |)PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END \1PRIVATE KEY-----",
    ),
)

_NORMALISATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else bytes([byte]).lower()[0]
    for byte in range(256)
)


def _folded(text: str) -> str:
    """Normalise ``text`` for keyword matching, preserving code point offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALISATION_TABLE).decode("ascii")
    )


class SecretScanner:
    """Scans text for secrets, using an Aho-Corasick automaton of rule keywords as a prefilter."""

    def __init__(self, rules: Sequence[SecretRule]):
        rules_by_keyword = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[_folded(keyword)].append(rule_idx)
        if not rules_by_keyword:
            raise ValueError("at least one rule with a keyword is needed")
        self._rules = rules
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), rule_indices))
        self._automaton.make_automaton()

    def find(self, text: str) -> list[Span]:
        """Return accepted matches ordered by start, then rule. A rule's matches never overlap."""
        hits = {
            (last_idx + 1 - length, rule_idx)
            for last_idx, (length, rule_indices) in self._automaton.iter(_folded(text))
            for rule_idx in rule_indices
        }
        spans, last_end_by_rule = [], defaultdict(int)
        for start, rule_idx in sorted(hits):
            rule = self._rules[rule_idx]
            if start >= last_end_by_rule[rule_idx] and (
                match := rule.compiled.match(text, start)
            ):
                last_end_by_rule[rule_idx] = match.end()
                if rule.accepts(match):
                    spans.append(Span(rule.kind, *match.span()))
        return spans


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES
) -> DataFrame:
    """Add ``secrets`` (the detected spans) and ``redacted_text``, which masks them as ``[SECRET]``.

    Matches of the same kind are leftmost and non-overlapping, and the text inside a rejected match
    is not rescanned by that rule. Spans are ordered by start offset, then position in ``rules``.

    Null and empty texts have no spans and are left unchanged. Duplicate rows get identical results.
    Existing columns with the same names are overwritten.
    """
    scanner = SecretScanner(rules)

    def scan_batch(texts: pa.Array) -> dict:
        results = [(text, scanner.find(text)) for text in texts.to_pylist()]
        redacted = [
            rewrite(*result, lambda _: "[SECRET]") if result[1] else None
            for result in results
        ]
        return {"secrets": [spans for _, spans in results], "redacted_text": redacted}

    scanned = annotate(
        docs, TextTransform(f"secrets {SPANS_TYPE}, redacted_text string", scan_batch)
    )
    return scanned.withColumn("redacted_text", coalesce("redacted_text", "text"))
