"""Tests for PII detection and sanitisation. All names, addresses and numbers are synthetic."""

import hashlib
import math
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starledger.llm import queries
from starledger.llm.identifiers import find_identifiers
from starledger.llm.sanitisation import SanitisationPolicy, Sanitiser
from starledger.llm.words import string_hashes
from starledger.sources.tables import read_table
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import column, make_documents, make_unique_words


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_luhn_valid(value):
    weighted = [
        digit * (1 + n % 2) for n, digit in enumerate(extract_digits(value)[::-1])
    ]
    return sum(digit - 9 * (digit > 9) for digit in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    "a",
    "@b.c",
    "@",
    "_",
    ".",
    "1.",
    "255.",
    "0256",
    "00",
    "+1 (",
    "4111 ",
    "1111",
    "-",
    " ",
    "é",
]


def find_reference_identifiers(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def make_letter(letter_id, ending):
    return " ".join(
        [*make_unique_words(f"letter{letter_id}", 400), *["so"] * 12, ending]
    )


def make_letter_corpus():
    """Build texts where Zorblat always, Quux usually and ``regards`` rarely co-occurs with an email."""
    texts = [make_letter(n, "regards Zorblat of Quux, Z@example.org") for n in range(6)]
    texts += [make_letter(6, "visit Quux")] + [
        make_letter(n, "regards") for n in range(7, 200)
    ]
    return texts + [make_letter(200, "Plugh +1 (555) 010-0199")] * 40


@settings(deadline=None, derandomize=True, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == find_reference_identifiers(text)


def test_long_runs_take_linear_time():
    start_time = time.monotonic()
    assert (
        find_identifiers(f"{'a' * 500_000} @ {'7' * 500_000} {'9' * 5000}.1.1.1") == []
    )
    assert time.monotonic() - start_time < 10


def test_disclosure_is_pmi_divided_by_information_content(spark):
    table = Sanitiser.fit(
        make_documents(spark, make_letter_corpus()),
        SanitisationPolicy(generalise_at=0.01),
    ).table
    values, _ = table.head.value.find(
        string_hashes(pa.array(["zorblat", "quux", "regards", "plugh"]))
    )
    information_content = -math.log(6 / 241)
    expected = [
        math.log(posterior / (6 / 241)) / information_content
        for posterior in (1, 6 / 7, 6 / 199)
    ]
    assert values[:, 0].tolist() == pytest.approx([*expected, 0], rel=1e-5)
    assert values[:, 1].tolist() == pytest.approx([*expected, 1], rel=1e-5)


def test_disclosive_terms_are_removed_or_generalised_across_corpus(spark, either_size):
    texts = make_letter_corpus()
    sanitiser = Sanitiser.fit(make_documents(spark, texts))
    sanitised_df = sanitiser.sanitise(make_documents(spark, texts))
    results = column(sanitised_df, "text")
    assert results[0].endswith("so regards   [NAME], [EMAIL]")
    assert results[6].endswith("so visit [NAME]")
    assert results[7:200] == texts[7:200]
    assert results[200].endswith("so  [PHONE]")
    # The 40 duplicates count as one observation, too few to redact the term in texts with no entity.
    assert column(sanitiser.sanitise(make_documents(spark, ["Plugh"])), "text") == [
        "Plugh"
    ]
    assert column(sanitised_df, "n_chars") == [len(text) for text in results]


def test_term_far_from_recurring_entity_gets_full_weight(spark, either_size):
    texts = [f"Zorblat Quux {make_letter(n, 'Z@example.org')}" for n in range(2)]
    texts += [f"Zorblat {make_letter(2, 'Quux Z@example.org')}"]
    texts += [f"Plugh {make_letter(n, 'P@example.org')}" for n in (3, 4, 4, 4)]
    docs_df = make_documents(
        spark, texts + [make_letter(n, "regards") for n in range(5, 60)]
    )
    results = column(Sanitiser.fit(docs_df).sanitise(docs_df), "text")
    masked = [re.sub(r".@example\.org", "[EMAIL]", text) for text in texts]
    assert results[:3] == [re.sub("Zorblat|Quux", "", text) for text in masked[:3]]
    # The other address is in too few distinct texts (two) to be recurring, so distant terms are kept.
    assert results[3:7] == masked[3:]


def test_policy_masks_protected_terms_and_substitutes_broader_terms(spark):
    endings = ["Fooitis: takes barzol"] * 6 + ["sells Barzol"] + ["takes a walk"] * 100
    texts = [make_letter(n, ending) for n, ending in enumerate(endings)]
    policy = SanitisationPolicy(
        frozenset(["fooitis"]), broader_terms=(("barzol", "medicine"),)
    )
    findings_df = Sanitiser.fit(make_documents(spark, texts), policy).find(
        make_documents(spark, endings[5:8])
    )
    expected = ["[PROTECTED]: takes medicine", "sells medicine", "takes a walk"]
    assert column(findings_df, "sanitised_text") == expected
    assert column(findings_df, "personal_data")[0] == [
        ("protected", 0, 7),
        ("generalised", 15, 21),
    ]


def test_identifier_exposed_by_masking_is_also_masked(spark):
    docs_df = make_documents(
        spark, ["10.0.0.1 4111 1111 1111 1111", "a@b.c7 4111111111111111"]
    )
    sanitised_df = Sanitiser.fit(make_documents(spark, make_letter_corpus())).sanitise(
        docs_df
    )
    assert column(sanitised_df, "text") == ["[IP] [CARD]", "[EMAIL] [CARD]"]


def test_personal_data_findings_include_all_reference_spans(spark, medium_dir):
    expected = {}
    for doc_id, text in collect_rows(
        read_table(spark, medium_dir, "documents").select("doc_id", "text")
    ):
        spans = find_reference_identifiers(text or "")
        spans_str = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected[doc_id] = (
            doc_id,
            *counts,
            hashlib.sha256(spans_str.encode()).hexdigest(),
            spans_str,
        )
    findings_df = queries.personal_data_findings(spark, medium_dir)
    assert_rows(findings_df.drop("spans"), [row[:-1] for row in expected.values()])
    assert all(
        row.spans.startswith(expected[row.doc_id][-1]) for row in findings_df.collect()
    )
