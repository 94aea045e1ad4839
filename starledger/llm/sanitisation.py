"""Removing personal data, and the terms that give it away (Sánchez and Batet, "C-sanitized", 2016).

A protected entity ``c`` carries the information ``IC(c) = -log p(c)``, and a term ``t`` discloses
``PMI(c; t) = log(p(c | t) / p(c))`` of it. Their ratio is the term's disclosure: 1 if the term all
but names the entity, 0 if the two are independent. The probabilities are counted on the whole
corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    when,
)

from starledger.llm.arrays import (
    hash_combine,
    distinct,
    segments_to_arrow,
    mix64,
    concat_ranges,
    window_hashes,
)
from starledger.llm.batches import (
    TextTransform,
    annotate,
    flat_map_texts,
    compute_partial_counts,
)
from starledger.llm.frames import (
    get_broadcast_threshold,
    pack_documents,
    row_key,
    unique_column_name,
    unpack_documents,
)
from starledger.llm.hashed import HashedTable, SortedHashIndex
from starledger.llm.identifiers import (
    PREFILTER_PATTERN,
    normalize_identifier,
    find_identifiers,
)
from starledger.llm.spans import SPANS_TYPE, Span, rewrite
from starledger.llm.words import ALPHANUMERIC, TokenizedBatch, string_hashes
from starledger.operators.skew import skew_aware_join
from starledger.scratch import materialize

PROTECTED = "protected"
GENERALISED = "generalised"
REMOVED = "removed"


@dataclass(frozen=True)
class SanitisationPolicy:
    """Terms to protect in addition to identifiers, and the disclosure thresholds to apply.

    A term co-occurs with an entity if it appears anywhere in the same text. For entities mentioned
    in fewer than ``min_texts`` texts, it must appear within ``context_words`` of a mention.

    A term scoring at least ``generalise_at`` is replaced by its entry in ``broader_terms``, falling
    back to a name, number or term placeholder. A term scoring at least ``remove_at`` is removed.
    The thresholds always apply near an entity. To rule out chance co-occurrence, they only apply
    elsewhere if the term co-occurs with the same entity in at least ``min_texts`` non-duplicate
    texts.

    ``protected_terms`` and ``broader_terms`` take single words, with A-Z lowercased.
    """

    protected_terms: frozenset[str] = frozenset()
    broader_terms: tuple[tuple[str, str], ...] = ()
    context_words: int = 12
    min_texts: int = 3
    generalise_at: float = 0.9
    remove_at: float = 0.99


def _find_entity_mentions(
    texts: pa.Array, batch: TokenizedBatch, policy: SanitisationPolicy
) -> dict[int, list[Span]]:
    """Return protected entity spans by text index, omitting texts with no mentions."""
    candidates = np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    mentions = {
        text_idx: find_identifiers(texts[text_idx].as_py()) for text_idx in candidates
    }
    term_mask = pc.is_in(
        batch.terms, pa.array(policy.protected_terms, batch.terms.type)
    )
    is_protected = term_mask.to_numpy(zero_copy_only=False)[batch.ids]
    for text_idx in np.flatnonzero(batch.total(is_protected)):
        mentions[text_idx] = mentions.get(text_idx, []) + _get_word_spans(
            batch, text_idx, is_protected, PROTECTED
        )
    return {text_idx: spans for text_idx, spans in mentions.items() if spans}


def _get_word_spans(
    batch: TokenizedBatch, text_idx: int, mask: np.ndarray, kind: str
) -> list[Span]:
    text_mask = mask[batch.bounds[text_idx] : batch.bounds[text_idx + 1]]
    return [
        Span(kind, *offsets)
        for offsets in np.column_stack(batch.places(text_idx))[text_mask].tolist()
    ]


def _spans_to_word_ranges(
    batch: TokenizedBatch, text_idx: int, spans: list[Span]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open range of batch word indices that each span overlaps."""
    starts, ends = batch.places(text_idx)
    word_starts = np.searchsorted(ends, [span.start for span in spans], "right")
    word_ends = np.searchsorted(starts, [span.end for span in spans])
    return word_starts + batch.bounds[text_idx], word_ends + batch.bounds[text_idx]


def _extract_entity_contexts(texts: pa.Array, policy: SanitisationPolicy) -> dict:
    """Return one row per text that mentions ``entities``, with its distinct non-entity ``terms``.

    ``near`` lists the terms within the context window of each entity's mentions. ``family`` is the
    MinHash of the text's word bigrams, shared by duplicates and most near-duplicates.
    """
    batch = TokenizedBatch(texts, ALPHANUMERIC)
    entity_keys = []
    minhashes = []
    contexts = []
    terms = []
    for text_idx, spans in _find_entity_mentions(texts, batch, policy).items():
        text, (start, end) = (
            texts[text_idx].as_py(),
            batch.bounds[text_idx : text_idx + 2],
        )
        hashes = batch.term_hashes[batch.ids[start:end]]
        word_starts, word_ends = (
            indices - start for indices in _spans_to_word_ranges(batch, text_idx, spans)
        )
        non_entity_mask = np.ones(len(hashes), bool)
        non_entity_mask[concat_ranges(word_starts, word_ends - word_starts)] = False

        terms_by_entity: dict[str, set[int]] = {}
        for span, word_start, word_end in zip(spans, word_starts, word_ends):
            window = slice(
                max(word_start - policy.context_words, 0),
                word_end + policy.context_words,
            )
            entity_key = (
                str(hashes[word_start])
                if span.kind == PROTECTED
                else normalize_identifier(text, span)
            )
            terms_by_entity.setdefault(entity_key, set()).update(
                hashes[window][non_entity_mask[window]].tolist()
            )
        entity_keys += terms_by_entity
        contexts.append(list(map(list, terms_by_entity.values())))
        terms.append(np.unique(hashes[non_entity_mask]))
        minhashes.append(mix64(window_hashes(np.pad(hashes, 1), 2)).min() >> 1)
    entity_hashes = string_hashes(pa.array(entity_keys, pa.string()))
    return {
        "family": np.array(minhashes, np.int64),
        "entities": segments_to_arrow(
            entity_hashes, np.cumsum([0, *map(len, contexts)])
        ),
        "near": contexts,
        "terms": terms,
    }


def _count_texts_per_term(texts: pa.Array) -> dict:
    batch = TokenizedBatch(texts, ALPHANUMERIC)
    _, unique_indices = distinct(hash_combine([batch.text_numbers, batch.ids]))
    return {"key": batch.term_hashes, "count": np.bincount(batch.ids[unique_indices])}


def _compute_document_frequencies(corpus: DataFrame) -> DataFrame:
    counts = compute_partial_counts(
        corpus, TextTransform("key long, count long", _count_texts_per_term)
    )
    return counts.groupBy("key").agg(F.sum("count").alias("frequency"))


def _compute_disclosure_scores(
    contexts: DataFrame,
    frequencies: DataFrame,
    text_count: int,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Compute two maximum disclosure scores (``values``) for each term ``key``.

    The first only considers entity-term pairs seen in at least ``min_texts`` non-duplicate texts.
    The second considers all pairs.
    """
    dedup_count = count_distinct("family")
    exploded_entities = inline(arrays_zip("entities", "near")).alias("entity", "terms")
    mentions = contexts.select("row", "family", exploded_entities)
    entity_counts = mentions.groupBy("entity").agg(dedup_count.alias("mentioned"))
    mentions_with_counts = skew_aware_join(mentions, entity_counts, ["entity"], "inner")
    is_frequent = col("mentioned") >= policy.min_texts
    text_terms = contexts.select("row", "terms")
    pairs = (
        skew_aware_join(
            mentions_with_counts.filter(is_frequent).drop("terms"),
            text_terms,
            ["row"],
            "inner",
        )
        .unionByName(mentions_with_counts.filter(~is_frequent))
        .withColumn("key", explode("terms"))
        .groupBy("entity", "mentioned", "key")
        .agg(dedup_count.alias("together"), count("*").alias("with_copies"))
    )
    # Count duplicate texts once, in both the term frequency and the pair count.
    p_entity_given_term = col("together") / (
        col("frequency") - col("with_copies") + col("together")
    )
    information_content = -log(col("mentioned") / (text_count + 1))
    disclosure = 1 + log(p_entity_given_term) / information_content
    supported_disclosure = when(
        col("together") >= policy.min_texts, disclosure
    ).otherwise(0)
    return (
        skew_aware_join(materialize(pairs, "pairs").rows, frequencies, ["key"], "inner")
        .groupBy("key")
        .agg(
            array(F.max(supported_disclosure), F.max(disclosure))
            .cast("array<float>")
            .alias("values")
        )
    )


def _get_replacement(text: str, broader: dict[str, str], span: Span) -> str:
    if span.kind != GENERALISED:
        return "" if span.kind == REMOVED else f"[{span.kind.upper()}]"
    word = text[span.start : span.end]
    placeholder = (
        "[NUMBER]" if word[0].isdigit() else "[NAME]" if word[0].isupper() else "[TERM]"
    )
    return broader.get(word.encode().lower().decode(), placeholder)


def _mask_spans(text: str, spans: list[Span], broader: dict[str, str]) -> str:
    """Replace ``spans`` in ``text``, then rescan and mask until no identifiers remain.

    Masking can expose new matches. For example, a card number directly after an IP address is only
    detected once the address is masked, because their digits run together.
    """
    while spans:
        text = rewrite(text, spans, partial(_get_replacement, text, broader))
        spans = find_identifiers(text)
    return text


def _sanitise(
    texts: pa.Array,
    tail_entries: pa.Array,
    head: SortedHashIndex,
    policy: SanitisationPolicy,
) -> dict:
    batch = TokenizedBatch(texts, ALPHANUMERIC)
    tail = SortedHashIndex.from_arrow(*tail_entries.flatten().flatten(), width=2)
    supported_scores, max_scores = sum(
        index.find(batch.term_hashes)[0] for index in (head, tail)
    ).T

    spans_by_text = _find_entity_mentions(texts, batch, policy)
    disclosure = supported_scores[batch.ids]
    for text_idx, spans in spans_by_text.items():
        start, end = batch.bounds[text_idx : text_idx + 2]
        word_starts, word_ends = _spans_to_word_ranges(batch, text_idx, spans)
        word_starts = np.maximum(word_starts - policy.context_words, start)
        context_indices = concat_ranges(
            word_starts, np.minimum(word_ends + policy.context_words, end) - word_starts
        )
        disclosure[context_indices] = max_scores[batch.ids[context_indices]]

    generalise_mask = disclosure >= np.float32(policy.generalise_at)
    remove_mask = disclosure >= np.float32(policy.remove_at)
    for text_idx in np.flatnonzero(batch.total(generalise_mask)):
        spans = spans_by_text.setdefault(text_idx, [])
        word_starts, word_ends = _spans_to_word_ranges(batch, text_idx, spans)
        entity_indices = concat_ranges(word_starts, word_ends - word_starts)
        generalise_mask[entity_indices] = remove_mask[entity_indices] = False
        spans += _get_word_spans(
            batch, text_idx, generalise_mask & ~remove_mask, GENERALISED
        )
        spans += _get_word_spans(batch, text_idx, remove_mask, REMOVED)

    sanitised = [None] * len(texts)
    broader = dict(policy.broader_terms)
    for text_idx, spans in spans_by_text.items():
        sanitised[text_idx] = _mask_spans(texts[text_idx].as_py(), spans, broader)
    span_lists = [spans_by_text.get(text_idx, []) for text_idx in range(len(texts))]
    return {"personal_data": span_lists, "sanitised_text": sanitised}


@dataclass(frozen=True)
class Sanitiser:
    """Redacts text using a policy and the fitted scores of terms that reach its thresholds."""

    policy: SanitisationPolicy
    table: HashedTable

    @classmethod
    def fit(
        cls, corpus: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
    ) -> Sanitiser:
        """Fit disclosure scores from entity-term co-occurrences in all ``text`` of ``corpus``."""
        if not 0 < policy.generalise_at <= policy.remove_at:
            raise ValueError("generalise_at must be positive and at most remove_at")
        schema = "family long, entities array<long>, near array<array<long>>, terms array<long>"
        raw_contexts = flat_map_texts(
            corpus,
            TextTransform(schema, partial(_extract_entity_contexts, policy=policy)),
        )
        # The row IDs are nondeterministic, so materialize them before using them as a join key.
        contexts_with_ids = raw_contexts.withColumn(
            "row", monotonically_increasing_id()
        )
        contexts = materialize(contexts_with_ids, "contexts")
        frequencies = materialize(_compute_document_frequencies(corpus), "terms")
        scores = _compute_disclosure_scores(
            contexts.rows, frequencies.rows, corpus.count(), policy
        )
        is_risky = col("values")[1] >= lit(policy.generalise_at).cast("float")
        risky_terms = materialize(scores.filter(is_risky), "risky-terms")
        terms = risky_terms.rows.withColumn("frequency", lit(1))
        if HashedTable.entry_bytes(2) * risky_terms.row_count > get_broadcast_threshold(
            corpus
        ):
            # The table is too large to broadcast in full, so some lookups need a join. Include safe
            # terms too, so that frequent words resolve from the broadcast and skip the join.
            values = coalesce("values", lit([0, 0]).cast("array<float>"))
            terms = frequencies.rows.join(risky_terms.rows, "key", "left").withColumn(
                "values", values
            )
        table = HashedTable(terms, 2)
        for materialized in (contexts, frequencies, risky_terms):
            materialized.discard()
        return cls(policy, table)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``personal_data`` (the detected spans) and ``sanitised_text`` columns to ``docs``.

        Spans are ordered by kind, then start offset. The ``email``, ``ip``, ``card``, ``phone`` and
        ``protected`` entities come first and are masked as ``[EMAIL]`` and so on. They are followed
        by the terms ``generalised`` and ``removed`` under the policy. Identifiers exposed by these
        replacements are also masked.

        Null and empty texts have no spans and are left unchanged. Duplicate rows get identical
        results. Existing columns with the same names are overwritten.
        """
        head = self.table.head
        policy = self.policy
        entries_col = unique_column_name(docs, "fetched")
        transform = TextTransform(
            f"personal_data {SPANS_TYPE}, sanitised_text string",
            lambda texts, entries: _sanitise(texts, entries, head.value, policy),
            [col(entries_col)],
        )
        annotated = annotate(
            self._with_tail_entries(docs, entries_col), transform
        ).drop(entries_col)
        return annotated.withColumn(
            "sanitised_text", coalesce("sanitised_text", "text")
        )

    def sanitise(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with the sanitised text from :meth:`find`, keeping the input columns."""
        return unpack_documents(self.find(pack_documents(docs)), "sanitised_text")

    def _with_tail_entries(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the table entries for each document's non-broadcast terms."""
        head, tail = self.table.head, self.table.tail
        if tail is None:
            return docs.withColumn(
                output_col, lit(None).cast("array<struct<k: long, v: array<float>>>")
            )

        def find_missing_keys(texts: pa.Array) -> dict:
            batch = TokenizedBatch(texts, ALPHANUMERIC)
            missing_indices = np.flatnonzero(
                ~head.value.find(batch.term_hashes)[1][batch.ids]
            )
            bounds = np.searchsorted(missing_indices, batch.bounds)
            return {
                "keys": segments_to_arrow(
                    batch.term_hashes[batch.ids[missing_indices]], bounds
                )
            }

        join_key = unique_column_name(docs, "row")
        docs_with_keys = annotate(
            docs.select("text", row_key().alias(join_key)),
            TextTransform("keys array<long>", find_missing_keys),
        )
        lookup_keys = docs_with_keys.select(
            join_key, explode(array_distinct("keys")).alias("key")
        )
        entries = (
            skew_aware_join(
                lookup_keys, tail.filter(col("values")[1] > 0), ["key"], "inner"
            )
            .groupBy(join_key)
            .agg(collect_set(struct("key", "values")).alias(output_col))
        )
        return skew_aware_join(
            docs.withColumn(join_key, row_key()), entries, [join_key]
        ).drop(join_key)
