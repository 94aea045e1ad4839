"""Detect and remove benchmark passages that have leaked into training documents.

Each text's words are streamed through a suffix automaton of the benchmark items. If the items need
several automata, a Bloom filter of all their windows (word n-grams) first selects candidate texts.
Only candidates are matched against each automaton, so the corpus is scanned twice regardless of
benchmark size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from starledger.llm.arrays import window_hashes
from starledger.llm.batches import TextTransform, annotate, flat_map_texts
from starledger.llm.bloom import BloomFilter
from starledger.llm.frames import (
    get_broadcast_threshold,
    pack_documents,
    row_key,
    unique_column_name,
    checkpoint_to_parquet,
    unpack_documents,
    with_result_columns,
)
from starledger.llm.spans import SPANS_TYPE, Span, rewrite
from starledger.llm.suffix_automaton import SuffixAutomaton
from starledger.llm.words import ALPHANUMERIC, TokenizedBatch
from starledger.operators.skew import skew_aware_join
from starledger.scratch import materialize

_MATCH_RESULT_SCHEMA = (
    "struct<hits: array<array<long>>, items: array<string>, longest: long>"
)
_RESULT_COLUMN_TYPES = {
    "n_words": "long",
    "n_hit": "long",
    "longest_match": "long",
    "item_ids": "array<string>",
    "leaks": SPANS_TYPE,
    "clean_text": "string",
}


@dataclass(frozen=True)
class DecontaminationConfig:
    """Leak detection thresholds and the size budget for each automaton's items.

    A match is a leak if it has at least ``min_words`` words or covers ``min_coverage`` of the item.
    An automaton takes about 200 times the size of its items, so benchmarks larger than
    ``automaton_bytes`` are sharded across several.
    """

    min_words: int = 10
    min_coverage: float = 1.0
    automaton_bytes: int = 1 << 20

    def window(self, num_words: int) -> int:
        """Return the minimum match length that counts as a leak for an item of ``num_words``."""
        return max(1, min(self.min_words, math.ceil(self.min_coverage * num_words)))

    def windows(self, items: TokenizedBatch) -> np.ndarray:
        """Return the :meth:`window` of each item, or 0 for items with no words."""
        return np.array(
            [size and self.window(size) for size in items.counts.tolist()], np.int64
        )


@dataclass
class _MatchResult:
    """Benchmark matches in one text; ``hits`` are ranges of word indices."""

    hits: list = field(default_factory=list)
    items: set = field(default_factory=set)
    longest: int = 0

    def add(self, hits: Iterable, items: Iterable[str], longest: int) -> None:
        self.hits += hits
        self.items.update(items)
        self.longest = max(self.longest, longest)

    def merged_hits(self) -> list[list[int]]:
        merged: list[list[int]] = []
        for start, end in sorted(map(tuple, self.hits)):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        return merged

    def spans(self, words: TokenizedBatch, text_index: int) -> list[Span]:
        starts, ends = words.places(text_index)
        return [
            Span("leak", starts[start], ends[end - 1])
            for start, end in self.merged_hits()
        ]


class _BenchmarkMatcher:
    """Matcher for one shard. Only the items are broadcast; each worker builds its own automaton."""

    def __init__(
        self, items: pa.Table, config: DecontaminationConfig, has_all_items: bool
    ):
        self._ids = items["item_id"].to_pylist()
        self._texts = items["text"].combine_chunks()
        self._limits = config
        self._has_all_items = has_all_items

    @cached_property
    def _index(self) -> tuple[pa.Array, int, SuffixAutomaton]:
        words = TokenizedBatch(self._texts, ALPHANUMERIC)
        items = [item.tolist() for item in np.split(words.ids, words.bounds[1:-1])]
        widths = [self._limits.window(len(item)) for item in items]
        min_width = min(
            (width for item, width in zip(items, widths) if item), default=1
        )
        return words.terms, min_width, SuffixAutomaton(items, widths)

    def find(self, words: TokenizedBatch) -> dict[int, _MatchResult]:
        """Return the matches, keyed by text index.

        An out-of-vocabulary word resets the automaton to its root, so only runs of in-vocabulary
        words at least as long as the shortest window are scanned.
        """
        vocabulary, min_width, automaton = self._index
        tokens = (
            pc.index_in(words.terms, vocabulary).fill_null(-1).to_numpy()[words.ids]
        )
        in_vocab = np.pad(tokens >= 0, 1)
        is_boundary = in_vocab[:-1] != in_vocab[1:]
        is_boundary[words.bounds] = True
        starts = np.flatnonzero(is_boundary & in_vocab[1:])
        ends = np.flatnonzero(is_boundary & in_vocab[:-1])
        is_long_enough = ends - starts >= min_width

        matches: dict[int, _MatchResult] = defaultdict(_MatchResult)
        for start, end in zip(
            starts[is_long_enough].tolist(), ends[is_long_enough].tolist()
        ):
            for hit_start, hit_end, length, items in automaton.occurrences(
                tokens[start:end].tolist()
            ):
                text_index = words.text_numbers[start]
                offset = start - words.bounds[text_index]
                item_ids = (self._ids[item] for item in items)
                matches[text_index].add(
                    [(offset + hit_start, offset + hit_end)], item_ids, length
                )
        return matches

    def cut(self, text: str, spans: list[Span]) -> str:
        """Remove ``spans`` and, if this matcher has all items, any new leaks the removal forms."""
        while spans:
            text = rewrite(text, spans, lambda _: "")
            if not self._has_all_items:
                break
            words = TokenizedBatch(pa.array([text]), ALPHANUMERIC)
            spans = self.find(words)[0].spans(words, 0)
        return text

    def report(self, texts: pa.Array, prior_matches: pa.Array) -> dict:
        """Build the result columns from this shard's matches and the ``prior_matches``."""
        words = TokenizedBatch(texts, ALPHANUMERIC)
        matches = self.find(words)
        for text_index, shard_results in enumerate(prior_matches.to_pylist()):
            for shard_result in shard_results or ():
                matches[text_index].add(**shard_result)

        rows = [(0, 0, [], [], None)] * len(texts)
        for text_index, result in matches.items():
            spans = result.spans(words, text_index)
            n_hit = sum(end - start for start, end in result.merged_hits())
            clean_text = self.cut(texts[text_index].as_py(), spans)
            rows[text_index] = (
                n_hit,
                result.longest,
                sorted(result.items),
                spans,
                clean_text,
            )
        return dict(zip(_RESULT_COLUMN_TYPES, [words.counts, *zip(*rows)]))


class _BenchmarkItems:
    """Deduplicated benchmark items, hashed into ``groups`` shards to limit automaton size."""

    def __init__(self, benchmark: DataFrame, config: DecontaminationConfig):
        items_df = benchmark.filter(col("text").isNotNull()).select(
            coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
            make_valid_utf8("text").alias("text"),
        )
        total_bytes = F.sum(octet_length("text") + octet_length("item_id"))
        materialized = materialize(items_df.distinct(), "items", weight=total_bytes)
        self._rows = materialized.rows
        self._bytes = materialized.measures["weight"] or 1
        self._limits = config
        self._context = benchmark.sparkSession.sparkContext
        self.groups = math.ceil(self._bytes / config.automaton_bytes)

    def matcher(self, shard: int) -> Broadcast:
        """Build and broadcast the :class:`_BenchmarkMatcher` for one shard."""
        shard_df = self._rows.filter(
            pmod(xxhash64("item_id", "text"), self.groups) == shard
        )
        return self._context.broadcast(
            _BenchmarkMatcher(shard_df.toArrow(), self._limits, self.groups == 1)
        )

    def screen(self, output_col: str) -> TextTransform:
        """Build a transform that computes ``n_words`` and flags candidates in ``output_col``."""
        config = self._limits

        def get_window_widths(texts: pa.Array) -> dict:
            return {
                "width": np.unique(config.windows(TokenizedBatch(texts, ALPHANUMERIC)))
            }

        widths_df = flat_map_texts(
            self._rows, TextTransform("width long", get_window_widths)
        ).filter("width > 0")
        widths = [width for (width,) in widths_df.distinct().collect()]

        def hash_item_windows(texts: pa.Array) -> np.ndarray:
            words = TokenizedBatch(texts, ALPHANUMERIC)
            hash_arrays = [np.empty(0, np.uint64)]
            item_widths = config.windows(words)
            for width in widths:
                hashes, text_indices = _hash_ngrams(words, width)
                hash_arrays.append(hashes[item_widths[text_indices] == width])
            return np.concatenate(hash_arrays)

        filter_bytes = min(self._bytes, get_broadcast_threshold(self._rows))
        broadcast_filter = self._context.broadcast(
            BloomFilter.of(self._rows, hash_item_windows, filter_bytes)
        )

        def flag_candidates(texts: pa.Array) -> dict:
            words = TokenizedBatch(texts, ALPHANUMERIC)
            is_candidate = np.zeros(len(texts), bool)
            for width in widths:
                hashes, text_indices = _hash_ngrams(words, width)
                is_candidate[
                    text_indices[broadcast_filter.value.candidates(hashes)]
                ] = True
            return {"n_words": words.counts, output_col: is_candidate}

        return TextTransform(f"n_words long, {output_col} boolean", flag_candidates)


def _hash_ngrams(words: TokenizedBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each ``width``-word n-gram that lies within one text."""
    hashes = window_hashes(words.term_hashes[words.ids], width)
    text_indices = words.text_numbers
    valid_starts = np.flatnonzero(
        text_indices[: len(hashes)] == text_indices[width - 1 :]
    )
    return hashes[valid_starts], text_indices[valid_starts]


def _materialize_matches(docs: DataFrame, matcher: Broadcast) -> DataFrame:
    """Materialize ``key`` and ``finding`` for matching documents, then destroy the broadcast."""

    def match_batch(texts: pa.Array) -> dict:
        rows = [None] * len(texts)
        for text_index, result in matcher.value.find(
            TokenizedBatch(texts, ALPHANUMERIC)
        ).items():
            rows[text_index] = (
                result.merged_hits(),
                sorted(result.items),
                result.longest,
            )
        return {"finding": rows}

    annotated_df = annotate(
        docs.select("doc_id", "text"),
        TextTransform(f"finding {_MATCH_RESULT_SCHEMA}", match_batch),
    )
    matched_df = annotated_df.filter(col("finding").isNotNull()).select(
        row_key().alias("key"), "finding"
    )
    materialized_df = materialize(matched_df.distinct(), "findings").rows
    matcher.destroy()
    return materialized_df


def _with_leak_columns(docs: DataFrame, items: _BenchmarkItems) -> DataFrame:
    """Add the result columns to ``docs``, making one pass per shard of ``items``."""
    shard_matches = [
        _materialize_matches(docs, items.matcher(shard))
        for shard in range(1, items.groups)
    ]
    key_col = unique_column_name(docs, "key")
    prior_matches_col = unique_column_name(docs, "earlier")
    if shard_matches:
        grouped_df = (
            reduce(DataFrame.union, shard_matches)
            .groupBy("key")
            .agg(collect_list("finding"))
        )
        docs = skew_aware_join(
            docs.withColumn(key_col, row_key()),
            grouped_df.toDF(key_col, prior_matches_col),
            [key_col],
        )
    else:
        docs = docs.withColumn(
            prior_matches_col, lit(None).cast(f"array<{_MATCH_RESULT_SCHEMA}>")
        )
    matcher = items.matcher(0)
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _RESULT_COLUMN_TYPES.items()
    )
    transform = TextTransform(
        schema,
        lambda *columns: matcher.value.report(*columns),
        [col(prior_matches_col)],
    )
    annotated_df = annotate(docs, transform).drop(key_col, prior_matches_col)
    return annotated_df.withColumn("clean_text", coalesce("clean_text", "text"))


def _build_leak_reports(candidates: DataFrame, items: _BenchmarkItems) -> DataFrame:
    """Return each distinct row's ``key`` and a ``report`` struct of its result columns.

    Removing a span joins the surrounding text, which can form a new match in another automaton.
    Modified texts are therefore rescanned until no matches remain.
    """
    deduplicated_df = candidates.select(
        "doc_id", "text", row_key().alias("key")
    ).dropDuplicates(["key"])
    pending_df = materialize(deduplicated_df, "suspects").rows
    report = struct(*_RESULT_COLUMN_TYPES)
    final_reports = []
    while True:
        annotated_df = _with_leak_columns(pending_df, items).select(
            "key",
            report.alias("report"),
            "doc_id",
            col("clean_text").alias("text"),
            "n_hit",
        )
        materialized = materialize(
            annotated_df, "reports", hit=count_if(col("n_hit") > 0)
        )
        final_reports.append(
            materialized.rows.filter("n_hit = 0").select("key", "report")
        )
        if not materialized.measures["hit"]:
            return reduce(DataFrame.union, final_reports)
        pending_df = materialized.rows.filter("n_hit > 0")
        report = col("report").withField("clean_text", col("clean_text"))


def _prefilter_and_find_leaks(docs: DataFrame, items: _BenchmarkItems) -> DataFrame:
    """Like :func:`_with_leak_columns`, but only Bloom filter candidates are matched and joined."""
    candidate_col, key_col, report_col = (
        unique_column_name(docs, name) for name in ("suspect", "key", "report")
    )
    flagged_df = annotate(docs.drop(*_RESULT_COLUMN_TYPES), items.screen(candidate_col))
    candidates = checkpoint_to_parquet(
        flagged_df.filter(col(candidate_col)).drop(candidate_col, "n_words")
    )
    reports = _build_leak_reports(candidates, items).toDF(key_col, report_col)
    joined_df = skew_aware_join(
        candidates.withColumn(key_col, row_key()), reports, [key_col], "inner"
    )
    defaults = [col("n_words"), lit(0), lit(0), array(), array(), col("text")]
    default_columns = {
        name: value.cast(dtype)
        for (name, dtype), value in zip(_RESULT_COLUMN_TYPES.items(), defaults)
    }
    clean_df = with_result_columns(
        flagged_df.filter(~col(candidate_col)).drop(candidate_col), **default_columns
    )
    return clean_df.union(
        joined_df.select("*", f"{report_col}.*").drop(key_col, report_col)
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Annotate ``docs`` with their overlap with the ``benchmark`` items (``item_id``, ``text``).

    Words are runs of letters and digits, with A-Z lowercased. A window is an n-gram of an item that
    meets either threshold in ``config``. A document word is a hit if it lies in a matching window.

    * ``n_words`` and ``n_hit``: the total and hit word counts.
    * ``longest_match``: the length of the longest shared word sequence that ends in a window.
    * ``item_ids``: the distinct ids of items with a window in the text, as sorted strings.
    * ``leaks``: the spans of the hit words.
    * ``clean_text``: the text with those spans removed.

    Null or empty text has no words and is left unchanged. Items with no words never match, and a
    null item id is reported as an empty string. Duplicate rows get the same result, and an empty
    benchmark produces no hits. Columns of the same name are overwritten.
    """
    items = _BenchmarkItems(benchmark, config)
    return (
        _with_leak_columns(docs, items)
        if items.groups == 1
        else _prefilter_and_find_leaks(docs, items)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Remove the leaks detected by :func:`find_leaks` from the ``text`` column of ``docs``.

    Documents that consist entirely of leaks are dropped. All others keep their columns.
    """
    annotated_df = find_leaks(pack_documents(docs), benchmark, config)
    retained_df = annotated_df.filter(
        (col("n_hit") == 0) | (col("n_hit") < col("n_words"))
    )
    return unpack_documents(retained_df, "clean_text")
