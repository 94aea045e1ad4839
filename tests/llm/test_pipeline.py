"""Tests for the corpus pipeline on injected cases. Toxic terms and addresses are synthetic."""

import pickle
import random
import tracemalloc

import numpy as np
import pytest

import corpus_pipeline
from starledger.llm import near_duplicates, queries
from starledger.operators.skew import rows_per_task, disable_codegen_if_small
from starledger.scratch import materialize
from starledger.sources.tables import read_table
from tests.builders import make_df
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, make_unique_words, prose

RNG = random.Random(11)
BENCHMARK_ITEM = " ".join(make_unique_words("question", 15))
CLEAN_DOCS = {n: prose(RNG, 80) for n in range(200)}
TOXIC_DOCS = {
    n: f"{prose(RNG, 40)} snarp {prose(RNG, 40)} snarp" for n in range(200, 250)
}
DUPLICATE_DOCS = {250: CLEAN_DOCS[0], 251: CLEAN_DOCS[1] + " and more"}
DOCS_TO_REDACT = {
    252: f"start {BENCHMARK_ITEM} end",
    253: "ka to someone@example.org vik",
}
BLANK_DOCS = {254: "", 255: None}


def write_tables(spark, folder, texts):
    docs = [
        (n, text, "en", f"src{n % 12}", len(text or "")) for n, text in texts.items()
    ]
    label_rows = [(n, 1, int(n in TOXIC_DOCS)) for n in texts if n < 240]
    make_df(spark, DOCUMENT_SCHEMA, docs).write.parquet(f"{folder}/documents.parquet")
    labels = make_df(spark, "doc_id long, quality int, toxic int", label_rows)
    labels.write.parquet(f"{folder}/labels.parquet")
    items = [(1, BENCHMARK_ITEM)] if texts else []
    make_df(spark, "item_id long, text string", items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    texts = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | DOCS_TO_REDACT | BLANK_DOCS
    return write_tables(spark, tmp_path_factory.mktemp("planted"), texts)


def test_each_stage_only_changes_targeted_documents(spark, planted_dir):
    decontaminated = CLEAN_DOCS | DOCS_TO_REDACT | BLANK_DOCS | {252: "start  end"}
    masked = decontaminated | {253: "ka to [EMAIL] vik"}
    expected = [
        CLEAN_DOCS | DUPLICATE_DOCS | DOCS_TO_REDACT | BLANK_DOCS,
        CLEAN_DOCS | DOCS_TO_REDACT | BLANK_DOCS,
        decontaminated,
        masked,
    ]
    docs = original = read_table(spark, planted_dir, "documents")
    for (_, stage), texts in zip(corpus_pipeline.STAGES, expected):
        docs = materialize(stage(spark, docs, planted_dir), "stage").rows
        assert docs.schema == original.schema
        expected_rows = [(n, text, len(text or "")) for n, text in texts.items()]
        assert_rows(docs.select("doc_id", "text", "n_chars"), expected_rows)

    mix = collect_rows(
        corpus_pipeline.run(spark, planted_dir).select("doc_id", "text", "n_tokens")
    )
    assert all(text and masked[doc_id] == text for doc_id, text, _ in mix)
    assert 0.8 * 200 * 80 <= sum(n_tokens for *_, n_tokens in mix) <= 0.9 * 200 * 80


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    mix = corpus_pipeline.run(spark, write_tables(spark, tmp_path, {}))
    assert mix.collect() == [] and mix.columns[-3:] == ["domain", "n_tokens", "epoch"]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_edge_case_rows_and_clashing_columns(
    spark, planted_dir, name, stage
):
    extra_columns = [
        "toxicity",
        "clean_text",
        "sanitised_text",
        "document",
        "row",
        "_key",
        "_text",
        "count",
    ]
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *[f"{column} string" for column in extra_columns]]
    )
    rows = [
        (None, CLEAN_DOCS[0], None, None, None),
        (1, None, "en", "src1", 5),
        (2, "", "en", None, 0),
    ]
    rows += [
        (3, prose(RNG, 50_000), "de", "src1", 1),
        *[(4, CLEAN_DOCS[4], "en", "src2", 2)] * 2,
    ]
    rows = [(*row, *extra_columns) for row in rows]
    result = stage(spark, make_df(spark, schema, rows), planted_dir)
    if name == "mixing":
        assert {row[:-3] for row in collect_rows(result)} == {
            row for row in rows if row[1]
        }
    else:
        assert_rows(result, rows[:-1] if name == "near_duplicates" else rows)


def test_toxicity_model_pickle_round_trip_has_low_peak_memory(spark, planted_dir):
    model = queries.train_toxicity_model(spark, planted_dir)
    tracemalloc.start()
    unpickled = pickle.loads(pickle.dumps(model))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    table = model.embeddings.table
    assert peak < table.nbytes / 10
    assert table.any() and np.array_equal(unpickled.embeddings.table, table)
    table[-1] = 0.25
    assert np.array_equal(pickle.loads(pickle.dumps(model)).embeddings.table, table)


def test_codegen_is_enabled_for_corpus_and_disabled_for_small_edge_sets(
    spark, planted_dir, monkeypatch
):
    conf_key = "spark.sql.codegen.wholeStage"
    codegen_enabled = {}

    def spy_materialize(df, purpose, **metrics):
        codegen_enabled[purpose] = spark.conf.get(conf_key) == "true"
        return materialize(df, purpose, **metrics)

    monkeypatch.setattr(near_duplicates, "materialize", spy_materialize)
    near_duplicates.drop_near_duplicates(read_table(spark, planted_dir, "documents"))
    assert all(
        codegen_enabled[purpose] for purpose in ("sketches", "spokes", "surplus")
    )
    assert not any(
        codegen_enabled[purpose]
        for purpose in ("candidates", "links", "prefixes", "queued")
    )
    with disable_codegen_if_small(
        spark, rows_per_task(spark) * spark.sparkContext.defaultParallelism + 1
    ):
        assert spark.conf.get(conf_key) == "true"
