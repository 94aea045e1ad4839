"""End-to-end CLI tests that chain commands as an operator would. All input is synthetic."""

import json

import pytest

from starledger.cli import build_parser, main
from starledger.plans.statements import get_sql_statement
from starledger.schemas import POSITION_SCHEMA
from tests.compare import assert_matches_sql, assert_rows


@pytest.fixture
def command(spark, tmp_path, odd_dir):
    """Return a CLI runner that expands ``~`` to ``tmp_path`` and ``^name`` to an edge-case table."""
    result_paths = []

    def expand_arg(arg: str) -> str:
        if arg.startswith("^"):
            return f"{odd_dir}/{arg[1:]}.parquet"
        return arg.replace("~", str(tmp_path))

    def run(line: str, save: bool = False):
        result_paths.append(f"{tmp_path}/result-{len(result_paths)}")
        main(
            [
                *map(expand_arg, line.split()),
                *(["--save", result_paths[-1]] if save else []),
            ]
        )
        return spark.read.parquet(result_paths[-1]) if save else None

    return run


@pytest.fixture
def files(tmp_path):
    lines = ["a,P,2,1702000000", "b,P,5,1705000000", "c,Q,3,1705000000", "broken"]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/ratings.csv").write_text("\n".join(lines))
    for name in ("Old", "New"):
        (tmp_path / f"{name}.json").write_text(json.dumps({"asin": "P", "title": name}))
    paths = {
        "source": "topic",
        "metadata": "Old.json",
        "checkpoint": "seen",
        "quarantine": "bad",
    }
    job_args = [f"--{flag}={tmp_path}/{name}" for flag, name in paths.items()]
    (tmp_path / "job").write_text("\n".join([*job_args, "--metadata-layout=lines"]))


def test_pipeline_from_ratings_file_to_monthly_reports(command, files, capsys):
    command("publish ~/inbox ~/topic")
    rankings_df = command(
        "ingest-and-answer @~/job --target ~/reviews --month 2024-01 --length 1",
        save=True,
    )
    expected = [
        ("top", 1, "P", 5.0, 1),
        ("bottom", 1, "Q", 3.0, 1),
        ("riser", 1, "P", 3.0, 1),
    ]
    assert_rows(rankings_df, expected)

    command("compact --table ~/reviews")
    command("refresh --table ~/reviews --metadata ~/New.json --metadata-layout lines")
    titles_df = command("show ~/reviews", save=True).select("id", "title")
    assert_rows(titles_df, [("aP", "New"), ("bP", "New"), ("cQ", None), ("NANA", None)])
    command("answer --table ~/reviews --month 2024-01")
    assert "riser" in capsys.readouterr().out
    command("folders ~/reviews")
    assert len(capsys.readouterr().out.splitlines()) == 1

    command("summarize --table ~/reviews --output ~/summary")
    command(
        "backfill --ratings ~/inbox --ratings-format lines --month 2023-12 --output ~/summary"
    )
    assert command("show ~/summary", save=True).count() == 3


def test_ingest_writes_to_created_index(command, files):
    command("publish ~/inbox ~/topic")
    command("create-index --output ~/index")
    command("ingest @~/job --target ~/index --push-to-index y --no-stand-ins --once")
    docs_df = command("show ~/index", save=True).select("id", "title")
    assert_rows(docs_df, [("aP", "Old"), ("bP", "Old"), ("cQ", None)])


def test_extra_fields_are_indexed_and_preserved_when_enabled(command, files, tmp_path):
    (tmp_path / "inbox/ratings.csv").write_text("ab,c,5,1\na,bc,2,1\nx,y,3,1")
    records = [
        {"asin": "c", "studio": "Outdated"},
        {
            "asin": "c",
            "title": "T",
            "brand": "First",
            "discs": [1, 2.50],
            "id": 7,
            "related": {},
        },
        {"asin": "bc", "brand": "Second", "discs": None},
    ]
    (tmp_path / "Old.json").write_text("\n".join(map(json.dumps, records)))
    command("publish ~/inbox ~/topic")
    command("create-index --output ~/index --further-fields")
    command("ingest @~/job --target ~/index --push-to-index Y --further-fields --once")
    documents = command("show ~/index", save=True).collect()
    assert {row.id: (row.title, row.further_fields or {}) for row in documents} == {
        "abc": ("T", {"brand": "Second", "discs": "[1,2.5]", "id": "7"}),
        "xy": (None, {}),
    }


def test_recover_reprocesses_quarantined_messages(command, files, tmp_path):
    (tmp_path / "inbox/ratings.csv").write_text("a;P;5;1\nbroken")
    command("publish ~/inbox ~/topic")
    command("ingest @~/job --target ~/reviews --no-stand-ins --once")
    command(
        "recover --quarantine ~/bad --table ~/reviews --receipts ~/receipts"
        " --metadata ~/New.json --metadata-layout lines"
    )
    assert_rows(
        command("show ~/reviews", save=True).select("id", "title"), [("aP", "New")]
    )
    assert_rows(command("show ~/bad", save=True).select("raw_line"), [["broken"]])


def test_file_imports(command, files):
    command(
        "load-metadata --files ~/New.json --layout lines --output ~/products --quarantine ~/q1"
    )
    assert_rows(
        command("show ~/products", save=True).select("asin", "title"), [("P", "New")]
    )
    command(
        "import-history --ratings ~/inbox --ratings-format lines --metadata ~/New.json"
        " --metadata-layout lines --output ~/history --quarantine ~/q2"
    )
    command(
        "import-folder --folder ~/inbox --checkpoint ~/seen --once --output ~/new --quarantine ~/q3"
    )
    for table, quarantine in (("history", "q2"), ("new", "q3")):
        assert command(f"show ~/{table}", save=True).count() == 3
        assert_rows(
            command(f"show ~/{quarantine}", save=True).select("raw_line"), [["broken"]]
        )


def test_loads_delimited_export(command, tmp_path):
    (tmp_path / "export.txt").write_text("P;'a;b';2.5\n")
    command("load-export --files ~/export.txt --separator ; --output ~/products")
    assert_rows(command("show ~/products", save=True), [("P", "a;b", 2.5, None, None)])


def test_catch_up_consumes_replayed_archive_within_batch_limit(
    command, capsys, odd_dir
):
    command("replay ^rating_messages ~/topic --batch-messages 400")
    limit = capsys.readouterr().out.split()[-1]
    command(
        f"catch-up --source ~/topic --batch-limit {limit} --checkpoint ~/seen --output ~/table"
    )
    delivered_df = command("show ~/table", save=True)
    expected_sql = (
        "SELECT topic, partition_id, msg_offset, raw_line FROM rating_messages"
    )
    assert_matches_sql(delivered_df.drop("batch_no"), expected_sql, odd_dir)
    assert delivered_df.groupBy("batch_no").count().filter("count > 400").isEmpty()


STREAM_ARGS = "--checkpoint ~/progress --once --output ~/table"
SOURCE_ARGS = f"--source ^rating_messages {STREAM_ARGS}"
CATALOG_ARGS = "--updates ^metadata_updates --metadata ^product_meta"

JOBS = {
    "stream_batch_metrics": f"follow-metrics {SOURCE_ARGS} --metadata ^product_meta",
    "stream_monthly_averages": f"follow-averages {SOURCE_ARGS}",
    "stream_trending_products": f"follow-activity {SOURCE_ARGS}",
    "stream_union_topics": f"follow-traffic --sources ^rating_messages {STREAM_ARGS}",
    "stream_dedupe_ratings": f"drop-repeats {SOURCE_ARGS}",
    "stream_dedupe_five_minutes": f"drop-resends {SOURCE_ARGS}",
    "stream_enrich_changing_metadata": f"enrich-on-arrival {SOURCE_ARGS} {CATALOG_ARGS}",
    "stream_metadata_updates": f"follow-products {CATALOG_ARGS} {STREAM_ARGS} --quarantine ~/q",
    "resume_from_committed_offsets": (
        f"resume {SOURCE_ARGS} --group table-loader --commits ~/log --initial-commits ^offset_commits"
    ),
}
READERS = {
    "stream_monthly_averages": "averages",
    "stream_trending_products": "trending",
}
BOOKKEEPING_COLUMNS = {
    "stream_metadata_updates": ["update_no"],
    "resume_from_committed_offsets": ["msg_id"],
    "stream_enrich_changing_metadata": [
        *POSITION_SCHEMA.names,
        "arrived_at",
        "changed_at",
    ],
}


@pytest.mark.parametrize("name", JOBS)
def test_job_output_matches_reference_sql(command, odd_dir, name):
    command(JOBS[name])
    output_df = command(f"{READERS.get(name, 'show')} ~/table", save=True)
    assert_matches_sql(
        output_df.drop(*BOOKKEEPING_COLUMNS.get(name, [])),
        get_sql_statement(name),
        odd_dir,
    )


def test_query_accepts_month_and_length_options(command, odd_dir):
    name = "top_bottom_products_of_month"
    rankings_df = command(
        f"query {name} {odd_dir} --month 2023-11 --length 2", save=True
    )
    sql = (
        get_sql_statement(name)
        .replace("2024-01", "2023-11")
        .replace("place <= 5", "place <= 2")
    )
    assert_matches_sql(rankings_df, sql, odd_dir, at_least=4)
    with pytest.raises(SystemExit, match="takes no month"):
        command(f"query reviewer_profiles {odd_dir} --month 2023-11")


@pytest.mark.parametrize(
    "line",
    ["publish ratings.csv", "answer --table t --month 2024-13", "query unknown data"],
)
def test_rejects_missing_or_invalid_arguments(line):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())
