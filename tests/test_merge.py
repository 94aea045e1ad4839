"""Tests that merging by key matches row-by-row upserts, regardless of batch boundaries."""

from hypothesis import given, settings
from hypothesis import strategies as st

from starledger.operators.merge import MergeRule, merge_by_key, upsert
from tests.builders import make_df
from tests.compare import assert_rows

COLUMNS = ("key", "kept", "replaced", "patched", "total")
SCHEMA = "arrival long, key string, kept long, replaced long, patched long, total long"
RULE = MergeRule(
    ("key",), ("kept",), ("replaced",), last_known=("patched",), summed=("total",)
)

VALUE = st.none() | st.integers(0, 9)
WRITES = st.lists(
    st.tuples(st.sampled_from("abc"), VALUE, VALUE, VALUE, st.integers(-3, 3))
)


def upsert_sequentially(writes):
    table = {}
    for key, kept, replaced, patched, amount in writes:
        _, kept, _, old_patch, total = table.get(key, (key, kept, None, None, 0))
        last_non_null = old_patch if patched is None else patched
        table[key] = (key, kept, replaced, last_non_null, total + amount)
    return table.values()


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(earlier=WRITES, later=WRITES)
def test_batched_upserts_match_sequential_upserts(spark, earlier, later):
    def make_batch(writes):
        return make_df(
            spark,
            SCHEMA,
            [(arrival, *write) for arrival, write in enumerate(writes)][::-1],
        )

    merged_df = upsert(
        merge_by_key(make_batch(earlier), RULE, "arrival"),
        make_batch(later),
        RULE,
        "arrival",
    )
    assert_rows(merged_df.select(*COLUMNS), upsert_sequentially(earlier + later))


def test_version_takes_precedence_over_arrival_order(spark):
    rule = MergeRule(("key",), last=("version", "value"), newest_by=("version",))
    rows = [
        (1, "a", 5, "first"),
        (2, "a", 5, "tie"),
        (3, "a", 4, "old"),
        (4, "a", None, "undated"),
    ]
    writes_df = make_df(
        spark, "arrival long, key string, version long, value string", rows
    )
    assert_rows(merge_by_key(writes_df, rule, "arrival"), [("a", 5, "tie")])
