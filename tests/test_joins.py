import pytest

from fitloom.operators.joins import join_lookup_table
from fitloom.operators.merging import upsert
from fitloom.runtime import create_local_dataframe
from tests.support.compare import assert_same_rows, fetch


@pytest.mark.parametrize("budget, shuffles", [(None, False), (300, True), (1, True)])
def test_lookup_returns_same_rows_for_broadcast_and_shuffle_joins(
    spark, configure, budget, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = [*[3] * 200, *[None] * 50, *range(40)]
    lookup = {None: "no key", **{key: f"entry {key}" for key in range(1, 60, 2)}}
    df = create_local_dataframe(spark, enumerate(keys), "id int, key int")
    joined_df = join_lookup_table(
        df,
        create_local_dataframe(spark, lookup.items(), "key bigint, entry string"),
        ["key"],
        budget,
    )
    assert_same_rows(
        fetch(joined_df),
        [{"id": i, "key": key, "entry": lookup.get(key)} for i, key in enumerate(keys)],
    )
    assert (
        "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == shuffles


def test_upsert_matches_null_keys(spark):
    target_df = create_local_dataframe(
        spark, [(None, "old"), (1, "old"), (2, "old")], "key int, value string"
    )
    updates_df = create_local_dataframe(
        spark, [(None, "new"), (2, "new"), (3, "new")], "key int, value string"
    )
    merged = upsert(target_df, updates_df, ["key"]).collect()
    assert len(merged) == 4 and dict(merged) == {
        None: "new",
        1: "old",
        2: "new",
        3: "new",
    }
