from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fitloom.llm import rows
from fitloom.runtime import create_local_dataframe
from tests.llm.support import CONFLICTING_COLUMN_NAMES, documents


def test_deduplicates_by_key_with_and_without_broadcast(spark, monkeypatch):
    docs = documents(
        spark,
        [
            *[(1, "a", "s")] * 2,
            (2, "a", "s"),
            (2, "b", None),
            (None, "c", "s"),
            (3, None, None),
        ],
    )
    for limit in (0, 100):
        monkeypatch.setattr(rows, "MAX_BROADCAST_IDS", limit)
        deduplicated_df = rows.deduplicate_by_key(docs)
        assert deduplicated_df.columns == [
            "doc_id",
            "text",
            "source",
            *CONFLICTING_COLUMN_NAMES,
        ]
        assert sorted(row[:3] for row in deduplicated_df.collect()) == [
            (1, "a", "s"),
            (2, "b", None),
            (3, None, None),
        ]


def test_group_totals_keep_skewed_key_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(900).selectExpr("id", "if(id < 890, NULL, id % 2) AS key")
    totals_df = rows.with_group_totals(
        skewed_df, ["key"], "id", first=(F.min, "id"), size=(F.sum, lit(1))
    )
    actual = totals_df.selectExpr(
        "key", "first", "size", "spark_partition_id() AS task"
    ).collect()
    assert Counter(row[:3] for row in actual) == {
        (None, 0, 890): 890,
        (0, 890, 5): 5,
        (1, 891, 5): 5,
    }
    assert max(Counter(row.task for row in actual).values()) < 700


def test_left_join_unique_scans_left_side_once_with_and_without_broadcast(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    lookup_df = create_local_dataframe(
        spark, [(1, "a"), (7, "b")], "id bigint, note string"
    )
    for limit, is_broadcast in ((1, False), (2**20, True)):
        monkeypatch.setattr(rows, "MAX_BROADCAST_BYTES", limit)
        joined_df = rows.left_join_unique(spark.range(3), lookup_df, "id")
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert (plan.count("Range ("), "BroadcastExchange" in plan) == (1, is_broadcast)
        assert sorted(joined_df.collect()) == [(0, None), (1, "a"), (2, None)]
