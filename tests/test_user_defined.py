import pyarrow.compute as pc

from fitloom.functions.user_defined import (
    apply_table_function,
    define_function,
    define_table_function,
    row_by_row,
)
from fitloom.plans.user_functions import packed_total_job
from fitloom.runtime import create_local_dataframe


def test_udf_casts_arguments_and_passes_nulls_through(spark):
    define_function(
        spark,
        "shown",
        row_by_row(lambda x, xs: f"{x} {xs}"),
        "x double, xs array<double>",
        "string",
    )
    actual = spark.sql(
        "SELECT shown(a, b) FROM VALUES (1, array(2, NULL)), (NULL, NULL) AS t(a, b)"
    ).collect()
    assert sorted(actual) == [("1.0 [2.0, None]",), ("None None",)]


def test_redefining_udf_replaces_previous_definition(spark):
    define_function(spark, "changed", pc.negate, "x bigint", "bigint")
    original_df = spark.range(3, 4).selectExpr("changed(id)")
    define_function(spark, "changed", pc.utf8_length, "x string", "int")
    assert spark.range(300, 301).selectExpr("changed(id)").collect() == [(3,)]
    assert original_df.collect() == [(-3,)]


def test_table_function_returns_zero_or_more_rows_per_input_row(spark):
    split_words = row_by_row(
        lambda text: text and [{"word": w, "size": len(w)} for w in text.split()]
    )
    define_table_function(
        spark, "words_of", split_words, "text string", "word string, size int"
    )
    df = create_local_dataframe(
        spark, [(1, "a bc"), (1, "a bc"), (2, " "), (3, None)], "id int, text string"
    )
    actual = apply_table_function(df, "words_of", ["text"], keep=["id"]).collect()
    assert sorted(actual) == [(1, "a", 1), (1, "a", 1), (1, "bc", 2), (1, "bc", 2)]


def test_job_uses_supplied_function(spark, awkward):
    [row] = packed_total_job(
        spark, awkward.dir, function=row_by_row(lambda x, y: len(x) + len(y))
    ).collect()
    assert row.total == 2 * row.num_rows == 2 * len(awkward.rows("houses"))
