import pytest
from pyspark.sql.functions import col, lit

from fitloom.functions import arrays
from fitloom.functions.draws import bits_to_uniform, random_index
from fitloom.functions.sql_functions import register_sql_functions
from fitloom.functions.sql_text import double_array_sql, quoted, string_array_sql
from fitloom.functions.text import coordinate_text, tokenize_words
from fitloom.runtime import create_local_dataframe
from fitloom.sources.tables import load
from tests.support.compare import assert_same_rows, fetch


@pytest.mark.parametrize(
    "name",
    [
        "array_mean",
        "array_stddev",
        "array_add",
        "array_sub",
        "array_total",
        "squared_distance",
    ],
)
def test_sql_functions_match_column_functions(spark, awkward, name):
    register_sql_functions(spark, [name])
    input_cols = (
        ["array1"] if name in ("array_mean", "array_stddev") else ["array1", "array2"]
    )
    pairs_df = load(spark, awkward.dir, "array_pairs")
    sql_df = pairs_df.selectExpr("id", f"{name}({', '.join(input_cols)}) AS value")
    assert_same_rows(
        fetch(sql_df),
        fetch(pairs_df.select("id", getattr(arrays, name)(*input_cols).alias("value"))),
    )


def test_predictions_in_sql(spark):
    register_sql_functions(spark)
    query = """SELECT linear_predict(array(-1, 0.5), x), logistic_predict(x, array(-1, 0.5))
               FROM VALUES (array(1, 6)), (array(1, 2)), (array(1, NULL)), (array(1)) AS t(x)"""
    assert spark.sql(query).collect() == [
        (2.0, True),
        (0.0, False),
        (None, None),
        (None, None),
    ]


def test_population_standard_deviation(spark):
    assert spark.range(1).select(
        arrays.array_stddev(lit([1, None, 5]), ddof=0)
    ).collect() == [(2.0,)]


def test_coordinate_text_avoids_scientific_notation(spark):
    points_df = create_local_dataframe(
        spark, [(1e7, -2.0), (float("nan"), 1.0)], "x double, y double"
    )
    formatted_df = points_df.select(
        coordinate_text("x", "y"), coordinate_text("x", "y", decimals=1)
    )
    assert formatted_df.collect() == [
        ("(10000000, -2)", "(10000000.0, -2.0)"),
        (None, None),
    ]


def test_random_values_stay_within_bounds(spark):
    bounds_df = create_local_dataframe(
        spark, [(-(2**63),), (2**63 - 1,)], "bits bigint"
    )
    assert bounds_df.select(bits_to_uniform(col("bits"))).collect() == [
        (0.0,),
        (1 - 2.0**-53,),
    ]
    assert set(spark.range(200).select(random_index("id", 3, 0, "test")).collect()) == {
        (1,),
        (2,),
        (3,),
    }


def test_identifiers_and_literals_round_trip_through_sql(spark):
    texts = ["it's", "back\\slash", ""]
    numbers = [0.1, -1e-300, float("inf")]
    [row] = spark.sql(
        f"SELECT {string_array_sql(texts)} AS {quoted('a`b c')}, {double_array_sql(numbers)} AS n"
    ).collect()
    assert row.asDict() == {"a`b c": texts, "n": numbers}


def test_tokenizer_skips_unassigned_code_points_in_emoji_range(spark):
    [(tokens,)] = (
        spark.range(1)
        .select(tokenize_words(lit("a \U0001f80c \U0001f600 \U0001fae8")))
        .collect()
    )
    assert tokens == ["a", "\U0001f600", "\U0001fae8"]
