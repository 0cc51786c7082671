"""Test the physical plan properties that determine whether jobs scale."""

import re

import pytest

from fitloom.operators.moments import compute_moments
from fitloom.operators.numbering import number_stored
from fitloom.operators.resampling import Bags, draw_bags
from fitloom.operators.splitting import split_exactly
from fitloom.plans import arrays, districts, earnings, text, user_functions
from fitloom.sources.tables import load, series
from tests.support.plans import get_executed_plan, find_shuffles


@pytest.mark.parametrize(
    "job",
    [
        earnings.census_scoring_job,
        earnings.census_sql_scoring,
        districts.district_scoring,
        arrays.array_statistics_job,
        arrays.unnest_in_lockstep,
    ],
)
def test_scoring_and_array_jobs_run_in_jvm_without_shuffles(spark, awkward, job):
    result_df = job(spark, awkward.dir)
    assert not find_shuffles(result_df) and not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_executed_plan(result_df)
    )


@pytest.mark.parametrize(
    "job", [user_functions.coordinate_function_job, user_functions.table_function_rows]
)
def test_udf_runs_once_on_arrow_batches_without_join_or_shuffle(spark, awkward, job):
    assert re.findall(
        r"\w+EvalPython|Exchange|Join", get_executed_plan(job(spark, awkward.dir))
    ) == ["ArrowEvalPython"]


def test_grouped_fit_prunes_columns_and_shuffles_only_partial_sums(
    spark, awkward, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    moments_df = compute_moments(
        load(spark, awkward.dir, "census"), earnings.EARNINGS_FORMULA, ["district_id"]
    )
    assert find_shuffles(moments_df) == [
        "hashpartitioning"
    ] and "partial_sum" in get_executed_plan(moments_df)
    assert (
        "struct<district_id:bigint,earns:int,hours:int,bachelor:int,married:int>"
        in get_executed_plan(moments_df)
    )
    assert "IsNotNull(earns)" in get_executed_plan(moments_df)


def test_full_size_bags_and_exact_splits_do_not_shuffle(spark, awkward):
    assert not find_shuffles(
        draw_bags(series(spark, 1, 10**9, "rownum"), Bags(10**9, 15, 10**9))
    )
    assert not find_shuffles(
        split_exactly(number_stored(load(spark, awkward.dir, "patients")))
    )


def test_text_is_tokenized_once_and_top_k_limits_apply_before_shuffle(spark, awkward):
    assert (
        get_executed_plan(text.tokenize_words(spark, awkward.dir)).count(
            "regexp_extract_all"
        )
        == 1
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(text.top_words_by_tag(spark, awkward.dir)),
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        earnings.largest_residuals(spark, awkward.dir)
    )
