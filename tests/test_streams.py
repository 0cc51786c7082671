"""Streaming results must match batch results regardless of micro-batch boundaries, failures and restarts."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from fitloom.operators.keyed_table import KeyedTable
from fitloom.plans import splits, streams
from fitloom.plans.sql import load_sql
from fitloom.sources.warehouse import Warehouse
from fitloom.streaming.sources import arrivals
from tests.support import brute_force as bf
from tests.support.compare import assert_same_rows, column, fetch, grouped, pick
from tests.support.expected import (
    WORK_FEATURES,
    answers,
    fit_risk_model,
    add_logistic_predictions,
    get_labelled_patients,
    fit_reference_kmeans,
    residuals,
    samples,
    add_linear_predictions,
    squared_distances,
)
from tests.support.tables import Tables


@pytest.fixture
def run_with_a_stop(spark, warehouse, monkeypatch):
    """Return a runner that fails a job between writing and committing a micro-batch, then restarts it."""

    def inject_failure(*_):
        raise InterruptedError

    def run(job, tables):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Warehouse, "drop_superseded", inject_failure)
            job(spark, tables.dir, warehouse.root)
        return fetch(job(spark, tables.dir, warehouse.root))

    return run


def test_census_scoring_appends_each_row_exactly_once(spark, tables, warehouse):
    expected = add_linear_predictions(
        tables.rows("census"),
        "earns",
        WORK_FEATURES,
        bf.fit_least_squares(answers(tables), "earns", WORK_FEATURES).coef,
    )
    for _rerun in range(2):
        actual = fetch(streams.stream_census_scoring(spark, tables.dir, warehouse.root))
    assert_same_rows(
        actual,
        pick(expected, "person_id", "surveyed_at", "earns", "predict", "residual"),
    )


def commits(warehouse, stream_name):
    return sorted(
        Path(warehouse.root, "streams", stream_name, "checkpoint", "commits").glob(
            "[0-9]*"
        )
    )


@pytest.mark.parametrize(
    "job, stream",
    [
        (streams.stream_census_scoring, "census_scored"),
        (streams.stream_seeded_split, "patients_split"),
    ],
)
def test_append_recovers_from_failure_between_write_and_commit(
    spark, awkward, warehouse, job, stream
):
    expected = fetch(job(spark, awkward.dir, warehouse.root))
    last_commit = commits(warehouse, stream)[-1]
    # This failure leaves the batch's data files but no checkpoint commit, and possibly no sink metadata entry.
    for missing_logs in (
        [last_commit],
        [
            last_commit,
            last_commit.parents[2] / "rows" / "_spark_metadata" / last_commit.name,
        ],
    ):
        for log_file in missing_logs:
            log_file.unlink()
            log_file.with_name(f".{log_file.name}.crc").unlink()
        assert_same_rows(fetch(job(spark, awkward.dir, warehouse.root)), expected)
        assert len(commits(warehouse, stream)) == 3


def test_single_file_directory_runs_in_multiple_batches_and_ingests_new_files(
    spark, awkward, warehouse, tmp_path
):
    rows = awkward.rows("patients")
    landing = Tables(tmp_path / "landing")
    for new_rows, num_batches in ((rows[:200], 3), (rows[200:], 4)):
        landing.deliver("patients", new_rows)
        result_df = streams.stream_seeded_split(spark, landing.dir, warehouse.root)
        assert len(commits(warehouse, "patients_split")) == num_batches
    assert_same_rows(fetch(result_df.drop("train_test")), rows)


def test_rejects_modified_single_file_source(spark, awkward, warehouse, tmp_path):
    rows = awkward.rows("patients")
    streams.stream_seeded_split(
        spark, Tables.write(tmp_path, patients=rows[:100]).dir, warehouse.root
    )
    with pytest.raises(ValueError, match="has changed"):
        streams.stream_seeded_split(
            spark, Tables.write(tmp_path, patients=rows).dir, warehouse.root
        )


def test_state_partitions_are_configured_in_isolated_session(
    spark, awkward, warehouse, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    spark.builder.config("spark.driver.maxResultSize", "2g").getOrCreate()
    stream_session = arrivals(
        warehouse, awkward.dir, "patients", state_partitions=2
    ).sparkSession
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (stream_session, spark)
    ] == ["2", "8"]
    assert stream_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_monthly_regressions(tables, run_with_a_stop):
    dated_rows = [row for row in answers(tables) if row["surveyed_at"]]
    expected = []
    for month, rows in grouped(
        dated_rows, lambda row: row["surveyed_at"].date().replace(day=1)
    ).items():
        fit = bf.fit_least_squares(rows, "earns", WORK_FEATURES)
        expected.append(
            {
                "survey_month": month,
                "num_rows": len(rows),
                "coef": fit.coef,
                "r2": fit.r2,
            }
        )
    assert_same_rows(
        run_with_a_stop(streams.stream_monthly_regressions, tables), expected
    )


def test_daily_residuals_count_late_rows(tables, run_with_a_stop):
    dated_rows = [row for row in residuals(tables) if row["surveyed_at"]]
    expected = [
        {
            "survey_day": day,
            "num_rows": len(rows),
            "late_rows": sum(
                ((row["loaded_on"] or day) - day).days > 7 for row in rows
            ),
            "mean_residual": np.mean(column(rows, "residual")),
            "rmse": np.sqrt(np.mean(np.square(column(rows, "residual")))),
        }
        for day, rows in grouped(
            dated_rows, lambda row: row["surveyed_at"].date()
        ).items()
    ]
    assert_same_rows(run_with_a_stop(streams.stream_daily_residuals, tables), expected)


def test_running_accuracy(awkward, run_with_a_stop):
    scored = add_logistic_predictions(
        awkward.rows("patients"), fit_risk_model(get_labelled_patients(awkward)).coef
    )
    expected = []
    for treatment, rows in grouped(scored, "treatment").items():
        is_correct = column(bf.usable(rows, "correct"), "correct")
        counts = {
            "num_rows": len(rows),
            "num_judged": len(is_correct),
            "num_correct": sum(is_correct),
        }
        expected.append(
            {
                "treatment": treatment,
                **counts,
                "accuracy": np.mean(is_correct) if is_correct else None,
            }
        )
    assert_same_rows(
        run_with_a_stop(streams.stream_prediction_accuracy, awkward), expected
    )


def test_restart_processes_only_new_files_and_matches_batch_split(
    spark, awkward, warehouse, tmp_path
):
    rows = awkward.rows("patients")
    landing = Tables(tmp_path / "landing")
    for new_rows in (rows[::2], rows[1::2]):
        landing.deliver("patients", new_rows[:50])
        landing.deliver("patients", new_rows[50:])
        actual = fetch(streams.stream_seeded_split(spark, landing.dir, warehouse.root))
    assert_same_rows(
        actual, fetch(splits.seeded_split_job(spark, awkward.dir).drop("random"))
    )


def test_streams_directly_from_catalog_table(spark, awkward, tmp_path):
    spark.sql(f"CREATE DATABASE clinic LOCATION '{tmp_path}'")
    spark.read.parquet(f"{awkward.dir}/patients.parquet").repartition(
        2
    ).write.saveAsTable("clinic.patients")
    result_df = streams.stream_seeded_split(spark, "catalog:clinic")
    assert_same_rows(fetch(result_df.drop("train_test")), awkward.rows("patients"))


def test_late_insert_with_lower_sequence_number_replaces_accepted_row(
    spark, warehouse, tmp_path, run_with_a_stop
):
    landing = Tables.write(tmp_path / "landing", texts=[(1, "stored")])
    table = KeyedTable(warehouse, "texts_live", "id", "insert_no")
    landing.deliver(
        "text_inserts",
        [(8, 2, "later"), (9, 1, "taken"), (7, None, "no id"), (6, 3, None)],
    )
    assert_same_rows(
        run_with_a_stop(streams.stream_text_inserts, landing),
        landing.sql(load_sql("insert_outcomes")),
    )
    assert {"id": 2, "words": "later"} in fetch(table.rows())

    landing.deliver("text_inserts", [(8, 2, "later"), (10, 3, "too late")])
    landing.deliver("text_inserts", [(5, 2, "earlier")])
    outcomes = fetch(streams.stream_text_inserts(spark, landing.dir, warehouse.root))
    assert_same_rows(outcomes, landing.sql(load_sql("insert_outcomes")))
    assert_same_rows(fetch(table.rows()), landing.sql(load_sql("merged_texts")))


def test_streaming_kmeans_cost_is_close_to_batch(given, run_with_a_stop):
    points = samples(given)
    actual = run_with_a_stop(streams.stream_kmeans, given)
    assert sum(column(actual, "size")) == len(points)
    assert np.average(
        column(actual, "centroid"), 0, column(actual, "size")
    ) == pytest.approx(points.mean(axis=0))
    streaming_cost, batch_cost = (
        squared_distances(points, column(clusters, "centroid")).min(axis=1).sum()
        for clusters in (actual, fit_reference_kmeans(points))
    )
    assert streaming_cost <= 1.02 * batch_cost


def test_streaming_kmeans_initialises_centroids_as_distinct_points_arrive(
    spark, warehouse, tmp_path
):
    landing = Tables(tmp_path / "landing")
    for vectors, sizes in [
        ([None], []),
        ([[1.0] * 13] * 3, [3]),
        ([[1.0] * 13, [9.0] * 13], [4, 1]),
    ]:
        landing.deliver("point_samples", [(None, vector) for vector in vectors])
        assert (
            column(
                fetch(streams.stream_kmeans(spark, landing.dir, warehouse.root)), "size"
            )
            == sizes
        )


def test_decay_weights_centroid_towards_recent_points(spark, tmp_path):
    landing = Tables(tmp_path / "landing")
    (landing.folder / "point_samples.parquet").mkdir(parents=True)
    streams.stream_kmeans(spark, landing.dir, str(tmp_path / "output"), k=1)
    for value in (0.0, 10.0):
        landing.deliver("point_samples", [(1, [value] * 13)] * 4)
        actual = fetch(
            streams.stream_kmeans(
                spark, landing.dir, str(tmp_path / "output"), k=1, decay=0.25
            )
        )
    assert actual == [{"cluster_id": 0, "centroid": [8.0] * 13, "size": 8}]
