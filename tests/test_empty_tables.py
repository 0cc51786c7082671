"""Check that every job has defined behaviour on empty input tables."""

import pytest
from pyspark.errors import AnalysisException

from fitloom.cli import discover_jobs
from fitloom.sources.schemas import SCHEMAS
from tests.support.tables import Tables

JOBS_REQUIRING_ROWS = {
    "kmeans_job",
    "kmeans_seed_centres",
    "kmeans_assign_samples",
    "kmeans_custom_distance",
    "median_clustering_job",
    "cluster_profile_job",
    "elastic_net_cross_validation",
}
# Reports that always return rows, mapped to (row count, trailing values of each row).
FIXED_REPORTS = {
    "table_row_counts": (7, (0,)),
    "key_constraint_report": (6, (0, 0, 0, 0, True, True)),
    "redistribution_job": (4, (0, 0, None)),
    "write_evenly": (32, (0, 0)),
    "packed_total_job": (1, (0.0, 0)),
    "patients_accuracy_job": (1, (None, 0)),
    "logistic_threshold_sweep": (19, (0, 0, 0, 0, None)),
    "logistic_ranking_quality": (1, (0, None, None, None)),
    "training_summaries": (4, (0, 0)),
    "shared_catalog_job": (14, (0, 0, None, None)),
    "sql_named_tables_job": (2, (None, 0, 0, None)),
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.mark.parametrize("name", discover_jobs())
def test_job_on_empty_tables(spark, empty, name):
    if name in JOBS_REQUIRING_ROWS:
        with pytest.raises(ValueError, match="need"):
            discover_jobs()[name](spark, empty.dir)
        return
    if name == "rebuild_all_job":
        counts = dict(discover_jobs()[name](spark, empty.dir).collect())
        assert (
            counts.pop("patients_train_test") == 0
            and list(counts.values()) == [None] * 8
        )
        return
    num_rows, suffix = FIXED_REPORTS.get(name, (0, ()))
    assert [
        row[-len(suffix) :] for row in discover_jobs()[name](spark, empty.dir).collect()
    ] == [suffix] * num_rows


@pytest.mark.parametrize(
    "name", ["stream_monthly_regressions", "stream_seeded_split", "stream_text_inserts"]
)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, name):
    for table in SCHEMAS:
        (tmp_path / f"{table}.parquet").mkdir()
    assert discover_jobs()[name](spark, str(tmp_path)).collect() == []


def test_missing_table_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        discover_jobs()["preview_rows"](spark, str(tmp_path))
