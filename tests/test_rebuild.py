from pathlib import Path

import pytest

from fitloom.plans import rebuild, risk
from fitloom.sources.tables import SchemaMismatch, load_all
from tests.support import brute_force as bf
from tests.support.awkward import make_edge_case_rows
from tests.support.compare import grouped
from tests.support.tables import Tables, write_rows


def expected_counts(tables):
    num_patients = len(tables.rows("patients"))
    valid_houses = bf.usable(tables.rows("houses"), "price", "tax", "bath", "size")
    return {
        **dict.fromkeys(
            ["census_linregr", "houses_linregr", "houses_en", "patients_logregr"], 1
        ),
        "houses_linregr_bedroom": len(grouped(valid_houses, "bedroom")),
        "patients_logregr_results": num_patients,
        "patients_train_test": num_patients,
        "km_sample_results": 2,
        "multiple_bags": 500,
    }


def test_restart_builds_missing_tables_and_rerun_rebuilds_all(
    spark, awkward, warehouse, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def rebuild_and_get_changed_tables():
        previous_locations = {
            name: warehouse.exists(name) and warehouse.locations(name)
            for name in expected
        }
        assert (
            dict(rebuild.rebuild_all_job(spark, awkward.dir, warehouse.root).collect())
            == expected
        )
        return {
            name
            for name in expected
            if warehouse.locations(name) != previous_locations[name]
        }

    expected = expected_counts(awkward)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(risk, "store_predictions", raise_interrupted)
        rebuild.rebuild_all_job(spark, awkward.dir, warehouse.root)
    assert rebuild_and_get_changed_tables() == {"patients_logregr_results"}
    assert rebuild_and_get_changed_tables() == set(expected)


def test_models_and_summaries_share_input_scans(spark, awkward, warehouse, monkeypatch):
    def with_row_counter(df, accumulator):
        def count_rows(batches):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    def load_with_row_counters(*args):
        tables = load_all(*args)
        return tables | {
            name: with_row_counter(tables[name], accumulator)
            for name, accumulator in accumulators.items()
        }

    accumulators = {
        name: spark.sparkContext.accumulator(0)
        for name in ("census", "houses", "patients")
    }
    monkeypatch.setattr(rebuild, "load_all", load_with_row_counters)
    assert dict(
        rebuild.rebuild_all_job(spark, awkward.dir, warehouse.root).collect()
    ) == expected_counts(awkward)
    scan_counts = {
        name: accumulator.value / len(awkward.rows(name))
        for name, accumulator in accumulators.items()
    }
    # Houses are aggregated globally and by bedroom count. Patients are scanned to fit, score and split.
    assert scan_counts == {"census": 1, "houses": 2, "patients": 3}

    for name in (
        "census_linregr",
        "houses_linregr",
        "houses_linregr_bedroom",
        "houses_en",
        "patients_logregr",
    ):
        summary = warehouse.read(name, "summary").first()
        num_rows = len(awkward.rows(name.partition("_")[0]))
        assert (
            summary.num_rows_used
            == sum(model.num_rows for model in warehouse.read(name).collect())
            < num_rows
        )
        assert (
            summary.num_rows
            == summary.num_rows_used + summary.num_rows_skipped
            == num_rows
        )


def test_rebuild_skips_tables_without_usable_input(spark, awkward, tmp_path):
    unusable_inputs = {
        "patients": [(1, None, 0, 50)],
        "point_samples": [(1, [0.0] * 13)] * 2,
    }
    tables = Tables.write(tmp_path, **make_edge_case_rows() | unusable_inputs)
    skipped_tables = dict.fromkeys(
        ["patients_logregr", "patients_logregr_results", "km_sample_results"]
    )
    assert (
        dict(rebuild.rebuild_all_job(spark, tables.dir).collect())
        == expected_counts(tables) | skipped_tables
    )


def test_schema_mismatch_fails_before_any_write(spark, warehouse, tmp_path):
    tables = Tables.write(tmp_path / "input", **make_edge_case_rows())
    write_rows(tables.folder / "xy_pairs.parquet", "texts", [(1, "not a pair")])
    with pytest.raises(SchemaMismatch):
        rebuild.rebuild_all_job(spark, tables.dir, warehouse.root)
    assert not Path(warehouse.root).exists()
