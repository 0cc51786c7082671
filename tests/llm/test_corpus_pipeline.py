import re

import pytest

import corpus_pipeline
from fitloom.runtime import ScratchSpace, create_local_dataframe, stage
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, store
from tests.support.compare import column, fetch

LABELS_SCHEMA = "doc_id bigint, quality int"

# Synthetic data: null and blank texts, two identical long texts, a near duplicate of them and a short text.
LONG_TEXT = generate_text(0, 30_000)
DIRTY_TEXTS = {
    1: None,
    2: "",
    3: " \t",
    4: LONG_TEXT,
    5: LONG_TEXT,
    6: f"{LONG_TEXT} more",
    7: "日本語 😀",
}


def count_python_operators(node):
    """Return the number of Python operators in each stage of a physical plan, final stage first."""
    stage_count = int(bool(re.search("Arrow|Pandas|Python", node.nodeName())))
    upstream_counts = []
    for i in range(node.children().size()):
        child_count, *child_upstream_counts = count_python_operators(
            node.children().apply(i)
        )
        stage_count = stage_count + child_count
        upstream_counts = upstream_counts + child_upstream_counts
    return (
        [0, stage_count, *upstream_counts]
        if "Exchange" in node.nodeName()
        else [stage_count, *upstream_counts]
    )


@pytest.fixture
def on_untidy_rows(spark, tmp_path):
    """Return a function that runs one stage in isolation, so no upstream stage filters out the dirty rows."""
    rows = [(doc_id, text, None) for doc_id, text in DIRTY_TEXTS.items()]
    docs = documents(spark, [*rows, *rows, (None, "no id", "web"), (None, None, None)])
    docs = stage(
        docs.selectExpr(
            "*", "int(NULL) AS n_chars", "map('k', 1) AS `meta.data`", "0 AS quality"
        )
    )
    data_dir = store(
        create_local_dataframe(
            spark, [(4, 1), (4, 1), (5, None), (None, 0)], LABELS_SCHEMA
        ),
        tmp_path,
        "labels",
    )

    def run_stage(name):
        result = stage(dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir))
        assert name == "encode" or result.dtypes == docs.dtypes
        return sorted(result.collect(), key=lambda row: row.doc_id or 0)

    return run_stage


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality", [*DIRTY_TEXTS]),
        ("exact_dedup", [3, 4, 6, 7]),
        ("near_dedup", [1, 2, 3, 4, 7]),
    ],
)
def test_filter_stage_deduplicates_dirty_rows_and_preserves_values(
    on_untidy_rows, name, kept
):
    rows = on_untidy_rows(name)
    assert [(row.doc_id, row.text) for row in rows] == [
        (doc_id, DIRTY_TEXTS[doc_id]) for doc_id in kept
    ]
    assert all(
        (row["size"], row["meta.data"], row.n_chars) == ("extra", {"k": 1}, None)
        for row in rows
    )


def test_mix_stage_counts_duplicates_once_and_skips_blank_texts(on_untidy_rows):
    rows = on_untidy_rows("mix")
    input_word_count = sum(len((text or "").split()) for text in DIRTY_TEXTS.values())
    assert {row.doc_id for row in rows} == {4, 5, 6, 7}
    assert sum(len(row.text.split()) for row in rows) == pytest.approx(
        1.5 * input_word_count, abs=16
    )


def test_encode_stage_returns_one_row_per_dirty_row(on_untidy_rows):
    rows = on_untidy_rows("encode")
    assert [row.doc_id for row in rows] == [None, None, *sorted(2 * [*DIRTY_TEXTS])]
    assert [row.ids for row in rows if row.doc_id in (1, 2)] == [[2]] * 4


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    # The duplicates and low-quality texts are synthetic.
    clean = {i: generate_text(i, 120 + i) for i in range(40)}
    low_quality = {
        100 + i: generate_text(100 + i, 100).replace(" ", "### ") for i in range(12)
    }
    exact_duplicates = {200 + i: clean[i] for i in range(5)}
    near_duplicates = {300 + i: clean[i] + " and two" for i in range(3, 9)}
    rows = [
        (i, text, [None, "a", "b"][i % 3])
        for i, text in (
            clean | low_quality | exact_duplicates | near_duplicates
        ).items()
    ]
    edge_case_rows = [(-1 - i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs = documents(spark, [*rows, *rows[:4], *edge_case_rows, (None, clean[0], None)])
    labels = [
        *((doc_id, 1) for doc_id in range(20)),
        *((doc_id, 0) for doc_id in range(100, 106)),
    ]
    data_dir = store(
        create_local_dataframe(spark, labels, LABELS_SCHEMA), tmp_path, "labels"
    )

    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(run_stage(spark, docs, data_dir))
        ids_by_stage[name] = sorted(
            doc_id for doc_id in column(fetch(docs), "doc_id") if doc_id >= 0
        )
    assert ids_by_stage["quality"] == [*clean, *exact_duplicates, *near_duplicates]
    assert ids_by_stage["exact_dedup"] == [*clean, *near_duplicates]
    assert ids_by_stage["near_dedup"] == [*clean]
    assert set(ids_by_stage["mix"]) <= set(clean) and len(
        ids_by_stage["mix"]
    ) == pytest.approx(1.5 * len(clean), abs=6)
    assert ids_by_stage["encode"] == ids_by_stage["mix"] and all(
        ids[-1] == 2 for ids in column(fetch(docs), "ids")
    )

    store(documents(spark, [*rows, *edge_case_rows]), tmp_path, "documents")
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(
        docs.collect()
    )


def test_tasks_use_at_most_one_python_worker(spark, tmp_path, configure, monkeypatch):
    configure({"spark.sql.adaptive.enabled": "false"})
    # The near duplicate and the low-quality text are synthetic.
    texts = [
        *(generate_text(i, 60) for i in range(4)),
        generate_text(0, 60) + " more",
        "### $$$ " * 30,
    ]
    store(
        documents(spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]),
        tmp_path,
        "documents",
    )
    data_dir = store(
        create_local_dataframe(spark, [(0, 1), (1, 1), (5, 0)], LABELS_SCHEMA),
        tmp_path,
        "labels",
    )
    worker_counts = []
    original_stage = ScratchSpace.stage

    def counting_stage(scratch, df):
        worker_counts.extend(
            count_python_operators(df._jdf.queryExecution().executedPlan())
        )
        return original_stage(scratch, df)

    monkeypatch.setattr(ScratchSpace, "stage", counting_stage)
    assert corpus_pipeline.run(spark, data_dir).count() > 0
    assert max(worker_counts) == 1


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    store(documents(spark, []), tmp_path, "documents")
    assert (
        corpus_pipeline.run(
            spark,
            store(create_local_dataframe(spark, [], LABELS_SCHEMA), tmp_path, "labels"),
        ).collect()
        == []
    )
