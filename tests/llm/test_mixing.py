import re
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from fitloom.llm import jobs
from fitloom.llm.mixing import (
    Mixture,
    allocate_capped_shares,
    mix_documents,
    plan_mix,
    sainte_lague,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.compare import assert_same_rows, column, fetch, grouped

SMALL_SHARDS = replace(jobs.TRAINING_MIX, block_words=4, shard_words=500)
SOURCES = ["web", "web", "web", None, "Zed", "é", "😀", "\uffff"]
ROWS = [
    (i, text, SOURCES[i % 8])
    for i, text in enumerate(
        [*EDGE_CASE_TEXTS, *(generate_text(n, 3 * n) for n in range(70))]
    )
]


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def assert_mixed_to_target(plan, docs, slack):
    sizes = {
        source: sum(map(size, column(group, "text")))
        for source, group in grouped(docs, "source").items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    low, high = 0.0, 2.0 * sum(sizes.values())
    for _ in range(100):
        targets = {
            source: min(2 * sizes[source], weights[source] * (low + high) / 2)
            for source in sizes
        }
        over_budget = sum(targets.values()) > 1.5 * sum(sizes.values())
        low, high = (low, (low + high) / 2) if over_budget else ((low + high) / 2, high)

    plan_by_id = {row["doc_id"]: row for row in plan}
    sampled_words = Counter()
    assert len(plan) == len(docs)
    for doc in docs:
        row, source = plan_by_id[doc["doc_id"]], doc["source"]
        assert (row["size"], row["source_size"]) == (size(doc["text"]), sizes[source])
        assert (
            row["target"] == pytest.approx(targets[source])
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        sampled_words[source] += row["taken"]
    assert dict(sampled_words) == pytest.approx(targets, abs=slack)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@for_all(
    st.integers(0, 60),
    st.lists(st.tuples(st.integers(0, 45), st.integers(0, 25)), min_size=1, max_size=6),
)
def test_sainte_lague_allocates_seats_to_highest_quotients(seats, parties):
    quotients = [
        (Fraction(-votes, 2 * k + 1), i)
        for i, (votes, cap) in enumerate(parties)
        for k in range(cap)
        if votes
    ]
    expected = Counter(i for _, i in sorted(quotients)[:seats])
    assert sainte_lague(seats, *np.array(parties).T).tolist() == [
        expected[i] for i in range(len(parties))
    ]


def test_sainte_lague_scales_to_a_trillion_seats():
    allocations = sainte_lague(
        10**12, np.array([5.0, 2.0, 1.0]), np.array([10**12, 10**12, 10**9])
    )
    assert allocations.tolist() == [713_571_428_571, 285_428_571_429, 10**9]


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    assert allocate_capped_shares(
        100, np.array([5.0, 2, 1, 0]), np.array([10.0, 40, 500, 9])
    ).tolist() == [10, 40, 50, 0]


def test_sample_sources_are_within_two_blocks_of_target(spark, given):
    assert_mixed_to_target(
        fetch(jobs.source_mix(spark, given.dir)), given.rows("documents"), slack=32
    )


def test_large_source_is_sharded_and_sampling_is_deterministic_per_seed(spark):
    docs = documents(spark, ROWS)
    plan = fetch(plan_mix(docs, SMALL_SHARDS))
    assert_mixed_to_target(plan, fetch(docs), slack=12)
    assert len({row["shard"] for row in plan if row["source"] == "web"}) > 3
    for shard in grouped(plan, lambda row: (row["source"], row["shard"])).values():
        assert sum(column(shard, "taken")) == min(
            4 * shard[0]["quota"], 2 * sum(column(shard, "size"))
        )
        assert (
            sum(bool(row["size"] and row["taken"] % row["size"]) for row in shard) <= 2
        )

    dirty_docs = documents(spark, [*ROWS[::-1], *ROWS[:9], (None, "no id", "web")])
    assert_same_rows(fetch(plan_mix(dirty_docs, SMALL_SHARDS)), plan)
    reseeded_plan = plan_mix(docs, replace(SMALL_SHARDS, seed=1))
    assert dict(reseeded_plan.select("doc_id", "taken").collect()) != {
        row["doc_id"]: row["taken"] for row in plan
    }


def test_blocks_are_apportioned_by_section_then_by_shard(spark):
    docs = documents(spark, ROWS)
    plan = fetch(
        plan_mix(docs, replace(SMALL_SHARDS, shard_words=100, section_shards=3))
    )
    assert_mixed_to_target(plan, fetch(docs), slack=12)

    def assert_apportioned(rows, group_key):
        groups = [group for _, group in sorted(grouped(rows, group_key).items())]
        sizes = np.array([sum(column(group, "size")) for group in groups])
        allocations = [
            sum({row["shard"]: row["quota"] for row in group}.values())
            for group in groups
        ]
        assert (
            allocations
            == sainte_lague(sum(allocations), sizes, -(-2 * sizes // 4)).tolist()
        )
        return groups

    for source, rows in grouped(plan, "source").items():
        sections = assert_apportioned(rows, lambda row: row["shard"] // 3)
        assert source != "web" or len(sections) > 3
        for section in sections:
            assert_apportioned(section, "shard")


def test_mixed_word_counts_match_plan(spark):
    docs = documents(spark, [*ROWS, (999, generate_text(0, 100_000), "é")]).selectExpr(
        "*", "length(text) AS n_chars"
    )
    mixture = Mixture({"web": 1, None: 1, "é": 3}, volume=0.5, max_passes=3)
    mixed_df = mix_documents(docs, mixture)
    rows = fetch(mixed_df)
    assert mixed_df.dtypes == docs.dtypes and set(column(rows, "source")) == {
        "web",
        None,
        "é",
    }
    assert all(
        row["n_chars"] == len(row["text"]) and row["taken"] == "extra" for row in rows
    )
    word_counts = {
        doc_id: sum(map(size, column(group, "text")))
        for doc_id, group in grouped(rows, "doc_id").items()
    }
    assert word_counts == dict(
        plan_mix(docs, mixture).filter("taken > 0").select("doc_id", "taken").collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "web")]])
def test_samples_nothing_from_empty_or_blank_input(spark, rows):
    plan = plan_mix(documents(spark, rows), jobs.TRAINING_MIX)
    assert plan.select("target", "taken").collect() == [(0.0, 0)] * len(rows)


def test_sources_smaller_than_a_block_are_within_one_word_of_target(spark):
    docs = documents(
        spark, [(i, generate_text(i, 5), f"source {i:02d}") for i in range(90)]
    )
    assert_mixed_to_target(
        fetch(plan_mix(docs, jobs.TRAINING_MIX)), fetch(docs), slack=1
    )


def test_mixed_rows_are_contiguous_spans_with_unique_ids_when_requested(spark):
    texts = [" ".join(f"w{word}" for word in range(500 + i)) for i in range(12)]
    docs = documents(spark, [(i, text, f"source {i}") for i, text in enumerate(texts)])
    rows = fetch(
        mix_documents(docs, Mixture([1], volume=1.8, max_passes=2), own_ids=True)
    )
    assert sorted(column(rows, "doc_id")) == list(range(24))
    assert all(row["text"] in texts[row["doc_id"] // 2] for row in rows)
    assert sum(map(size, column(rows, "text"))) == pytest.approx(
        1.8 * sum(map(size, texts)), abs=16
    )
