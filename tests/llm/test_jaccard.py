import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from fitloom.llm import components, crowds, jobs, rows, shingles
from fitloom.llm.jaccard import JaccardJoin
from fitloom.llm.prefixes import PrefixScheme
from fitloom.llm.sql import load_statement
from fitloom.runtime import ScratchSpace, create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    duck,
    make_numbered_documents,
    generate_text,
    store,
)
from tests.support.compare import assert_same_rows, column, fetch


def replace_random_words(text, rng, count):
    """Replace `count` random words, using a small vocabulary so that different copies share some edits."""
    words = text.split()
    for i in rng.sample(range(len(words)), count):
        words[i] = f"edit{rng.randint(0, 2)}"
    return " ".join(words)


def make_edge_case_texts():
    """Generate near duplicates around the threshold, chains of overlapping texts, shared passages and very short texts."""
    rng = random.Random(5)
    chain_words = generate_text(1, 400).split()
    distinct_words = [f"w{i}" for i in range(24)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            replace_random_words(generate_text(2, 90), rng, rng.randint(1, 4))
            for _ in range(120)
        ),
        *(
            replace_random_words(generate_text(seed, rng.randint(30, 60)), rng, 1)
            for seed in range(10, 25)
            for _ in range(4)
        ),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 320, 7)),
        *(f"{generate_text(3, 60)} {generate_text(100 + i, i)}" for i in range(40)),
        *(" ".join(distinct_words[:length]) for length in (24, 19, 15, 8, 7)),
        *["ONE two", "one\tTWO ", "two one", "Éa b", "éa b", "a b c d", "a b c d e"],
    ]
    rng.shuffle(texts)
    return texts


def test_sample_data_groups_match_brute_force(spark, given):
    expected = duck(given.dir, "documents", load_statement("near_copy_groups"))
    assert_same_rows(fetch(jobs.near_copy_groups(spark, given.dir)), expected)


def test_edge_cases_match_brute_force_without_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rows, "MAX_BROADCAST_BYTES", 2_000)
    monkeypatch.setattr(rows, "MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(shingles, "TOKENS_PER_BUCKET", 4_000)
    docs = make_numbered_documents(spark, make_edge_case_texts())
    expected = duck(
        store(docs, tmp_path, "documents"),
        "documents",
        load_statement("near_copy_groups"),
    )
    assert_same_rows(
        fetch(JaccardJoin(class_limits=(3, 30), tile_rows=5).components(docs)), expected
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = [
        text
        for text in make_edge_case_texts()
        if text and text.islower() and text.isprintable() and " " in text
    ]
    sets = [frozenset(zip(words, words[1:])) for words in map(str.split, texts)]
    canonical_ids = [sets.index(shingle_set) for shingle_set in sets]
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(set(canonical_ids)), 2)
    ]
    result = JaccardJoin(width=2, threshold=0.85, class_limits=(3, 30)).similar_pairs(
        make_numbered_documents(spark, texts)
    )
    assert sorted(result.pairs.collect()) == [
        pair for pair in scored_pairs if pair[2] >= 0.85
    ]
    assert sorted(result.members.collect()) == list(enumerate(canonical_ids))


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 4), Fraction(3, 10), Fraction(9, 10), Fraction(1)]
)
@pytest.mark.parametrize("class_limits", [(), (1,), (1, 1), (4, 12)])
def test_similar_sets_share_a_signature_within_both_size_limits(
    threshold, class_limits
):
    rng = np.random.default_rng(7)
    scheme = PrefixScheme(threshold, class_limits)
    num_similar = 0
    for size in (1, 3, 8, 17, 40, 150):
        tokens = rng.integers(2**63, size=size).astype(np.uint64)
        membership = rng.random((20, size)) < rng.choice([0.4, 0.8, 0.9, 1.0], (20, 1))
        posting_hashes = rng.integers(2**58, size=20) @ membership
        sets = [
            shingles.CountedSet(
                0, tokens[mask], membership.sum(axis=0)[mask], posting_hashes[mask]
            )
            for mask in membership
        ]
        profiles = map(scheme.profile, sets)
        limits = [
            dict(zip(profile["signatures"], profile["max_partners"]))
            for profile in profiles
        ]
        for a, b in combinations(np.flatnonzero(membership.any(axis=1)), 2):
            if int(np.sum(membership[a] & membership[b])) >= threshold * int(
                np.sum(membership[a] | membership[b])
            ):
                num_similar += 1
                shared = limits[a].keys() & limits[b].keys()
                assert any(
                    limits[a][s] >= membership[b].sum()
                    and limits[b][s] >= membership[a].sum()
                    for s in shared
                )
    assert num_similar > 50


def test_verification_scales_linearly_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    def counting_verify(self, candidates, *args):
        candidate_counts.append(candidates.toDF("a", "b").distinct().count())
        return original_verify(self, candidates, *args)

    candidate_counts = []
    original_verify = JaccardJoin._verify
    monkeypatch.setattr(JaccardJoin, "_verify", counting_verify)
    rng = random.Random(1)
    long_text = generate_text(9, 60_000)
    texts = [
        *(replace_random_words(generate_text(4, 200), rng, 2) for _ in range(400)),
        long_text,
        replace_random_words(long_text, rng, 1_000),
        generate_text(8, 200),
    ]
    docs = make_numbered_documents(
        spark, texts, (0, texts[0], None), (None, long_text, "s")
    )
    deduplicated_df = JaccardJoin().drop_near_copies(docs)
    assert deduplicated_df.columns == docs.columns and sorted(
        column(fetch(deduplicated_df), "doc_id")
    ) == [0, 400, 402]
    assert sum(candidate_counts) < 10 * len(texts)


def make_templated_texts(seed, count):
    """Generate texts from a 400-word template in which every tenth word takes one of two values."""
    rng = random.Random(seed)
    return [
        " ".join(f"w{seed}-{i}-{i % 10 or rng.choice('ab')}" for i in range(400))
        for _ in range(count)
    ]


def brute_force_components(texts):
    sets = [set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts]
    all_shingles = list(set().union(*sets))
    membership = np.array(
        [[shingle in shingle_set for shingle in all_shingles] for shingle_set in sets],
        float,
    )
    overlaps = membership @ membership.T
    sizes = membership.sum(axis=1)
    adjacency = 4 * overlaps >= 3 * (sizes + sizes[:, None] - overlaps)
    labels = np.arange(len(texts))
    while (
        (min_labels := np.where(adjacency, labels, len(texts)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


@pytest.mark.parametrize("block_rows", [100, 2_048])
def test_templated_documents_match_brute_force_without_materializing_all_pairs(
    spark, monkeypatch, block_rows
):
    def counting_verify(self, candidates, *args):
        row_counts.append(candidates.toDF("a", "b").distinct().count())
        return original_verify(self, candidates, *args)

    def counting_links(self, tiles):
        row_counts.append(tiles.count())
        return original_links(self, tiles)

    row_counts = []
    original_verify = JaccardJoin._verify
    original_links = crowds.DenseClusterJoin._links
    monkeypatch.setattr(JaccardJoin, "_verify", counting_verify)
    monkeypatch.setattr(crowds.DenseClusterJoin, "_links", counting_links)
    chain = [
        " ".join(generate_text(1, 400).split()[start : start + 60])
        for start in range(0, 320, 7)
    ]
    texts = [*make_templated_texts(0, 900), *make_templated_texts(1, 200), *chain]
    actual = sorted(
        JaccardJoin(block_rows=block_rows)
        .components(make_numbered_documents(spark, texts))
        .collect()
    )
    expected = brute_force_components(texts)
    assert [row.component_id for row in actual] == expected and 10 < len(
        set(expected)
    ) < 400
    assert sum(row_counts) < 100 * len(texts)


def test_connected_components_are_independent_of_edge_partitioning(spark, monkeypatch):
    path_nodes = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(100, 130)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    for edges_per_task in (10, 1_000):
        monkeypatch.setattr(components, "LINKS_PER_TASK", edges_per_task)
        with ScratchSpace(spark) as scratch:
            roots = components.connected_components(
                create_local_dataframe(spark, edges, "a long, b long"), scratch
            ).collect()
        assert len(dict(roots)) == len(roots) and Counter(dict(roots).values()) == {
            0: 39,
            100: 30,
            800: 1,
        }


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_blank_texts_form_singleton_components(spark, texts):
    assert sorted(
        JaccardJoin().components(make_numbered_documents(spark, texts)).collect()
    ) == [(n, 0, n) for n in range(len(texts))]
