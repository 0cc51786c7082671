import hashlib

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from fitloom.llm import jobs
from fitloom.llm.pieces import PrefixTable
from fitloom.runtime import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    store,
    tokenizer_file,
)
from tests.support.compare import assert_same_rows, column, fetch

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def table():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return PrefixTable(file.read())


@pytest.fixture(scope="module")
def codec(spark):
    return jobs.piece_codec(spark)


def test_document_round_trip_matches_sentencepiece(spark, given, table, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000).replace(" ", ""),
        *column(given.rows("documents"), "text"),
    ]
    token_id_lists = table.library.encode([text or "" for text in texts], add_eos=True)
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": sha256(" ".join(map(str, ids))),
            "decoded_sha256": sha256(table.library.decode(ids)),
        }
        for doc_id, ids in enumerate(token_id_lists)
    ]
    data_dir = store(make_numbered_documents(spark, texts), tmp_path, "documents")
    assert_same_rows(fetch(jobs.piece_round_trip(spark, data_dir)), expected)


@HYPOTHESIS_SETTINGS
@for_all(
    st.lists(
        st.text(st.sampled_from("   ▁\n=-.aeinst") | st.characters(codec="utf-8")),
        min_size=1,
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_text(table, texts):
    assert table.encode(texts).to_pylist() == table.library.encode(texts)


@HYPOTHESIS_SETTINGS
@for_all(st.lists(st.tuples(st.integers(259, 31_999), st.integers(1, 40)), max_size=6))
def test_encode_matches_sentencepiece_for_concatenated_and_repeated_pieces(table, runs):
    text = "".join(
        table.library.id_to_piece(piece_id) * count for piece_id, count in runs
    )
    assert table.encode([text]).to_pylist() == [table.library.encode(text)]


def test_encode_matches_sentencepiece_tie_breaking_for_repeated_spaces(table):
    texts = [
        f"{prefix}{' ' * count}{suffix}"
        for count in range(70)
        for prefix in ("", "a")
        for suffix in ("", "the")
    ]
    assert table.encode(texts).to_pylist() == table.library.encode(texts)


@pytest.mark.parametrize(
    "rows",
    [[], [(None, "no id", None), *[(1, " twice 😀\n", None)] * 2, (2, "", None)]],
)
def test_every_row_round_trips(spark, codec, rows):
    assert codec.decode(
        codec.encode(documents(spark, rows), add_end=False)
    ).collect() == [row[:2] for row in rows]


def test_null_and_out_of_range_ids_decode_as_unknown(spark, codec, table):
    encoded_df = create_local_dataframe(
        spark, [(1, None), (2, [None, -1, 10**6])], "doc_id long, ids array<int>"
    )
    assert codec.decode(encoded_df).collect() == [
        (1, ""),
        (2, table.library.decode([0, 0, 0])),
    ]
