import io
import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from fitloom.llm import batches, jobs
from fitloom.llm.elias_fano import EliasFano
from fitloom.llm.token_store import (
    Shard,
    TextEncoder,
    read_token_store,
    write_token_store,
)
from fitloom.llm.word_memo import ID_LIST_TYPE, WordTokenCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    store,
    tokenizer_file,
)
from tests.support.compare import assert_same_rows, column, fetch

CHARACTERS = st.sampled_from(" \t\n\x0b\x1c\x85\xa0'sΣa1.\u0301") | st.characters(
    codec="utf-8"
)
SMALL_OR_LARGE_INTEGERS = st.integers(0, 9) | st.integers(0, 2**64 - 1)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def expected_token_rows(tokenizer_name, texts_by_id, eos_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    doc_ids = sorted(texts_by_id)
    token_id_lists = [
        [
            *tokenizer.encode(texts_by_id[doc_id] or "", add_special_tokens=False).ids,
            eos_id,
        ]
        for doc_id in doc_ids
    ]
    docs_with_offsets = zip(
        doc_ids, accumulate(map(len, token_id_lists), initial=0), token_id_lists
    )
    return [
        {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids": ids}
        for doc_id, start, ids in docs_with_offsets
    ]


@pytest.fixture(scope="module")
def word_encoder():
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as file:
        return TextEncoder(file.read(), by_word=True)


@HYPOTHESIS_SETTINGS
@for_all(
    st.lists(SMALL_OR_LARGE_INTEGERS, min_size=1, max_size=40),
    st.integers(1, 30),
    st.data(),
)
def test_elias_fano_selects_any_range_after_serialization(values, repeats, data):
    values = sorted(values * repeats)
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    )
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    assert encoded.select(start, stop).tolist() == values[start:stop]


def test_elias_fano_offset_compression_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2_000, 100_000))
    assert (
        8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets)
        < math.log2(offsets[-1] / len(offsets)) + 2.2
    )


def test_stored_ids_match_reference_tokenizer(spark, given, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        *column(given.rows("documents"), "text"),
    ]
    expected = expected_token_rows("word_bpe_49k.json", dict(enumerate(texts)), 2)
    for row in expected:
        row["ids_crc32"] = zlib.crc32(np.array(row.pop("ids"), "<u4").tobytes())
    assert_same_rows(
        fetch(
            jobs.stored_tokens(
                spark,
                store(make_numbered_documents(spark, texts), tmp_path, "documents"),
            )
        ),
        expected,
    )


def test_large_token_ids_extreme_doc_ids_and_small_shards_round_trip(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 100)
    texts = {
        2**63 - 1: "last",
        -(2**63): None,
        **{7 - 3 * i: generate_text(i, 12) for i in range(20)},
    }
    docs = documents(
        spark,
        [
            *((doc_id, text, None) for doc_id, text in texts.items()),
            (7, texts[7], None),
            (None, "x", None),
        ],
    )
    manifest = write_token_store(
        docs,
        str(tmp_path),
        tokenizer_file("byte_bpe_50k.json"),
        70_000,
        shard_tokens=150,
    )
    expected = expected_token_rows("byte_bpe_50k.json", texts, 70_000)
    (tmp_path / "shard-of-a-lost-task.ids").write_bytes(b"junk")
    assert manifest.count() > 2
    assert_same_rows(fetch(read_token_store(spark, str(tmp_path))), expected)
    first_shard = Shard(
        f"{tmp_path.as_uri()}/{manifest.orderBy('first_doc_id').first()['name']}"
    )
    assert first_shard.ids(2, 3).tolist() == expected[2]["ids"]


@HYPOTHESIS_SETTINGS
@for_all(st.lists(st.text(CHARACTERS), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(word_encoder, texts):
    expected = [
        word_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert word_encoder.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize(
    "variant", ["unchanged", "cased", "marks attached", "added word"]
)
def test_stem_reuse_preserves_token_ids(given, variant):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    if variant == "cased":
        tokenizer.normalizer = normalizers.NFC()
    elif variant == "marks attached":
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    elif variant == "added word":
        tokenizer.add_tokens(["ordi"])
    word_variants = "word Word, WORD. wording! word?! ,word wo.rd It's. Café, e\u0301. <|ENDOFTEXT|> <|endoftext|>."
    texts = [word_variants, "İst, AΣ. ΣA!", "only letters", "1 + 2"]
    texts += [row["text"] or "" for row in given.rows("documents")[:100]]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoder = TextEncoder(tokenizer.to_str().encode(), by_word=True)
    assert [encoder.encode(pa.array([text]))[0].as_py() for text in texts] == expected


def test_per_word_encoding_rejects_tokenizer_that_encodes_whitespace(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_token_store(
            make_numbered_documents(spark, []),
            str(tmp_path),
            tokenizer_file("byte_bpe_50k.json"),
            0,
            by_word=True,
        )


@pytest.mark.parametrize("max_bytes, num_encoded", [(10_000, 3), (0, 4)])
def test_cache_reencodes_words_only_after_reset(max_bytes, num_encoded):
    def encode_as_lengths(words):
        encoded_words.extend(words)
        return pa.array([[len(word)] for word in words], ID_LIST_TYPE)

    encoded_words = []
    cache = WordTokenCache(encode_as_lengths, max_bytes)
    actual = [
        cache.encode(batches.split_words(pa.array([text]))).to_pylist()
        for text in ("a bb a", "ccc bb")
    ]
    assert actual == [[[1, 2, 1]], [[3, 2]]] and len(encoded_words) == num_encoded


def test_empty_input_produces_empty_store(spark, tmp_path):
    assert (
        jobs.stored_tokens(
            spark, store(make_numbered_documents(spark, []), tmp_path, "documents")
        ).collect()
        == []
    )
