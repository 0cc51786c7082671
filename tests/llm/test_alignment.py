import hashlib
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fitloom.llm import alignment, jobs
from fitloom.llm.alignment import TokenAligner, count_links
from fitloom.llm.token_spans import SpanEncoder, refine_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    store,
    tokenizer_file,
)
from tests.support.compare import assert_same_rows, fetch

TOKENIZER_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Synthetic texts with characters split across tokens, or unusual whitespace at token boundaries.
TEXTS = [
    *EDGE_CASE_TEXTS,
    "it's <|endoftext|> <s></s><unk> <0x0A> they'll've 'tis",
    "𓀀𓀁 ᚠᚢ 🫠🫠x� ༄",
    "a \r\n\r\n b;\r\n\tc  d \n e\x85 \x1c f\n\n\ng ",
    *(generate_text(seed, 80) for seed in (1, 1, 2, 3)),
]


@cache
def libraries():
    a_tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILES[0]))
    a_tokenizer.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(256 + i): byte
        for i, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    return (
        a_tokenizer,
        SentencePieceProcessor(model_file=tokenizer_file(TOKENIZER_FILES[1])),
        char_to_byte,
    )


def tokenize_whole_text(text):
    """Encode `text` once per tokenizer and return (id, start, end) spans based on decoded token lengths."""
    a_tokenizer, b_tokenizer, char_to_byte = libraries()
    if not text:
        return [], []
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text)
    a_bytes = [bytes(map(char_to_byte.get, a_tokenizer.id_to_token(i))) for i in a_ids]
    pieces = map(b_tokenizer.id_to_piece, b_ids)
    b_bytes = [
        (
            bytes.fromhex(p[3:5])
            if b_tokenizer.is_byte(i)
            else p.replace("▁", " ").encode()
        )
        for i, p in zip(b_ids, pieces)
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], []
    return [
        [
            (i, end - len(token), end)
            for i, token, end in zip(ids, tokens, accumulate(map(len, tokens)))
        ]
        for ids, tokens in ((a_ids, a_bytes), (b_ids, b_bytes))
    ]


def compute_links_and_groups(a_tokens, b_tokens):
    a_by_byte, b_by_byte = (
        [token for token in tokens for _ in range(*token[1:])]
        for tokens in (a_tokens, b_tokens)
    )
    links, groups, start = (
        [(x[0], y[0]) for x, y in dict.fromkeys(zip(a_by_byte, b_by_byte))],
        [],
        0,
    )
    for end in sorted(
        {token[2] for token in a_tokens} & {token[2] for token in b_tokens}
    ):
        groups.append(
            "|".join(
                ",".join(str(t[0]) for t in dict.fromkeys(by_byte[start:end]))
                for by_byte in (a_by_byte, b_by_byte)
            )
        )
        start = end
    return links, groups


def expected_report(rows):
    aligned = [
        (
            row["doc_id"],
            *(spans := tokenize_whole_text(row["text"])),
            *compute_links_and_groups(*spans),
        )
        for row in rows
    ]
    link_counts = Counter(link for *_, links, _ in aligned for link in links)
    max_counts = defaultdict(int)
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        {
            "doc_id": doc_id,
            "n_a": len(a_tokens),
            "n_b": len(b_tokens),
            "n_groups": len(groups),
            "n_links": len(links),
            "n_best": sum(link_counts[link] == max_counts[link[1]] for link in links),
            "count_sum": sum(link_counts[link] for link in links),
            "groups_sha256": (
                hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
            ),
        }
        for doc_id, a_tokens, b_tokens, links, groups in aligned
    ]


@pytest.fixture(scope="module")
def aligner(spark):
    return TokenAligner(spark, *map(tokenizer_file, TOKENIZER_FILES))


def test_report_matches_whole_text_reference(spark, given):
    assert_same_rows(
        fetch(jobs.token_alignment(spark, given.dir)),
        expected_report(given.rows("documents")),
    )


@pytest.mark.parametrize("budget", [alignment.MAX_BROADCAST_BYTES, 1_000])
def test_counts_null_and_duplicate_ids_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, budget
):
    monkeypatch.setattr(alignment, "MAX_BROADCAST_BYTES", budget)
    docs_df = make_numbered_documents(
        spark, TEXTS, (None, "no id", None), (4, "one", None), (4, "the same id", "x")
    )
    actual = fetch(jobs.token_alignment(spark, store(docs_df, tmp_path, "documents")))
    assert_same_rows(actual, expected_report(fetch(docs_df)))


def test_spans_groups_and_links_match_reference(spark, aligner):
    texts = [*TEXTS, generate_text(4, 150_000)]
    aligned_df = aligner.align(make_numbered_documents(spark, texts))
    expected_counts = Counter()
    for row in fetch(aligned_df):
        a_tokens, b_tokens = tokenize_whole_text(texts[row["doc_id"]])
        links, groups = compute_links_and_groups(a_tokens, b_tokens)
        expected_counts.update(links)
        assert [
            [tuple(token.values()) for token in row[col]]
            for col in ("a_tokens", "b_tokens")
        ] == [a_tokens, b_tokens]
        assert row["groups"] == ";".join(groups)
        assert [
            ((link["a_id"], link["b_id"]), link["n"]) for link in row["links"]
        ] == sorted(Counter(links).items())
    assert {
        (a_id, b_id): count
        for a_id, b_id, count, _ in count_links(aligned_df).collect()
    } == expected_counts


def test_per_word_encoding_matches_whole_text_encoding():
    encoder = SpanEncoder(
        tuple(Path(tokenizer_file(name)).read_bytes() for name in TOKENIZER_FILES)
    )
    fragments = [*"    \n\n\r\t\x0b\x0c\x1c\x85\xa0 ᠎ ​ 　﻿\0'.,;-_(<>|0179àéßЖ語😀𓀀"]
    fragments += [
        "a",
        "the",
        "'s",
        "'ll",
        "t",
        "re",
        "Word",
        "́",
        "<s>",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(20_000)
    ]
    words = encoder.cut(pa.array([f" {text}" for text in texts]))
    encodings = encoder.encode(words.vocabulary.take(words.codes))
    for text, word_start, word_end in zip(texts, words.offsets, words.offsets[1:]):
        for actual, expected in zip(encodings, tokenize_whole_text(text)):
            token_slice = slice(actual.offsets[word_start], actual.offsets[word_end])
            assert list(zip(actual.ids[token_slice], actual.lengths[token_slice])) == [
                (i, end - start) for i, start, end in expected
            ]


def test_refine_spans_uses_decoded_lengths_only_for_mid_character_boundaries():
    overlapping_spans = [[0, 5], [1, 5], [1, 7], [7, 9]]
    empty_spans = [[0, 1], [1, 1], [1, 3], [3, 9]]
    single_word = np.zeros(4, int), np.array([0, 9])
    assert refine_spans(
        np.array(overlapping_spans), np.array([2, 1, 99, 99]), *single_word
    )[1].tolist() == [2, 3, 7, 9]
    assert refine_spans(np.array(empty_spans), np.array([99, 1, 99, 99]), *single_word)[
        1
    ].tolist() == [1, 2, 3, 9]


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]])
def test_corpus_without_tokens_reports_zero_counts(spark, tmp_path, texts):
    docs_df = documents(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    report_df = jobs.token_alignment(spark, store(docs_df, tmp_path, "documents"))
    assert sorted(report_df.collect()) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(len(texts))
    ]


def test_rejects_tokenizer_that_modifies_input(spark):
    with pytest.raises(ValueError, match="byte-level"):
        TokenAligner(
            spark,
            tokenizer_file("word_bpe_49k.json"),
            tokenizer_file(TOKENIZER_FILES[1]),
        )
