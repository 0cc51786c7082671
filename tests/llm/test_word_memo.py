import pyarrow as pa
import pytest

from fitloom.llm.batches import split_words
from fitloom.llm.word_memo import ID_LIST_TYPE, WordTokenCache
from tests.llm.support import EDGE_CASE_TEXTS, generate_text


def byte_ids(words):
    return pa.array([list(word.encode()) for word in words], ID_LIST_TYPE)


@pytest.mark.parametrize("max_bytes", [0, 200, 20_000, 2**24])
def test_token_ids_are_unaffected_by_collisions_or_eviction(max_bytes):
    cache = WordTokenCache(byte_ids, max_bytes)
    slices = [
        [],
        [""],
        *(
            [text or "", generate_text(seed % 5, 3 * seed)]
            for seed, text in enumerate(EDGE_CASE_TEXTS * 3)
        ),
    ]
    results = [
        cache.encode(split_words(pa.array(texts, pa.string()))) for texts in slices
    ]
    for texts, token_ids in zip(slices, results):
        assert token_ids.to_pylist() == [
            list(b"".join(text.encode().split())) for text in texts
        ]


def test_cached_word_is_not_reencoded():
    encoded_words = []
    cache = WordTokenCache(lambda words: encoded_words.extend(words) or byte_ids(words))
    for text in ("one two one", "two three", "three one two"):
        cache.encode(split_words(pa.array([text])))
    assert encoded_words == ["one", "two", "three"]


def test_cache_remains_usable_after_encoder_error():
    def encode_or_raise(words):
        if "bad" in words:
            raise ValueError("bad word")
        return byte_ids(words)

    cache = WordTokenCache(encode_or_raise)
    with pytest.raises(ValueError, match="bad word"):
        cache.encode(split_words(pa.array(["a bad"])))
    assert cache.encode(split_words(pa.array(["b a"]))).to_pylist() == [[98, 97]]
