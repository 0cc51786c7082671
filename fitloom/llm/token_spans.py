"""Encode the same words with two tokenizers and compute the exact byte length of each token.

Tokenizer A is a byte-level BPE from the `tokenizers` library, and B is a SentencePiece BPE model. Both
libraries report spans as character offsets. These are only approximate, since a byte-level or
byte-fallback token may end inside a character. Such a boundary is located by adding the decoded byte
lengths of the intervening tokens to the last exact boundary.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fitloom.llm.batches import (
    SLICE_BYTES,
    TokenizedTexts,
    lengths_to_offsets,
    strings_from_buffers,
    get_text_buffers,
)
from fitloom.llm.word_memo import WordTokenCache

# Each cached token is packed into one integer: a flag bit for tokenizer B, the token id, and its length minus one.
_ID_BITS, _LENGTH_BITS = 22, 8
# Serialised protobuf for `normalizer_spec { add_dummy_prefix: false }`. Appending it to a SentencePiece model merges
# in the setting. The model then adds no leading space, so a text can be encoded word by word.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# UTF-8 encodings of every character that a pre-tokenizer regex may treat as whitespace.
_UNICODE_WHITESPACE = [
    chr(code).encode()
    for code in range(0x3001)
    if chr(code).isspace() or code == 0x180E
]


class Tokens(NamedTuple):
    """One tokenizer's output for a batch of words. Tokens for word `i` run from `offsets[i]` to `offsets[i + 1]`."""

    ids: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


class SpanEncoder:
    """Encodes words with both tokenizers, treating special token strings as plain text."""

    def __init__(self, models: tuple[bytes, bytes]):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        tokenizer_json, sentencepiece_proto = models
        _require_plain_byte_level(json.loads(tokenizer_json))
        self._a = Tokenizer.from_buffer(tokenizer_json)
        self._a.encode_special_tokens, self._a.post_processor = True, None
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(
            model_proto=sentencepiece_proto + _NO_DUMMY_PREFIX
        )

        a_vocab = _decode_byte_level_vocab(self._a.get_vocab(False))
        b_vocab = _decode_sentencepiece_vocab(self._b)
        if (
            max(len(a_vocab), len(b_vocab)) > 2**_ID_BITS
            or max(map(len, a_vocab + b_vocab)) > 2**_LENGTH_BITS
        ):
            raise ValueError(
                f"vocabularies may have {2**_ID_BITS} entries of {2**_LENGTH_BITS} bytes at most"
            )
        self._entries = pa.array(a_vocab, pa.binary()), pa.array(b_vocab, pa.binary())
        self._is_inside_piece = np.zeros((256, 256), bool)
        for first, second in set(chain.from_iterable(map(pairwise, b_vocab))):
            self._is_inside_piece[first, second] = True
        self._memo = WordTokenCache(self._encode_words)

        probe = "Two  words,\n  and ünïcödé \U0010fffd "
        words = self.cut(pa.array([f" {probe}"]))
        per_word_ids = self.encode(words.vocabulary.take(words.codes))[1].ids.tolist()
        if per_word_ids != SentencePieceProcessor(
            model_proto=sentencepiece_proto
        ).encode(probe):
            raise ValueError(
                "the SentencePiece model must put a space before a text and keep all its bytes"
            )

    def cut(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into cacheable words at boundaries where both tokenizers split regardless of context.

        A's pre-tokenizer splits where whitespace begins and where an ASCII letter is followed by an ASCII
        non-letter. B splits between any two bytes that are never adjacent within one of its pieces.
        """
        data, offsets = get_text_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        for start in range(0, len(data), SLICE_BYTES):
            chunk = data[start : start + SLICE_BYTES + 1]
            is_letter = _IS_LETTER[chunk]
            next_bytes = chunk[1:]
            pos = (
                start
                + 1
                + np.flatnonzero(
                    _IS_SPACE[next_bytes]
                    | is_letter[:-1] & ~is_letter[1:] & (next_bytes < 0x80)
                )
            )
            is_boundary[pos] |= ~self._is_inside_piece[
                data[pos - 1], data[pos]
            ] & ~_follows_whitespace(data, pos)
        boundaries = np.flatnonzero(is_boundary)
        words = strings_from_buffers(data, boundaries).dictionary_encode()
        return TokenizedTexts(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def encode(self, words: pa.Array) -> tuple[Tokens, Tokens]:
        """Return the tokens from A and B. A word gets no tokens unless it round-trips exactly through both."""
        indices = np.arange(len(words) + 1)
        encoded = self._memo.encode(TokenizedTexts(words, indices[:-1], indices))
        packed = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        ids = packed >> _LENGTH_BITS & 2**_ID_BITS - 1
        lengths = (packed & 2**_LENGTH_BITS - 1) + 1
        is_from_b = packed >> _LENGTH_BITS + _ID_BITS > 0
        a, b = (
            Tokens(ids[mask], lengths[mask], lengths_to_offsets(mask)[offsets])
            for mask in (~is_from_b, is_from_b)
        )
        return a, b

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        a = self._a.encode(words, is_pretokenized=True, add_special_tokens=False)
        b = self._b.encode(words, return_type="offset_mapping", num_threads=1)
        b_word_ids = np.repeat(np.arange(len(words)), [len(word["ids"]) for word in b])
        encodings = [
            (np.array(a.word_ids, int), np.array(a.ids, int), _flatten(a.offsets)),
            (
                b_word_ids,
                _flatten(word["ids"] for word in b),
                _flatten(span for word in b for span in word["offsets"]),
            ),
        ]

        text = np.frombuffer("".join(words).encode(), np.uint8)
        char_to_byte = np.flatnonzero(np.r_[text >> 6 != 0b10, True])
        word_char_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), int, len(words))
        )
        word_offsets = char_to_byte[word_char_offsets]
        is_lossless = np.ones(len(words), bool)
        packed = []
        for tokenizer_index, (word_ids, ids, spans) in enumerate(encodings):
            decoded, decoded_offsets = get_text_buffers(
                self._entries[tokenizer_index].take(ids)
            )
            coarse_spans = char_to_byte[
                word_char_offsets[word_ids, None] + spans.reshape(-1, 2)
            ]
            starts, ends = refine_spans(
                coarse_spans, np.diff(decoded_offsets), word_ids, word_offsets
            )
            is_lossless &= np.bincount(word_ids, minlength=len(words)) > 0
            is_lossless[
                word_ids[
                    _find_decode_mismatches(
                        text, starts, ends, decoded, decoded_offsets
                    )
                ]
            ] = False
            packed.append(
                (tokenizer_index << _ID_BITS | ids) << _LENGTH_BITS | ends - starts - 1
            )

        word_ids = np.concatenate([word_ids for word_ids, _, _ in encodings])
        order = np.argsort(word_ids, kind="stable")
        order = order[is_lossless[word_ids[order]]]
        offsets = lengths_to_offsets(np.bincount(word_ids[order], minlength=len(words)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.concatenate(packed)[order].astype(np.int32)
        )


def refine_spans(
    coarse_spans: np.ndarray,
    decoded_lengths: np.ndarray,
    word_ids: np.ndarray,
    word_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert character-aligned byte spans to exact token start and end offsets.

    When tokens share a character, their spans either overlap or are empty for all but one token. Any other
    reported start is exact. The rest are computed by adding decoded byte lengths to the last exact start.
    """
    is_first = np.diff(word_ids, prepend=-1) > 0
    is_last = np.diff(word_ids, append=len(word_offsets)) > 0
    prev_spans = np.roll(coarse_spans, 1, axis=0)
    is_exact = is_first | (prev_spans[:, 0] < prev_spans[:, 1]) & (
        prev_spans[:, 1] <= coarse_spans[:, 0]
    )
    anchors = np.maximum.accumulate(np.where(is_exact, np.arange(len(word_ids)), 0))
    decoded_starts = lengths_to_offsets(decoded_lengths)[:-1]
    starts = (
        np.where(is_first, word_offsets[word_ids], coarse_spans[:, 0])[anchors]
        + decoded_starts
        - decoded_starts[anchors]
    )
    return starts, np.where(is_last, word_offsets[word_ids + 1], np.roll(starts, -1))


def _find_decode_mismatches(
    text: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    decoded: np.ndarray,
    decoded_offsets: np.ndarray,
) -> np.ndarray:
    """Return a mask of tokens whose decoded bytes are empty or differ from the bytes in their span."""
    lengths = np.diff(decoded_offsets)
    span_bytes = text.take(
        np.repeat(starts - decoded_offsets[:-1], lengths) + np.arange(len(decoded)),
        mode="clip",
    )
    mismatch_counts = np.diff(
        lengths_to_offsets(span_bytes != decoded)[decoded_offsets]
    )
    return (lengths == 0) | (ends - starts != lengths) | (mismatch_counts > 0)


def _follows_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    prev_bytes = np.zeros(len(positions), np.int32)
    mask = np.zeros(len(positions), bool)
    for size in (1, 2, 3):
        prev_bytes |= data.take(positions - size, mode="clip").astype(np.int32) << 8 * (
            size - 1
        )
        mask |= np.isin(
            prev_bytes,
            [
                int.from_bytes(space)
                for space in _UNICODE_WHITESPACE
                if len(space) == size
            ],
        )
    return mask


def _flatten(lists: Iterable[Iterable[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    modifies_input = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    if (
        not uses_byte_level_regex
        or modifies_input
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(
            "tokenizer A must be byte-level with the usual split pattern, and leave its input unchanged"
        )


def _decode_byte_level_vocab(vocabulary: dict[str, int]) -> list[bytes]:
    """Decode tokens to bytes. Printable Latin-1 bytes are stored as is, and the rest in order from U+0100."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin_1 = dict(enumerate(unprintable, 0x100))
    entries = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        entries[token_id] = token.translate(to_latin_1).encode("latin-1", "ignore")
    return entries


def _decode_sentencepiece_vocab(model) -> list[bytes]:
    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return (
            b""
            if model.is_control(token_id) or model.is_unknown(token_id)
            else piece.replace("▁", " ").encode()
        )

    return list(map(decode_token, range(model.get_piece_size())))
