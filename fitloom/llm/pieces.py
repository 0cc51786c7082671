"""SentencePiece BPE encoding using a table of each prefix's last token, without running merges over the text.

Two pieces are compatible if applying BPE merges to their concatenation returns exactly those two.
A list of pieces is the encoding of its text if and only if all adjacent pairs are compatible. Each
prefix of a text therefore has a unique last piece: an Aho-Corasick automaton finds the pieces that
end there, and only one is compatible with the last piece of the preceding prefix. The encoding is
recovered by backtracking through that table, in time linear in the text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, transform, when
from sentencepiece import SentencePieceProcessor

from fitloom.llm.batches import (
    TokenizedTexts,
    split_ranges_by_size,
    cache_per_worker,
    slice_text_batches,
)
from fitloom.llm.rows import select_texts
from fitloom.llm.word_memo import ID_LIST_TYPE, WordTokenCache

_IDS_PER_SLICE = 2**20


class PrefixTable:
    """Encoder for a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            i
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        self.ids = {processor.id_to_piece(i): i for i in normal_ids}
        self._scores = {piece: processor.get_score(i) for piece, i in self.ids.items()}
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]

        # A text can be split between two bytes if the second starts a character and no piece contains the pair.
        self._may_cut = np.tile(np.arange(256) >> 6 != 0b10, 256)
        self._may_cut[
            [a << 8 | b for piece in self.ids for a, b in pairwise(piece.encode())]
        ] = False

        self._automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._compatible = lru_cache(2**18)(self._survive_merging)
        self._memo = WordTokenCache(
            lambda words: pa.array(map(self._encode_word, words), ID_LIST_TYPE)
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text to token ids, after applying the model's normalisation."""
        return self._memo.encode(
            self._cut(pa.array(map(self.library.normalize, texts), pa.string()))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        values = ids.values.to_numpy()
        id_lists = (
            values[start:end].tolist()
            for start, end in pairwise(ids.offsets.to_pylist())
        )
        return pa.array(
            [self.library.decode(id_list) if id_list else "" for id_list in id_lists],
            pa.string(),
        )

    def agrees_with_library(self) -> bool:
        """Check that encoding matches SentencePiece on inputs that expose unsupported model types.

        The inputs are concatenated pieces, user-defined symbols and unknown characters.
        """
        zero_score_pieces = [
            piece for piece, score in self._scores.items() if score == 0
        ]
        probes = [
            "".join(list(self.ids)[::32]),
            *zero_score_pieces,
            "\U0010fffd\U0010fffd",
        ]
        return self.encode(probes).to_pylist() == self.library.encode(
            probes, num_threads=1
        )

    def _encode_word(self, word: str) -> list[int]:
        # last_pieces[i] is the last piece of word[:i + 1]. It defaults to word[i] unless a longer piece is compatible.
        last_pieces = list(word)
        resolved_end = -1
        is_compatible = self._compatible
        for end, piece in self._automaton.iter(word):
            if end != resolved_end:
                prev_end = end - len(piece)
                if is_compatible(last_pieces[prev_end] if prev_end >= 0 else "", piece):
                    last_pieces[end], resolved_end = piece, end

        ids, end = [], len(word) - 1
        while end >= 0:
            piece = last_pieces[end]
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            end -= len(piece)
        return ids[::-1]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check that BPE merges (best score first, leftmost on ties) reproduce these pieces. `left` may be empty."""
        symbols, scores = list(left + right), self._scores
        while merges := [
            (-scores[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            _, pos = min(merges)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == ([left, right] if left else [right])

    def _cut(self, normalised: pa.Array) -> TokenizedTexts:
        """Split texts into words at boundaries that no piece can span, so that repeated words are encoded once."""
        _, offset_buffer, data_buffer = normalised.buffers()
        text_offsets = np.frombuffer(offset_buffer, np.int32, len(normalised) + 1)
        data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.string(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), data_buffer],
        )
        encoded = words.dictionary_encode()
        return TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )


class PieceCodec:
    """Encodes and decodes documents row by row, without a shuffle.

    Each input row produces one output row, so null and duplicate `doc_id` values pass through. Null
    texts are treated as empty, and long texts are not truncated. Other columns are ignored, and empty
    input returns no rows. Models that `PrefixTable` cannot reproduce raise ValueError: unigram models,
    models without byte fallback and models with user-defined symbols.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        model = Path(model_file).read_bytes()
        table = PrefixTable(model)
        if not table.agrees_with_library():
            raise ValueError(
                f"{model_file} is not a plain BPE model with byte fallback"
            )
        self._size = table.library.get_piece_size()
        self._unknown_id = table.library.unk_id()
        self._end_id = table.library.eos_id()
        self._table = cache_per_worker(spark, model, PrefixTable)

    def encode(
        self, docs: DataFrame, *, add_end: bool = True, with_decoded: bool = False
    ) -> DataFrame:
        """Return `doc_id` and the token `ids` of each full text. By default, an empty text has only the EOS id.

        `with_decoded` also decodes those ids in the same pass and adds the result as `decoded`.
        """
        get_table, eos_id = self._table, self._end_id

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                ids = get_table().encode(batch["text"].to_pylist())
                columns = {
                    "doc_id": batch["doc_id"],
                    "ids": _append(ids, eos_id) if add_end else ids,
                }
                if with_decoded:
                    columns["decoded"] = get_table().decode(columns["ids"])
                yield pa.record_batch(columns)

        schema = "doc_id long, ids array<int>" + (
            ", decoded string" if with_decoded else ""
        )
        return select_texts(docs).mapInArrow(encode_batches, schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return `doc_id` and the `decoded` text of `ids`.

        A null list is treated as empty. Null and out-of-vocabulary ids map to the unknown token.
        """
        get_table = self._table

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, stop in split_ranges_by_size(
                    pc.list_value_length(batch["ids"]).to_numpy(), _IDS_PER_SLICE
                ):
                    rows = batch[start:stop]
                    yield pa.record_batch(
                        {
                            "doc_id": rows["doc_id"],
                            "decoded": get_table().decode(rows["ids"]),
                        }
                    )

        valid_ids = transform(
            "ids",
            lambda i: when(i.between(0, self._size - 1), i).otherwise(self._unknown_id),
        )
        ids = coalesce(valid_ids, array()).cast("array<int>")
        rows = encoded.select(
            col("doc_id").cast("long").alias("doc_id"), ids.alias("ids")
        )
        return rows.mapInArrow(decode_batches, "doc_id long, decoded string")


def _append(ids: pa.ListArray, token_id: int) -> pa.ListArray:
    offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), offsets[1:], token_id)
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets), dtype=np.int32), values
    )
