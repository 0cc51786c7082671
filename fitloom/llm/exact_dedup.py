"""Find equal texts by their recipes of content-defined chunks, with built-in functions only.

A text is cut where its own bytes say so, each distinct chunk gets an identifier, and the ordered
list of identifiers is the text's recipe. Chunks cross the network once, already deduplicated
within each task, to verify that no two share an identifier. After that only recipes move.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    decode,
    encode,
    length,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    replace,
    row_number,
    sha2,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from fitloom.llm.rows import (
    left_join_skewed,
    deduplicate_by_key,
    select_texts,
    with_group_totals,
    semi_join_ids,
    anti_join_ids,
)
from fitloom.runtime import ScratchSpace, stage

_IGNORED_CHARACTERS = " \t\n\x0b\x0c\r"
# In this encoding one character is one byte, so a regular expression can look at bytes of any script.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


@dataclass(frozen=True)
class Chunker:
    """Ends a chunk after `window` bytes that each lie in their own pseudo-random quarter of all byte values.

    That is a rolling hash whose `2 * window` bits are all zero, so the same content is cut at the
    same places wherever it stands. `fingerprint_bits` below 64 only makes collisions commoner.
    """

    min_bytes: int = 512
    max_bytes: int = 8192
    window: int = 4
    fingerprint_bits: int = 64

    def chunks(self, text: Column) -> Column:
        """The UTF-8 bytes of `text` as an array of chunks. An empty text has none."""
        boundary = "".join(map(_byte_class_regex, range(self.window)))
        filler = f".{{{self.min_bytes - self.window},{self.max_bytes - self.window}}}?"
        pattern = f"(?s){filler}{boundary}|.{{1,{self.max_bytes}}}"
        pieces = regexp_extract_all(
            decode(text.cast("binary"), _SINGLE_BYTE_CHARSET), lit(pattern), 0
        )
        return transform(pieces, lambda piece: encode(piece, _SINGLE_BYTE_CHARSET))

    def fingerprint(self, chunk: Column) -> Column:
        """A short hash of a chunk, which other chunks may share."""
        return shiftright(xxhash64(chunk), 64 - self.fingerprint_bits)


def find_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Group documents whose texts are identical once spaces and tab to carriage return are deleted.

    Gives one row per document: `doc_id`, `keep_id`, `group_size`, `kept`, and `text_sha256` of the
    text without those characters. A group keeps its longest original text, then its smallest id.

    Null, empty and blank texts are equal, and long ones are compared to their last byte. Rows without
    an id are left out and repeated ones count once, as `one_row_per_id` says. Other columns are
    ignored, and an empty table gives no rows.
    """
    recipes = build_chunk_recipes(docs, chunker)
    preference = struct((-col("n_chars")).alias("shortness"), "doc_id")
    groups = with_group_totals(
        recipes,
        ["recipe"],
        "doc_id",
        best=(F.min, preference),
        group_size=(F.sum, lit(1)),
    )
    return groups.selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "doc_id = best.doc_id AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """The rows that `find_exact_copies` keeps, with all their columns."""
    docs = deduplicate_by_key(docs)
    return anti_join_ids(
        docs,
        stage(find_exact_duplicates(docs, chunker).filter("NOT kept").select("doc_id")),
    )


def build_chunk_recipes(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """A stored table of `doc_id`, `n_chars`, `text_sha256` and `recipe`.

    The recipe lists an identifier `(fingerprint, variant)` per chunk. Identifiers are equal exactly
    if the chunks' bytes are: `variant` is 0, or tells apart chunks whose fingerprints collide.
    """
    bare = col("text")
    for character in _IGNORED_CHARACTERS:
        bare = replace(bare, lit(character))
    texts = deduplicate_by_key(select_texts(docs)).select(
        "doc_id", length("text").alias("n_chars"), bare.alias("bare")
    )
    chunks = chunker.chunks(col("bare"))
    uses = texts.select("doc_id", posexplode(chunks).alias("place", "chunk"))
    uses = uses.withColumn("fingerprint", chunker.fingerprint(col("chunk")))
    drafts = texts.select(
        "doc_id",
        "n_chars",
        sha2("bare", 256).alias("text_sha256"),
        transform(chunks, chunker.fingerprint).alias("fingerprints"),
    )
    recipe = "transform(fingerprints, (f, i) -> struct(f AS fingerprint, coalesce(variants[i], 0) AS variant))"
    with ScratchSpace(docs.sparkSession) as scratch:
        verified = left_join_skewed(
            drafts, _resolve_fingerprint_collisions(uses, scratch), "doc_id"
        )
        return stage(
            verified.selectExpr(
                "doc_id", "n_chars", "text_sha256", f"{recipe} AS recipe"
            )
        )


def _resolve_fingerprint_collisions(
    uses: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """For each document with a chunk whose fingerprint another chunk shares, a map from place to variant."""
    per_fingerprint = (
        uses.select("fingerprint", "chunk").distinct().groupBy("fingerprint").count()
    )
    contested = scratch.stage(per_fingerprint.filter("count > 1").select("fingerprint"))
    doubtful = (
        uses.limit(0)
        if contested.isEmpty()
        else scratch.stage(semi_join_ids(uses, contested))
    )
    variant = row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
    numbered = (
        doubtful.select("fingerprint", "chunk")
        .distinct()
        .withColumn("variant", variant)
    )
    by_place = map_from_entries(collect_list(struct("place", "variant"))).alias(
        "variants"
    )
    return scratch.stage(
        left_join_skewed(doubtful, numbered, "fingerprint", "chunk")
        .groupBy("doc_id")
        .agg(by_place)
    )


def _byte_class_regex(place: int) -> str:
    members = (
        byte for byte in range(256) if zlib.crc32(f"{place}:{byte}".encode()) % 251 < 63
    )
    return "[" + "".join(f"\\x{byte:02x}" for byte in members) + "]"
