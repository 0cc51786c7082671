"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size blocks of words.

Blocks are apportioned hierarchically: to sources, then to sections, then to shards. Every shard
therefore has an integer quota before sampling starts, and no task processes all shards of a large
source. Each shard treats its documents as a circular sequence in seeded order, picks a seeded start
block and samples its quota of consecutive blocks. Additional passes repeat documents, and only the
two documents at the ends of the sampled range can be truncated.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from fitloom.llm.rows import WHITE_SPACE, left_join_skewed, deduplicate_by_key
from fitloom.operators.joins import null_safe_join
from fitloom.runtime import ScratchSpace, stage

_MIN_BLOCKS = 16


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    `weights` maps sources to weights, and missing sources default to 0. A list of weights is instead
    assigned cyclically to the sources in code point order, nulls last. The output has `volume` times
    the word count of the corpus. Each source is capped at `max_passes` times its own word count, and
    any excess is redistributed to the others by weight. A source has one shard per `shard_words`
    words and one section per `section_shards` shards. The block size is `block_words`, reduced if
    needed to give the smallest target 16 blocks, so that no source is rounded down to zero.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_passes: int = 1
    block_words: int = 16
    shard_words: int = 2**18
    section_shards: int = 2**12
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(self.volume, *weights) < 0:
            raise ValueError(
                "there must be weights, and neither they nor the volume may be negative"
            )
        if (
            min(
                self.max_passes, self.block_words, self.shard_words, self.section_shards
            )
            < 1
        ):
            raise ValueError(
                "max_passes, block_words, shard_words and section_shards must be at least 1"
            )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many words to sample from each document. Only ids, sources and word counts are shuffled.

    Returns `doc_id`, `size` in words, `source_size`, the source's `target`, `taken` (words sampled,
    including repeats), `source`, `shard`, the shard's `quota` of blocks, and the `first_word` sampled.
    The result depends on the rows and the seed, not on partitioning.

    A null source is treated as its own source. Null or blank texts are never sampled, and long texts
    span multiple blocks. Ties go to the earlier source or shard. Rows with a null id are dropped and
    duplicate ids are resolved by `deduplicate_by_key`. Other columns are ignored, and empty input
    returns no rows.
    """
    size = coalesce(regexp_count("text", lit(f"[^{WHITE_SPACE}]+")), lit(0)).cast(
        "long"
    )
    deduplicated = deduplicate_by_key(
        docs.select("doc_id", "text", col("source").cast("string").alias("source"))
    )
    doc_sizes = stage(deduplicated.select("doc_id", "source", size.alias("size")))

    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    # Apportionment compares all sources, so it runs in a single task, but on only one row per source.
    sources = totals.groupBy().applyInArrow(
        lambda table: _apportion_to_sources(table, mixture),
        "source string, source_size long, target double, blocks long, n_shards long, block_words long",
    )
    sources = stage(sources)
    mixture = replace(
        mixture, block_words=sources.agg(F.max("block_words")).first()[0] or 1
    )
    shard = pmod(_seeded_hash(mixture, "shard", "doc_id"), col("n_shards"))
    sharded = left_join_skewed(doc_sizes, sources, "source").withColumn("shard", shard)
    selected = _select_blocks(
        left_join_skewed(
            sharded, _compute_shard_quotas(sharded, mixture), "source", "shard"
        ),
        mixture,
    )
    return selected.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "shard",
        "quota",
        "first_word",
    )


def mix_documents(
    docs: DataFrame, mixture: Mixture, own_ids: bool = False
) -> DataFrame:
    """Return the mixed corpus, with the columns of `docs` and one row for each time `plan_mix` samples a document.

    For a partially sampled document, `text` is a contiguous excerpt starting at `first_word`, and
    `n_chars`, if present, is the excerpt's length. Unsampled documents are dropped. Set `own_ids` for
    downstream operators that require unique ids, such as the token store: each row's `doc_id` is then
    the original id times `max_passes`, plus the zero-based pass index.
    """
    docs = deduplicate_by_key(docs)
    plan = stage(
        plan_mix(docs, mixture)
        .filter("taken > 0")
        .select("doc_id", "size", "taken", "first_word")
    )
    sampled = docs.select("doc_id", struct("*").alias("row")).join(plan, "doc_id")
    passes = sampled.withColumn(
        "words_left", explode(sequence("taken", lit(1), -col("size")))
    )

    words = regexp_extract_all("row.text", lit(f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*"), 0)
    excerpt = array_join(
        F.slice(
            words, (col("first_word") + 1).cast("int"), col("words_left").cast("int")
        ),
        "",
    )
    truncated = col("row").withField("text", excerpt)
    if "n_chars" in docs.columns:
        truncated = truncated.withField(
            "n_chars", length(excerpt).cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("words_left") >= col("size"), col("row")).otherwise(truncated)
    if own_ids:
        row = row.withField(
            "doc_id",
            expr(
                f"bigint(doc_id) * {mixture.max_passes} + (taken - words_left) div size"
            ),
        )
    return passes.select(inline(array(row)))


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate `total` by weight, redistributing any excess until no share exceeds its cap."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        remaining = total - caps[is_capped].sum()
        shares = np.where(
            is_capped,
            caps,
            remaining * weights / uncapped_weight if uncapped_weight else 0.0,
        )
        if not (shares > caps).any():
            return shares
        is_capped |= shares > caps


def sainte_lague(total: int, weights: np.ndarray, caps: np.ndarray) -> np.ndarray:
    """Allocate `total` units by the highest quotients `weights / (2 * allocated + 1)`, subject to `caps`.

    Bisection finds a divisor above which every quotient gets a unit, so the cost does not grow with
    `total`. The few remaining units are allocated one at a time, with ties going to the lower index.
    """
    caps = np.where(weights > 0, caps, 0)
    if total >= caps.sum():
        return caps

    def allocate(divisor: float) -> np.ndarray:
        return np.minimum(caps, np.floor((weights / divisor + 1) / 2)).astype(np.int64)

    low, high = 0.0, 2.0 * weights.max()
    while high - low > 1e-13 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if allocate(middle).sum() > total else (low, middle)
    allocated = allocate(high * (1 + 1e-13))

    queue = [
        (-weights[index] / (2 * allocated[index] + 1), index)
        for index in np.flatnonzero(allocated < caps)
    ]
    heapq.heapify(queue)
    for _ in range(total - allocated.sum()):
        _, index = heapq.heappop(queue)
        allocated[index] += 1
        if allocated[index] < caps[index]:
            heapq.heappush(queue, (-weights[index] / (2 * allocated[index] + 1), index))
    return allocated


def _apportion_to_sources(totals: pa.Table, mixture: Mixture) -> pa.Table:
    totals = totals.sort_by("source")
    sizes = totals["source_size"].to_numpy()
    if isinstance(mixture.weights, Mapping):
        weights = np.array(
            [mixture.weights.get(source, 0) for source in totals["source"].to_pylist()],
            float,
        )
    else:
        weights = np.resize(np.array(mixture.weights, float), len(sizes))
    targets = allocate_capped_shares(
        mixture.volume * sizes.sum(), weights, mixture.max_passes * sizes.astype(float)
    )
    max_block_words = targets[targets > 0].min(initial=np.inf) / _MIN_BLOCKS
    mixture = replace(
        mixture, block_words=int(np.clip(max_block_words, 1, mixture.block_words))
    )
    blocks = sainte_lague(
        round(targets.sum() / mixture.block_words),
        targets,
        _count_available_blocks(sizes, mixture),
    )
    # Count one extra word per document, so that a source of empty texts is still sharded.
    n_shards = -(-(sizes + totals["n_docs"].to_numpy()) // mixture.shard_words)
    columns = {
        "source_size": sizes,
        "target": targets,
        "blocks": blocks,
        "n_shards": n_shards,
    }
    return pa.table(
        {
            "source": totals["source"],
            **columns,
            "block_words": np.full(len(sizes), mixture.block_words),
        }
    )


def _compute_shard_quotas(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return a staged table of each `source` and `shard` with its `shard_size` in words and its `quota` of blocks."""
    section = expr(f"shard div {mixture.section_shards}").alias("section")
    with ScratchSpace(docs.sparkSession) as scratch:
        shards = scratch.stage(
            docs.groupBy("source", "blocks", section, "shard").agg(
                F.sum("size").alias("size")
            )
        )
        sections = shards.groupBy("source", "blocks", "section").agg(
            F.sum("size").alias("size")
        )
        section_quotas = _apportion_within_groups(
            sections, ["source"], "section", mixture
        ).drop("size")
        joined = null_safe_join(
            shards.drop("blocks"), section_quotas, ["source", "section"]
        )
        shard_quotas = _apportion_within_groups(
            joined, ["source", "section"], "shard", mixture
        )
        return stage(
            shard_quotas.selectExpr(
                "source", "shard", "size AS shard_size", "blocks AS quota"
            )
        )


def _apportion_within_groups(
    df: DataFrame, group_keys: Sequence[str], sort_key: str, mixture: Mixture
) -> DataFrame:
    """Replace each group's total in `blocks` with each row's share of it, apportioned by `size`."""

    def apportion(table: pa.Table) -> pa.Table:
        table = table.sort_by(sort_key)
        sizes = table["size"].to_numpy()
        shares = sainte_lague(
            table["blocks"][0].as_py(), sizes, _count_available_blocks(sizes, mixture)
        )
        return table.set_column(
            table.column_names.index("blocks"), "blocks", pa.array(shares)
        )

    return df.groupBy(*group_keys).applyInArrow(apportion, df.schema)


def _count_available_blocks(sizes: np.ndarray, mixture: Mixture) -> np.ndarray:
    """Count the blocks available in `max_passes` passes, including a partial last block."""
    return -(-mixture.max_passes * sizes // mixture.block_words)


def _select_blocks(docs: DataFrame, mixture: Mixture) -> DataFrame:
    size = col("size")
    shard_size = greatest("shard_size", lit(1))
    window = Window.partitionBy("source", "shard").orderBy(
        _seeded_hash(mixture, "order", "doc_id"), "doc_id"
    )
    first_block = pmod(
        _seeded_hash(mixture, "block", "source", "shard"),
        ceil(shard_size / mixture.block_words),
    )
    word_quota = least(
        col("quota") * mixture.block_words, col("shard_size") * mixture.max_passes
    )
    with_offsets = docs.withColumns(
        {
            "offset": F.sum(size).over(window) - size,
            "begin": first_block * mixture.block_words,
        }
    )

    def count_words_before(position: Column) -> Column:
        """Count the document's words before `position`, across all passes over the shard."""
        within_pass = greatest(
            lit(0), least(size, position % shard_size - col("offset"))
        )
        return floor(position / shard_size) * size + within_pass

    skipped = count_words_before(col("begin"))
    taken = count_words_before(col("begin") + word_quota) - skipped
    # Shift back an excerpt that would wrap around the end of its document, so that it stays contiguous.
    first_word = when(skipped < size, least(skipped, size - taken % size)).otherwise(0)
    return with_offsets.withColumns({"taken": taken, "first_word": first_word})


def _seeded_hash(mixture: Mixture, salt: str, *keys: str) -> Column:
    return xxhash64(lit(mixture.seed), lit(salt), *keys)
