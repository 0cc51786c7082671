"""Jobs that apply each corpus operator to a full source table and return a report with one row per item."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from fitloom.llm.alignment import TokenAligner, with_link_agreement
from fitloom.llm.captures import assemble_captures, get_field_value, resolve_revisits
from fitloom.llm.exact_dedup import find_exact_duplicates
from fitloom.llm.jaccard import JaccardJoin
from fitloom.llm.mixing import Mixture, plan_mix
from fitloom.llm.pieces import PieceCodec
from fitloom.llm.quality import score_documents
from fitloom.llm.secret_scan import PATTERN_RULES, scan_secrets
from fitloom.llm.token_store import read_token_store, write_token_store
from fitloom.llm.top_k import ThresholdSearch, quantise
from fitloom.llm.toxicity import Ftrl
from fitloom.llm.warc import CrawlConfig, read_records, write_archives
from fitloom.llm.whitening import WhiteningModel, fit_whitening
from fitloom.runtime import create_scratch_dir
from fitloom.sources.tables import read_table, resolve_table_source

TRAINING_MIX = Mixture(weights=(5, 2, 1), volume=1.5, max_passes=2)


def archived_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `pages` to WARC archives, read them back as captures and summarise each page's payload."""
    archive_dir = output_dir or create_scratch_dir(spark)
    write_archives(_table(spark, data_dir, "pages"), archive_dir, CrawlConfig("pages"))
    captures = resolve_revisits(
        assemble_captures(read_records(spark, archive_dir, with_payloads=False))
    )
    payload_record = coalesce("original.response", "response")
    return captures.select(
        get_field_value(col("metadata"), "page-id").cast("long").alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_digest"].alias("payload_digest"),
        col("response.record_type"),
        get_field_value(col("original.metadata"), "page-id")
        .cast("long")
        .alias("refers_to"),
        (1 + size("requests") + size("metadata")).alias("n_records"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, mixture: Mixture = TRAINING_MIX
) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(_table(spark, data_dir, "documents"), mixture)


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the top `k` `embeddings` by inner product for each vector whose id is a multiple of `query_step`."""
    vectors = quantise(_table(spark, data_dir, "embeddings"), scale=1024)
    return ThresholdSearch(k).search(
        vectors.filter(col("vec_id") % query_step == 0), vectors
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected secrets as `kind:start:end`, with counts and a digest of the pattern matches."""
    pattern_kinds = [rule.kind for rule in PATTERN_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return scan_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_findings(filter_findings(*pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(col("findings")).alias("spans"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return JaccardJoin().components(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model trained without the held-out labels."""
    scores = score_documents(
        _table(spark, data_dir, "documents"),
        training_labels(spark, data_dir),
        keep_from=0.3,
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 80% training split of `labels`."""
    return _table(spark, data_dir, "labels").filter(~_is_held_out())


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write `documents` to a token store, then read back each document's offset, length and checksum."""
    store_dir = output_dir or create_scratch_dir(spark)
    tokenizer = _resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_store(
        _table(spark, data_dir, "documents"),
        store_dir,
        tokenizer,
        end_id=2,
        by_word=True,
    )
    tokens = read_token_store(spark, store_dir, as_bytes=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, and return digests of the ids and the decoded text."""
    encoded = piece_codec(spark, tokenizer_dir).encode(
        _table(spark, data_dir, "documents"), with_decoded=True
    )
    return encoded.select("doc_id", *piece_digests())


def piece_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> PieceCodec:
    """Load the codec for the 32,000-piece SentencePiece BPE model."""
    return PieceCodec(
        spark, _resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )


def piece_digests() -> list[Column]:
    """Build the `n_tokens`, `ids_sha256` and `decoded_sha256` columns from `ids` and `decoded`."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group and flag the one to keep."""
    return find_exact_duplicates(_table(spark, data_dir, "documents"))


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how frequent the alignment links are."""
    paths = (
        _resolve_tokenizer_path(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = TokenAligner(spark, *paths).align(
        _table(spark, data_dir, "documents"), *count_cols, "groups", "links"
    )
    with_digest = aligned.selectExpr(
        "* EXCEPT (groups)", "if(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    )
    return with_link_agreement(with_digest).select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    """Quantise `embeddings` with a large offset, whiten them, and return one row per vector and component.

    Each element c becomes `floor(64 * c) + 1000000`. `deviation` is exactly n^2 times the squared distance
    from the mean, or null if that overflows a long. Vectors too large to quantise are excluded.
    """
    quantised_expr = "transform(embedding, c -> if(abs(double(c)) < 1e14, floor(64 * double(c)) + 1000000, NULL)) AS x"
    vectors = _table(spark, data_dir, "embeddings").selectExpr("vec_id", quantised_expr)
    model = fit_whitening(vectors, "x", k)
    return (
        vectors.select("vec_id", _squared_deviation(model).alias("deviation"), "x")
        .select(
            "vec_id",
            "deviation",
            posexplode(model.whiten("x")).alias("place", "whitened"),
        )
        .select(
            "vec_id",
            expr("place + 1 AS component"),
            lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            lit(model.explained)[col("place")].alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the held-out labels."""
    docs = _table(spark, data_dir, "documents")
    scores = Ftrl().train(docs, training_labels(spark, data_dir)).score(docs)
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def _squared_deviation(model: WhiteningModel) -> Column:
    """Return the squared norm of `n * x - S`, where S is the sum of the fitted integer vectors."""
    origin, excess = (
        lit(values.astype(int)) for values in (model.origin, model.excess)
    )
    scaled = zip_with(
        "x", origin, lambda x, approx_mean: try_multiply(x - approx_mean, lit(model.n))
    )
    diffs = zip_with(scaled, excess, try_subtract)
    return aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, resolve_table_source(data_dir, name))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)
