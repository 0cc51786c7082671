"""Convert raw documents to token ids: quality filtering, exact and near deduplication, source mixing and encoding.

Each stage consumes the full output of the previous one, and all but the last preserve their input
columns, regardless of name. Null text is treated as empty, and long text is never truncated. Rows with
a null `doc_id` are dropped, and rows with the same `doc_id` count once until the mixing stage
intentionally repeats documents. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from fitloom.llm import jobs
from fitloom.llm.exact_dedup import drop_exact_duplicates
from fitloom.llm.jaccard import JaccardJoin
from fitloom.llm.mixing import mix_documents
from fitloom.llm.quality import drop_low_quality
from fitloom.runtime import ScratchSpace, stage
from fitloom.session import build_session
from fitloom.sources.tables import read_table, resolve_table_source


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality ranking model on the training labels and drop documents that score below its threshold.

    Identical texts are kept or dropped together, and null or blank texts are dropped. Null labels are
    ignored. Nothing is dropped unless both label classes are present.
    """
    return drop_low_quality(docs, jobs.training_labels(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null, empty and blank texts are duplicates of each other, so one of them is kept.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts without words are all kept."""
    return JaccardJoin().drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document, or a contiguous span of it, in the training mix.

    Null is treated as a regular source. Texts without words are never sampled.
    """
    return mix_documents(docs, jobs.TRAINING_MIX)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ids, with digests of the ids and of the decoded text.

    All rows are encoded, including those with null or duplicate ids. Null or empty text yields only the EOS id.
    """
    return (
        jobs.piece_codec(spark)
        .encode(docs, with_decoded=True)
        .select("doc_id", *jobs.piece_digests(), "ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix_sources),
    ("encode", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing to Parquet between stages."""
    docs = read_table(spark, resolve_table_source(sf_dir, "documents"))
    *preprocessing_stages, (_, final_transform) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, transform in preprocessing_stages:
            docs = scratch.stage(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
