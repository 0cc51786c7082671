"""Ingest new rows from lines of literal values and from insert requests for the text table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fitloom.operators.merging import first_per_key, union_distinct, with_insert_status
from fitloom.runtime import ScratchSpace, stage
from fitloom.sources.literals import NOT_NULL, parse_lines
from fitloom.sources.schemas import SCHEMAS
from fitloom.sources.tables import load, load_all
from fitloom.sources.warehouse import Warehouse

_LINE_COLUMNS = ("line_id", "row_text", "reason")


def houses_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the pending house lines into a typed table, and quarantine invalid lines with a rejection reason."""
    return _load_lines(
        spark, data_dir, output_dir, "houses", "reason IS NULL AS accepted"
    )


def patients_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the pending patient lines, and quarantine those that are malformed or have a null id."""
    status = f"""CASE WHEN reason IS NULL THEN 'loaded'
                      WHEN reason = '{NOT_NULL}' THEN 'null_id'
                      ELSE 'malformed' END AS status"""
    return _load_lines(spark, data_dir, output_dir, "patients", status)


def arrays_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the pending lines containing brace-delimited array literals, and quarantine invalid lines."""
    return _load_lines(
        spark, data_dir, output_dir, "array_pairs", "reason IS NULL AS accepted"
    )


def text_insert_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge insert requests into a stored copy of the texts, enforcing `id` as the primary key.

    Every run starts from the current source table, so reruns are idempotent. The merged table is committed
    atomically with its quarantine table, which records the constraint that each rejected request violates.
    """
    texts, requests = load_all(spark, data_dir, ["texts", "text_inserts"]).values()
    with ScratchSpace(spark) as scratch:
        accepted = scratch.stage(
            first_per_key(requests, "id", "insert_no").join(texts, "id", "anti")
        )
        rejected = (
            with_insert_status(requests, accepted, "id", "insert_no")
            .filter("status != 'inserted'")
            .distinct()
        )
        quarantine = rejected.selectExpr(
            "*", "if(id IS NULL, 'NOT NULL', 'PRIMARY KEY') AS broken_constraint"
        )
        merged = texts.union(accepted.select(*texts.columns))
        return Warehouse(spark, output_dir).replace(
            "texts_merged", merged, quarantine=quarantine
        )


def union_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the existing and incoming texts and deduplicate on (id, words)."""
    texts, requests = load_all(spark, data_dir, ["texts", "text_inserts"]).values()
    return union_distinct(texts, requests.select("id", "words"))


def parse_pending_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse the pending `lines` for `table` using its declared schema, staging the result to avoid reparsing."""
    table_lines = lines.filter(col("table_name") == table).select("line_id", "row_text")
    parsed = parse_lines(table_lines, "row_text", SCHEMAS[table])
    return stage(
        parsed.withColumn("row_text", expr("if(reason IS NULL, NULL, row_text)"))
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the id, text and rejection reason of every line that failed to load."""
    return parsed.filter("reason IS NOT NULL").select(*_LINE_COLUMNS)


def _load_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: str,
    status_expr: str,
) -> DataFrame:
    """Write valid lines, quarantine the rest, and return every line with its status and parsed values."""
    parsed = parse_pending_lines(load(spark, data_dir, "value_rows"), table)
    accepted = parsed.filter("reason IS NULL").drop(*_LINE_COLUMNS)
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace(
        f"{table}_loaded", accepted, quarantine=get_rejected_lines(parsed)
    )
    return parsed.selectExpr("line_id", status_expr, *accepted.columns)
