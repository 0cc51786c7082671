"""SparkSession builders with recommended defaults. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column costs milliseconds per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("fitloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def new_session(spark: SparkSession, own_catalog: bool = False) -> SparkSession:
    """Create a session with the same SparkContext and config, but separate temporary views and functions.

    With `own_catalog`, catalog tables are isolated too, as if the session belonged to another application.
    """
    if own_catalog:
        builder = getattr(
            spark._jvm, "org.apache.spark.sql.classic.SparkSession"
        ).builder()
        session = SparkSession(
            spark.sparkContext,
            builder.config("spark.sql.catalogImplementation", "in-memory").create(),
        )
    else:
        session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level settings cannot be set per session and already apply to the new one.
        if (
            session.conf.isModifiable(key)
            or key.startswith("spark.sql.catalog.")
            or not key.startswith("spark.")
        ):
            session.conf.set(key, value)
    return session
