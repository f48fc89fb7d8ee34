"""SparkSession setup with the configuration the jobs are tuned for.

Job results do not depend on these settings; any classic Spark 4.1 session works.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A build plans hundreds of queries. These settings reduce per-query overhead and codegen recompilation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override the defaults. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the catalog and runtime config of ``spark``. ``settings`` apply only to the new session."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in (spark.conf.getAll | dict(settings)).items():
        if inherited_conf.get(name) != value and (
            session.conf.isModifiable(name) or name.startswith("spark.tillhouse.")
        ):
            session.conf.set(name, value)
    return session
