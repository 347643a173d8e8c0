"""Registration of the data sources and sinks with a Spark session under their short names."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tablefeed.session import qualify
from tablefeed.sinks.decision_source import DecisionSource
from tablefeed.sinks.formats import AuditSink, AuditTextSink
from tablefeed.sources.formats import PacedSource, RowSource
from tablefeed.sources.stored_log import StoredLogSource

FORMATS = (
    RowSource,
    PacedSource,
    StoredLogSource,
    AuditSink,
    AuditTextSink,
    DecisionSource,
)
REGISTERED_CONF_KEY = "tablefeed.formats.registered"


def register(spark: SparkSession) -> None:
    """Register the formats rowgen, paced, stored_log, audit, audit_text and audit_log, once per session."""
    if spark.conf.get(REGISTERED_CONF_KEY, None) is None:
        for data_source in FORMATS:
            if issubclass(data_source, AuditSink):
                data_source = type(
                    data_source.__name__,
                    (data_source,),
                    {"working_directory": qualify(spark, ".")},
                )
            spark.dataSource.register(data_source)
        spark.conf.set(REGISTERED_CONF_KEY, "true")
