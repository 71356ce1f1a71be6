"""SparkSession setup for the CLI. The master and resources are configured through ``spark-submit``."""

import socket

from pyspark.sql import SparkSession

SPARK_DEFAULTS = {
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training starts many short Python tasks, and each would otherwise wait on a TCP handshake.
    "spark.python.unix.domain.socket.enabled": str(hasattr(socket, "AF_UNIX")).lower(),
}


def get_session(app_name: str = "termsieve") -> SparkSession:
    """Return the active session, or create one with ``SPARK_DEFAULTS``."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name)
        .config(map=SPARK_DEFAULTS)
        .getOrCreate()
    )
