"""Spark session setup for running the library on a single machine."""

from __future__ import annotations

import os
import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

_VFORK_JVM_OPTION = (
    "-Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
)


def local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session tuned for files of a few megabytes.

    These settings do not affect results, so use the existing session on a cluster.
    """
    cores = cores or os.cpu_count() or 1
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": str(cores),
        # Small inputs and shuffles would otherwise end up in a single task.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Listing local directories on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Without Hadoop's native library, each file write spawns a `chmod` process. These two
        # settings reduce the spawn overhead and skip the checksum file for each data file.
        "spark.driver.defaultJavaOptions": f"-XX:+UseParallelGC {_VFORK_JVM_OPTION}",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Reuse generated code across stages and across the sessions that streaming queries create.
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        # Spark renders the plan for listeners on every AQE update, even with the UI disabled.
        "spark.sql.ui.explainMode": "simple",
        # Recording the Python call site of every column slows down building a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("stationwise")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_or_create_session() -> SparkSession:
    """Return the active or spark-submit session for a CLI command, falling back to a local one."""
    # This variable indicates that spark-submit has started a JVM with the cluster's settings.
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    spark = local_session()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
