"""Recommended Spark configuration for these jobs. None of the settings affect results."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # AQE sizes shuffle partitions, selects broadcast joins at runtime and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let a catalog or index that is too large to broadcast still filter the scan it is joined with,
    # using a runtime Bloom filter (at most 8 MB) or dynamic partition pruning.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "2g",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "256m",
    "spark.sql.optimizer.dynamicPartitionPruning.reuseBroadcastOnly": "false",
    # A gold build generates hundreds of classes; let later builds reuse them via the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("pageloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


class ScopedSparkConf:
    """Reference-counted config overrides that apply while a session has any active ``step``."""

    def __init__(self, settings: Mapping[str, str]) -> None:
        self._settings = settings
        self._lock = threading.Lock()
        self._counts = Counter()
        self._own_values = {}

    def __reduce__(self) -> tuple:
        """Pickle only the settings, as task closures must not capture the lock or a session."""
        return type(self), (self._settings,)

    @contextmanager
    def step(self, spark: SparkSession) -> Iterator[None]:
        """Apply the overrides for a block; the last step to exit restores the original values."""
        with self._lock:
            if spark not in self._own_values:
                self._own_values[spark] = {
                    name: spark.conf.get(name) for name in self._settings
                }
                for name, value in self._settings.items():
                    spark.conf.set(name, value)
            self._counts[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._counts -= Counter([spark])
                if spark not in self._counts:
                    for name, value in self._own_values.pop(spark).items():
                        spark.conf.set(name, value)


# Gold rows are mostly nulls and repeated values, and expand to about 30x their on-disk size when
# read. The default split size would put millions of rows in a few tasks and leave cores idle.
sparse_scan_conf = ScopedSparkConf(
    {
        "spark.sql.files.maxPartitionBytes": "4m",
        "spark.sql.files.openCostInBytes": "128k",
    }
)
