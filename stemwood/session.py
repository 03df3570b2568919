"""SparkSession creation and configuration helpers."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings only take effect at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs have dozens of stages, so cache their generated classes and share them across sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Values set by the cluster or the caller take precedence over these defaults.
TUNING_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # One plantation or taxon can be a hot key. Split skewed partitions early, even if that adds
    # a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    # Rows are compute-heavy for their size, so use smaller partitions than usual.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Prefer hash joins and hash aggregation of sketches to sorting if a partition is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # The JVM won't JIT-compile methods above this size, so have Spark fall back to smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # JVM lowercasing gives the same results and avoids several seconds of ICU table initialization.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The settings affect performance only, not results."""
    builder = SparkSession.builder.appName("stemwood")
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in get_unset_defaults(spark, TUNING_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not already set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def settings_in_force(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
