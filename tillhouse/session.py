"""SparkSession creation and default configuration for the project's jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# HotSpot does not JIT-compile methods over 8,000 bytes, and decoding dozens of JSON fields generates one.
# With this limit, Spark splits such a stage into small methods, which run about three times as fast.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

DEFAULTS = {
    **CODEGEN_SETTINGS,
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Capturing the Python call site of every column expression costs more than planning a small batch.
_STARTUP_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}

# Reference counts for the settings applied by active defaulting_to contexts, keyed by session and config key.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def build_session(
    app_name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master, memory and partition counts via ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    _apply_missing_settings(spark, DEFAULTS)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def defaulting_to(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Contexts may overlap across threads: a setting is unset only when the last context using it exits.
    """
    with _setting_ref_counts_lock:
        acquired_keys = {
            key for key in settings if (spark, key) in _setting_ref_counts
        }.union(_apply_missing_settings(spark, settings))
        _setting_ref_counts.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in acquired_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
