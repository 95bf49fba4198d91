"""A SparkSession configured for the mart's jobs.

Adaptive execution re-plans joins from measured sizes (small dimensions become broadcast
joins, skewed partitions are split) and coalesces small shuffle partitions. ANSI mode stays
on; the parsers use ``try_*`` forms. Session time zone is UTC so dates never shift.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "dropmart", conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the mart's defaults, overridden by ``conf``."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()
