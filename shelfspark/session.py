"""A SparkSession configured the way the pipeline's jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on or benefit from:
# - UTC session time, so timestamps print as the UTC instants they are;
# - adaptive execution, which sizes shuffles, splits skewed partitions and
#   rebalances the curated write by band;
# - a modest Arrow batch, because rows of documents carry whole texts.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shelfspark", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the defaults above; keyword settings override them.

    Keys are given with dots replaced by double underscores, e.g.
    ``spark__checkpoint__dir="s3://bucket/checkpoints"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    settings.update({k.replace("__", "."): v for k, v in conf.items()})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
