"""A SparkSession configured for these jobs.

Adaptive execution re-plans joins and shuffle partition counts from measured
sizes (broadcasting only sides measured under the threshold, splitting skewed
join partitions); session time is UTC so timestamps never shift.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def get_session(master: str | None = None, app: str = "plumbline", shuffle_partitions: int | None = None,
                checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Build or reuse a session with the settings above.

    `checkpoint_dir` is applied only when the cluster has not named one.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**CONFIG, **(extra or {})}.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark
