"""Session helpers: a configured session for command-line runs and the shared work folder."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "faultlens") -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Cleansing stacks many filters over derived text columns; inferring
        # constraints across them costs seconds of planning and prunes nothing.
        .config("spark.sql.constraintPropagation.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a folder every executor can reach "
            "(for example on HDFS or object storage)"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    checkpoint_root(spark)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's intermediate tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/faultlens-{name}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for what is read or started inside; a stream keeps them, the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def few_listing_tasks(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Folders read inside are listed by one task per core; by default each sub-folder has a task of its own."""
    tasks = str(spark.sparkContext.defaultParallelism)
    return settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": tasks})
