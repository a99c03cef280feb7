"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job needs for correct results; set at runtime, so they also
# apply to a session the caller built.
REQUIRED_CONF = {
    # JSON payloads with a repeated key keep the last value, as JSON.parse does.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Hours and days are UTC.
    "spark.sql.session.timeZone": "UTC",
}

# Where this package lies, for workers on the same machine; a cluster's executors have it installed.
PACKAGE_FOLDER = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings in :data:`REQUIRED_CONF` to ``spark``, and let its Python workers import this package."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_FOLDER)
    return spark


def local_session(app_name: str = "logweave", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs, with AQE on and the UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    This is the folder named by ``spark.checkpoint.dir``, or else the one that
    the caller gave to ``setCheckpointDir``. On a cluster it must be storage that
    every executor can reach, so a session there with neither is an error.
    Only a session within one process gets a new temporary folder.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="logweave-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path


def table_dir(spark: SparkSession, name: str) -> str:
    """The folder of the stored table ``name``: ``tables/<name>`` under the shared folder, the same on every run."""
    return os.path.join(shared_dir(spark), "tables", name)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for ``name`` under the shared folder."""
    base = shared_dir(spark)
    return os.path.join(base, f"{name}-{os.urandom(6).hex()}")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Apply ``values`` to the session for a while."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# What was shuffled to make rows takes no disk once they are stored.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def materialized(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared folder, for inputs that several passes reuse, and read back with fresh column identities.

    A checkpoint keeps the column identities of the plan it came from; giving
    each column a new alias lets later rounds join checkpoints of related
    plans without the analyser confusing their columns.
    """
    shared_dir(df.sparkSession)
    with settings(df.sparkSession, FREE_SHUFFLES):
        saved = df.select("*").checkpoint()  # a plan made before the setting would keep its shuffles
    return saved.select(*[F.col(c).alias(c) for c in saved.columns])
