"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import hashlib
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}
_DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "notecoder", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution, UTC time and Arrow enabled."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, the folder set with ``setCheckpointDir`` is used. A
    session on one machine may have neither and then gets a temporary folder; on a
    cluster, where executors could not see it, that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    root = root or spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="notecoder-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's written tables under the checkpoint root.

    With ``fresh`` a new unique sub-folder is returned so concurrent or
    repeated runs never overwrite each other's output.
    """
    base = posixpath.join(checkpoint_root(spark), "notecoder", name)
    if fresh:
        base = posixpath.join(base, uuid.uuid4().hex)
    return base


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Steps that several later ones read run once this way, and a lost executor
    costs only the tasks since the last written table. Spark deletes the shuffle
    files of the steps before as soon as the table is written.
    """
    spark, path = df.sparkSession, work_folder(df.sparkSession, name)
    before = spark.conf.get(_DELETE_SHUFFLES, "false")
    spark.conf.set(_DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DELETE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def source_folder(spark: SparkSession, name: str, source_dir: str) -> str:
    """The folder of a job over ``source_dir``, the same each time it runs.

    Jobs that go on where they stopped, or that overwrite what they wrote, find it as
    ``<checkpoint root>/notecoder/<name>/<md5 of the source path>``.
    """
    key = hashlib.md5(source_dir.rstrip("/").encode()).hexdigest()
    return posixpath.join(work_folder(spark, name, fresh=False), key)
