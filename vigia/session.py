"""Session and shared-storage helpers."""

from __future__ import annotations

import gc
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
STORED_BATCH = 4 << 20


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Job outputs, saved folds and streaming checkpoints all live under it, so
    they survive the loss of any executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) "
            "that every executor can reach"
        )
    return base.rstrip("/")


class Workspace:
    """Named tables under a shared folder, one folder per input data set.

    The scope keeps outputs of jobs run over different input folders apart.
    """

    def __init__(self, spark: SparkSession, base: str | None = None, scope: str | None = None):
        self.spark = spark
        root = (base or shared_dir(spark)).rstrip("/") + "/vigia"
        self.root = f"{root}/{scope}" if scope else root

    @classmethod
    def for_tables(cls, spark: SparkSession, tables_dir: str) -> "Workspace":
        digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
        return cls(spark, scope=digest)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def fresh(self, name: str) -> str:
        """A folder of its own for one run's output, so results that earlier runs
        returned stay readable."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Cuts lineage by a reliable checkpoint in the shared folder.

        Python functions in ``df`` get batches of 4 MB at most meanwhile: by Spark's own
        limit of 64 MB, two columns of long texts take several times that in each task.
        """
        sc = self.spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(self.path("_checkpoints"))
        before = self.spark.conf.get(ARROW_BYTES)
        self.spark.conf.set(ARROW_BYTES, str(STORED_BATCH))
        try:
            return df.checkpoint(eager=True)
        finally:
            self.spark.conf.set(ARROW_BYTES, before)

    def release(self) -> None:
        """Frees the shuffle files of results that nothing refers to any more.

        Spark removes them once its objects are collected, which an idle driver hardly
        does by itself.  Jobs that store a table in each of several rounds call this between them.
        """
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()
        self.spark.range(1).count()  # the scheduler holds on to the last job until the next one
        self.spark.sparkContext._jvm.System.gc()


def table_path(tables_dir: str, name: str) -> str:
    """Path of one input table stored as ``<dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
