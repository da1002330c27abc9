"""Versioned result store on the cluster's shared folder.

Each run writes its results into a folder of its own,
``<root>/v=<run id>/<name>``, so a result's folder holds one version and can
be read by any Parquet reader. ``read`` takes the most recently committed
version (Spark leaves a ``_SUCCESS`` marker on commit); a run reads its own
versions first. A rerun therefore replaces what readers see without deleting
anything, and a write that stops half way is never read.

Several files have no order among them. A result whose row order matters is
stored with the position of each row, by which ``read`` sorts.

The root is the ``churnscope.output.dir`` setting when present, otherwise a
``churnscope`` folder inside the session's ``spark.checkpoint.dir``; both
must name storage that every executor can reach.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_SETTING = "churnscope.output.dir"
#: Column that holds the position of each row in results stored with their order.
POSITION = "row_position"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; raises when there is none."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by all executors")
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for stored results."""
    configured = spark.conf.get(OUTPUT_SETTING, None)
    return (configured or f"{checkpoint_dir(spark)}/churnscope").rstrip("/")


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, root: str, name: str | None = None) -> list[str]:
    """Folders of the committed versions of ``name``, or of all results, under ``root``, oldest commit first."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        run = status.getPath().getName()
        if run.startswith("v="):
            for each in [name] if name else [s.getPath().getName() for s in fs.listStatus(status.getPath())]:
                marker = status.getPath().suffix(f"/{each}/_SUCCESS")
                if fs.exists(marker):
                    found.append((fs.getFileStatus(marker).getModificationTime(), f"{root}/{run}/{each}"))
    return [folder for _, folder in sorted(found)]


class ResultStore:
    """Writes named results as new versions and reads back the newest one."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_run_id()

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, run_id: str | None = None) -> "ResultStore":
        return cls(spark, f"{output_root(spark)}/{job}", run_id)

    def version_path(self, name: str) -> str:
        return f"{self.root}/v={self.run_id}/{name}"

    def write(self, df: DataFrame, name: str, keep_order: bool = False) -> DataFrame:
        """Store ``df`` as this run's version of ``name`` and return it read back.

        When a restarted run (same run id) finds the version already
        committed, the stored result is kept and read back instead.
        """
        path = self.version_path(name)
        fs, marker = _fs(self.spark, path + "/_SUCCESS")
        if not fs.exists(marker):
            stored = df.withColumn(POSITION, F.monotonically_increasing_id()) if keep_order else df
            stored.write.mode("errorifexists").parquet(path)
        return self._load(path)

    def _load(self, path: str) -> DataFrame:
        df = self.spark.read.parquet(path)
        return df.orderBy(POSITION).drop(POSITION) if POSITION in df.columns else df

    def path_of(self, name: str) -> str:
        """Folder of this run's version of ``name`` if committed, else of the newest committed one."""
        versions = committed_versions(self.spark, self.root, name)
        if not versions:
            raise FileNotFoundError(f"no committed version of {name} under {self.root}")
        own = self.version_path(name)
        return own if own in versions else versions[-1]

    def read(self, name: str) -> DataFrame:
        """This run's version of ``name``, or else the most recently committed one."""
        return self._load(self.path_of(name))
