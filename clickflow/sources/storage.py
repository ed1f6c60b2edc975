"""Where stored outputs and checkpoints live, and versioned table snapshots.

Outputs go under ``clickflow.output.dir`` when the session sets it, else
under the session's warehouse folder; checkpoints go to the session's
checkpoint folder (``spark.checkpoint.dir``), which is set under the
output folder only when the session leaves it unset. Both must be shared
storage on a cluster. A ``file:`` path is fine where all machines mount it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "clickflow.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/clickflow"


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    target = conf or output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, folder = _fs(spark, path)
    return fs.exists(folder)


def committed_parts(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the sub-folders ``<prefix>=<n>`` whose writes completed.

    A folder counts only once Spark's commit marker ``_SUCCESS`` is in it,
    so a write that failed half way is never read.
    """
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{prefix}="):
            try:
                n = int(name.split("=", 1)[1])
            except ValueError:
                continue
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(n)
    return sorted(out)


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Version numbers of a snapshot table (``version=<n>``) whose writes completed."""
    return committed_parts(spark, table_path, "version")


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest committed snapshot of a snapshot table, or None if there is none."""
    versions = committed_versions(spark, table_path)
    if not versions:
        return None
    return spark.read.parquet(f"{table_path.rstrip('/')}/version={versions[-1]}")


def write_snapshot(df: DataFrame, table_path: str) -> DataFrame:
    """Write ``df`` as the next version of a snapshot table and return it, read back.

    Earlier versions stay untouched, so readers keep seeing the previous
    state until this write commits, and a failed run can simply be rerun.
    """
    spark = df.sparkSession
    versions = committed_versions(spark, table_path)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{table_path.rstrip('/')}/version={nxt}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
