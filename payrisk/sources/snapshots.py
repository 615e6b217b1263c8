"""Versioned snapshot tables on shared storage.

A table is a folder of versions. Each write goes to a fresh directory
``v=<version>.<token>`` and becomes visible only when Spark's job commit has
written its ``_SUCCESS`` marker; readers take the newest committed version.
Nothing is ever deleted or overwritten in place: a failed or partial write is
an uncommitted directory that no reader sees, a rerun publishes a newer
version, and a replayed micro-batch whose version is already committed is
skipped. Old versions can be expired by the storage's retention policy.

The root comes from the session: ``payrisk.warehouse`` if set, else a folder
under ``spark.checkpoint.dir`` (the cluster's shared checkpoint folder).
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"^v=(\d+)\.([0-9a-f]+)$")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jpath


def warehouse(spark: SparkSession) -> str:
    """Root folder for tables, topics and checkpoints written by the jobs."""
    root = spark.conf.get("payrisk.warehouse", None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or payrisk.warehouse) to a shared folder"
            )
        # Single-machine sessions with no setting get a private folder.
        ckpt = tempfile.mkdtemp(prefix="payrisk-")
        spark.sparkContext.setCheckpointDir(ckpt)
        ckpt = spark.sparkContext.getCheckpointDir() or ckpt
    root = f"{ckpt.rstrip('/')}/payrisk"
    spark.conf.set("payrisk.warehouse", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (its tables, topic and checkpoints)."""
    return f"{warehouse(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def _committed(spark: SparkSession, table: str) -> dict[int, str]:
    """version -> the first committed directory of that version (one glob for
    the commit markers of all versions)."""
    fs, _ = _hadoop_fs(spark, table)
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/v=*/_SUCCESS")
    statuses = fs.globStatus(pattern)
    names = sorted(st.getPath().getParent().getName() for st in (statuses or []))
    out: dict[int, str] = {}
    for name in names:
        m = _VERSION_DIR.match(name)
        if m and int(m.group(1)) not in out:
            out[int(m.group(1))] = f"{table}/{name}"
    return out


def latest_version(spark: SparkSession, table: str, below: int | None = None) -> int | None:
    versions = [v for v in _committed(spark, table) if below is None or v < below]
    return max(versions) if versions else None


def write_version(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    version: int | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write df as a new committed version and return its directory.

    With an explicit version that is already committed the write is skipped,
    which makes replays of the same version idempotent.
    """
    committed = _committed(spark, table)
    if version is None:
        version = (max(committed) + 1) if committed else 0
    elif version in committed:
        return committed[version]
    path = f"{table}/v={version:012d}.{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """The newest committed version; an empty frame of `schema` if none."""
    version = latest_version(spark, table)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {table}")
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(_committed(spark, table)[version])


def read_all_versions(spark: SparkSession, table: str, schema: str, after: int = -1) -> DataFrame:
    """Union of every committed version above `after` (for append-style tables
    whose versions are micro-batches)."""
    paths = [path for version, path in _committed(spark, table).items() if version > after]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def publish_dir(spark: SparkSession, staging: str, final: str) -> str:
    """Makes a fully written staging folder visible under its final name with
    one rename (atomic on HDFS and local file systems)."""
    fs, src = _hadoop_fs(spark, staging)
    dst = spark._jvm.org.apache.hadoop.fs.Path(final)
    if not fs.rename(src, dst):
        raise IOError(f"could not publish {staging} as {final}")
    return final


def remove_dir(spark: SparkSession, path: str) -> None:
    """Removes a working folder that the caller has made itself."""
    fs, jpath = _hadoop_fs(spark, path)
    fs.delete(jpath, True)


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether a path pattern matches anything."""
    fs, jpath = _hadoop_fs(spark, pattern)
    return bool(fs.globStatus(jpath))


def ensure_dir(spark: SparkSession, path: str) -> None:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        fs.mkdirs(jpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file (a marker or a scalar) from the driver."""
    fs, jpath = _hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()
