"""Session settings and working folders shared by every job."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """All times in this package are UTC instants; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a durable, shared file system (HDFS, object
    store) so that stream checkpoints and lineage-cutting tables survive a lost
    executor.  Only when the session names none (a local run or a test) do we
    make our own folder.  The folder is also registered for
    ``DataFrame.checkpoint``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not root and jdir.isDefined():
        root = jdir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared, durable folder")
        root = tempfile.mkdtemp(prefix="commentpulse-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/commentpulse/{job}/{uuid.uuid4().hex}"


def settle(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage with files that survive lost executors, and computes
    ``df`` once however often the result is used.  Parquet holds at least a hundred rows
    in memory to write or read them; for rows of several MB, ``rows_at_once`` gives another number.
    """
    ship_package(df.sparkSession)
    path = work_dir(df.sparkSession, name)
    groups = {"parquet.block.row.count.limit": str(rows_at_once)} if rows_at_once else {}
    df.write.options(**groups).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem that serves ``path`` (local, HDFS, object store)."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def make_dir(spark: SparkSession, path: str) -> None:
    fs, jpath = hadoop_fs(spark, path)
    fs.mkdirs(jpath)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; creation is atomic on every Hadoop file system."""
    fs, jpath = hadoop_fs(spark, path)
    fs.create(jpath, False).close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small UTF-8 text file, or None when it is absent."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jio = spark._jvm.java.io
        reader = jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def publish_path(spark: SparkSession, source: str, target: str) -> bool:
    """Move a finished folder or file to its public name; False if that name is taken.

    A rename shows everything or nothing on HDFS and local disks; on an object store
    without atomic renames, readers must tolerate a partly visible folder."""
    fs, jsource = hadoop_fs(spark, source)
    jtarget = spark._jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(jtarget):
        return False
    fs.mkdirs(jtarget.getParent())
    return bool(fs.rename(jsource, jtarget))


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole under its name, which must be free."""
    parent, _, name = path.rpartition("/")
    draft = f"{parent}/_{uuid.uuid4().hex}"
    fs, jdraft = hadoop_fs(spark, draft)
    out = fs.create(jdraft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not publish_path(spark, draft, path):
        raise FileExistsError(f"{name} exists already under {parent}")


def spread(df: DataFrame, rows_each: int | None = None) -> DataFrame:
    """Spread rows over all cores before CPU-heavy text work when the input is in
    fewer splits than the session's parallelism (a handful of small files).

    A large input already arrives in many splits and is returned unchanged, so
    this adds no shuffle at scale; streams are returned unchanged too.  With
    ``rows_each``, a part has about that many rows at most however large the input is.
    """
    if df.isStreaming:
        return df
    parts = df.sparkSession.sparkContext.defaultParallelism
    if rows_each:
        parts = max(parts, df.count() // rows_each)
    if df.rdd.getNumPartitions() >= parts:
        return df
    return df.repartition(parts)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    Pandas UDFs and stateful functions are pickled by reference to this
    package, so workers must be able to import it.  Once per application the
    package is zipped and added with ``addPyFile``, the same mechanism as
    ``spark-submit --py-files``; an installed package on the executors makes
    this a no-op in effect.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import os
    import zipfile

    here = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(here)
    bundle = os.path.join(tempfile.mkdtemp(prefix="commentpulse-pkg-"), "commentpulse.zip")
    with zipfile.ZipFile(bundle, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, names in os.walk(here):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(bundle)
    _SHIPPED.add(app)
