"""Shared working folders and small file-system helpers.

Jobs that cut lineage or keep state between rounds write tables under the
shared folder the cluster names in ``spark.checkpoint.dir``.  The helpers here
read that setting from the session and talk to the Hadoop file system through
the session's JVM, so the same code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import threading
import uuid
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for intermediate tables: the session's ``spark.checkpoint.dir``.

    On a cluster that setting must name a shared folder.  Only a local session
    without the setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="kluster-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/kluster/{name}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder ([] if it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file aside, then rename it over the one at ``path``.

    The rename replaces an older file in one step where the file system can do so, as
    HDFS can.
    """
    fs, hpath = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(hpath), options)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file written by :func:`write_text`."""
    fs, hpath = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def file_fingerprint(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """``(path, length, modification time)`` of every file under ``path``, sorted."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


@cache
def source_hash() -> str:
    """Hash of this library's source files, so that results of older code are not reused."""
    digest = hashlib.sha256()
    for file in sorted(Path(__file__).parent.rglob("*.py")):
        digest.update(file.read_bytes())
    return digest.hexdigest()


def run_folder(spark: SparkSession, kind: str, inputs: list[str], **params) -> str:
    """A state folder named by a run's inputs and parameters.

    The name hashes the input files' paths, lengths and modification times with
    the parameters, so the same run on the same files finds its saved state
    (and resumes or reuses it), while any change to the input or to this
    library's source gives a new folder.  One writer per run at a time.
    """
    files = [f for p in inputs for f in file_fingerprint(spark, p)]
    blob = json.dumps({"kind": kind, "files": files, "params": params, "source": source_hash()}, sort_keys=True, default=str)
    key = hashlib.sha256(blob.encode("utf-8")).hexdigest()[:32]
    return f"{checkpoint_root(spark)}/kluster/runs/{kind}-{key}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as parquet in a shared folder and read it back.

    This cuts lineage durably: if an executor is lost later, tasks re-read the
    table instead of recomputing the plan that built it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    fs, source = _fs_path(spark, old)
    if not fs.rename(source, _fs_path(spark, new)[1]):
        raise RuntimeError(f"could not rename {old} to {new}")


def finish_replacing(spark: SparkSession, path: str) -> None:
    """Finish a :func:`store` that was stopped after it had moved the older table aside."""
    folder, _, name = path.rstrip("/").rpartition("/")
    if folder and not exists(spark, path):
        names = set(list_names(spark, folder))
        for aside in names:
            token = aside.removeprefix(f"{name}.before-")
            if token != aside and f"{name}.next-{token}" in names:
                _rename(spark, f"{folder}/{name}.next-{token}", path)
                return


def stored(spark: SparkSession, path: str | None) -> DataFrame | None:
    """The complete table that an earlier :func:`store` left at ``path``, if there is one."""
    if not path:
        return None
    finish_replacing(spark, path)
    return spark.read.parquet(path) if exists(spark, f"{path}/_SUCCESS") else None


def store(df: DataFrame, path: str | None, name: str) -> DataFrame:
    """Write a job's result as a parquet table and return the table.

    Without a ``path`` the table goes to a fresh folder.  A table that is already at ``path``
    is replaced only after the new one is complete, so ``df`` may read it.  What was there
    stays beside it as ``<path>.before-<number>``, as no earlier output is ever deleted.
    """
    spark = df.sparkSession
    if not path:
        return materialize(df, new_folder(spark, name))
    path = path.rstrip("/")
    finish_replacing(spark, path)
    token = uuid.uuid4().hex
    df.write.parquet(f"{path}.next-{token}")
    if exists(spark, path):
        _rename(spark, path, f"{path}.before-{token}")
    _rename(spark, f"{path}.next-{token}", path)
    return spark.read.parquet(path)


_AQE_LOCK = threading.Lock()
_AQE_USERS: dict[int, list] = {}


@contextmanager
def planned_as_written(spark: SparkSession):
    """Run the enclosed actions with adaptive execution switched off, then restore it.

    For plans whose strategy is already fixed (a broadcast behind an explicit
    size check, no shuffle before a window, partial aggregation), re-planning at
    run time adds only scheduling overhead, which repeats in every round of an
    iterative job.  The setting is session-wide while any such block runs; the
    blocks of concurrent threads share it, and the last one out restores it.
    """
    key = "spark.sql.adaptive.enabled"
    sid = id(spark)
    with _AQE_LOCK:
        users = _AQE_USERS.get(sid)
        if users is None:
            users = _AQE_USERS[sid] = [0, spark.conf.get(key, "true")]
            spark.conf.set(key, "false")
        users[0] += 1
    try:
        yield
    finally:
        with _AQE_LOCK:
            users[0] -= 1
            if users[0] == 0:
                spark.conf.set(key, users[1])
                del _AQE_USERS[sid]


def checkpointed(df: DataFrame, keep_partitioning: bool = True) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder.

    With ``keep_partitioning`` the checkpoint records the DataFrame's
    partitioning and sort order, so later joins, aggregations and windows on the
    same key need no new shuffle or sort.  Adaptive execution reports an
    unknown partitioning for the plans it wraps, so it is off for that action;
    pass ``False`` for tables whose partitioning is not reused, so that the
    action keeps adaptive skew handling.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if not keep_partitioning:
        return df.checkpoint(eager=True)
    with planned_as_written(spark):
        return df.checkpoint(eager=True)
