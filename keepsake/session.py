"""Session helpers: where the library may write, and Hadoop file-system access.

Everything the library writes (snapshots, log segments, catalog versions,
checkpoints) goes under a *workspace root* on shared storage.  The root is
read from the session: ``spark.keepsake.root`` if set, else a ``keepsake``
folder under ``spark.checkpoint.dir``.  The library never picks a
machine-local folder by itself.
"""

from __future__ import annotations

import hashlib
import io
import os
import uuid
import zipfile

from pyspark.sql import SparkSession

ROOT_CONF = "spark.keepsake.root"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's checkpoint folder as the session names it, or None."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            return jdir.get()
    except Exception:
        return None
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, naming one only when the session has none.

    The cluster's ``spark.checkpoint.dir`` is always used when set.  Without
    it the folder goes under the session's warehouse location
    (``spark.sql.warehouse.dir``), the shared place the session keeps its
    tables.  On a cluster a warehouse on the local disk is refused, as other
    machines could not read it.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    on_disk = warehouse.startswith("file:") or "://" not in warehouse
    if on_disk and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    folder = f"{warehouse}/keepsake_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return checkpoint_dir(spark) or folder


def workspace_root(spark: SparkSession) -> str:
    """Shared folder under which the library writes its tables."""
    ensure_checkpoint_dir(spark)
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/keepsake"
    raise RuntimeError(
        f"no shared folder to write to: set {ROOT_CONF} or spark.checkpoint.dir"
    )


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    return f"{workspace_root(spark)}/{label}/{uuid.uuid4().hex}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic publish of a finished folder (one rename on HDFS-like stores)."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    return bool(fs.rename(s, d))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (staging output)."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def total_size(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


_SHIPPED: set[str] = set()


def _package_zip() -> tuple[bytes, str]:
    """The ``keepsake`` package as an in-memory zip, and a content hash."""
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(pkg_dir):
            dirs[:] = sorted(d for d in dirs if d != "__pycache__")
            for name in sorted(files):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    data = buf.getvalue()
    return data, hashlib.sha256(data).hexdigest()[:16]


def ensure_on_executors(spark: SparkSession) -> None:
    """Make the library importable in Python workers, once per application.

    Operators that run pandas code on executors pickle references to this
    package.  If the executors do not have it installed, the package is
    zipped, written to the shared workspace and added with ``addPyFile``,
    which every executor fetches.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    data, digest = _package_zip()
    path = f"{workspace_root(spark)}/_lib/keepsake-{digest}.zip"
    if not path_exists(spark, path):
        fs, hpath = _fs_and_path(spark, path)
        out = fs.create(hpath, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(path)
    _SHIPPED.add(app)
