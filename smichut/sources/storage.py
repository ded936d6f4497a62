"""File-system checks and renames on any Hadoop file system (local, HDFS,
object stores) through the session's Hadoop configuration.

Stages are written to a fresh attempt folder and then renamed into place, so a
stage folder either holds a complete, committed output (with Spark's
``_SUCCESS`` marker) or does not exist.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: its ``_SUCCESS`` marker exists."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (fails if it exists)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that appears at ``path`` whole or not at all."""
    attempt = attempt_path(path)
    fs, p = _fs_path(spark, attempt)
    out = fs.create(p, False)
    out.write(bytearray(text.encode()))
    out.close()
    rename(spark, attempt, path)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder. Only for folders that the caller made itself."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def described_files(spark: SparkSession, paths: list[str]) -> list[tuple[str, int, int]]:
    """Path, size and time of change of each file, in order of the paths. Each
    folder is listed once."""
    wanted = {unquote(path) for path in paths}
    found = []
    for folder in sorted({path.rpartition("/")[0] for path in wanted}):
        fs, p = _fs_path(spark, folder)
        for entry in fs.listStatus(p):
            path = f"{folder}/{entry.getPath().getName()}"
            if path in wanted:
                found.append((path, entry.getLen(), entry.getModificationTime()))
    return sorted(found)


def hidden_sibling(path: str, tag: str) -> str:
    # A leading dot hides the folder from Spark's file listing (a leading
    # underscore does not when the name holds "=", as partition folders do),
    # so an unfinished attempt is never read as part of a table.
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.{tag}-{name}-{uuid.uuid4().hex[:12]}"


def attempt_path(path: str) -> str:
    """A fresh, hidden sibling folder for one write attempt of ``path``."""
    return hidden_sibling(path, "attempt")


def publish(spark: SparkSession, attempt: str, path: str) -> None:
    """Move a committed attempt folder into place.

    An earlier, incomplete output at ``path`` is moved aside to a hidden
    ``.replaced-*`` sibling rather than deleted.
    """
    if not is_committed(spark, attempt):
        raise RuntimeError(f"attempt {attempt} was not committed")
    if exists(spark, path):
        rename(spark, path, hidden_sibling(path, "replaced"))
    rename(spark, attempt, path)
