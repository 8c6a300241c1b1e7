"""Small file-system actions through Hadoop's ``FileSystem`` API.

Used for what the DataFrame writer cannot express: one named file (a matrix
``size`` file), renaming part files, and listing a folder. These touch file
metadata only, never table data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from tickgrid.session import run_concurrently

# Threads that move files.
_MOVERS = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; fails if it already exists."""
    p, fs = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> list[str]:
    """Paths of the files under ``path`` (metadata only).

    ``FileSystem.listFiles`` would also ask for each file's permissions, for which
    a local file system starts a process every time.
    """
    p, fs = _fs(spark, path)
    out, folders = [], [p]
    while folders:
        for status in fs.listStatus(folders.pop()):
            if status.isFile():
                out.append(status.getPath().toString())
            elif recursive:
                folders.append(status.getPath())
    return sorted(out)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    ps, fs = _fs(spark, src)
    pd_ = spark._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(pd_.getParent())
    if not fs.rename(ps, pd_):
        raise OSError(f"could not rename {src} to {dst}")


def place_files(spark: SparkSession, moves: list[tuple[str, str, int]]) -> None:
    """Rename files of one file system and set when they were modified (ms since 1970).

    Each move is a source, a target in an existing folder, and that time. Several are
    made side by side, as each waits for the file system.
    """
    if not moves:
        return
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    _, fs = _fs(spark, moves[0][0])

    def place(some: list[tuple[str, str, int]]) -> None:
        for src, dst, modified in some:
            target = new_path(dst)
            if not fs.rename(new_path(src), target):
                raise OSError(f"could not rename {src} to {dst}")
            fs.setTimes(target, modified, -1)

    run_concurrently([partial(place, moves[k::_MOVERS]) for k in range(_MOVERS)], _MOVERS)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created in the same run (staging output)."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)
