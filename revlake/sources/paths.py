"""Checks of table folders on any filesystem that Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def table_exists(path: str) -> bool:
    """True when ``path`` is a file, or a folder with an entry that is not hidden.

    The listing stops at the first such entry and never goes into subfolders.
    """
    context = SparkSession.active().sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(context._jsc.hadoopConfiguration())
    if not files.exists(target):
        return False
    entries = files.listStatusIterator(target)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def complete_tables(path: str) -> list[str]:
    """Names of the tables in the folder ``path`` whose write has finished."""
    context = SparkSession.active().sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [entry.getPath().getName() for entry in files.listStatus(folder)]
    return [name for name in names if files.exists(hadoop.Path(f"{path}/{name}/_SUCCESS"))]


def _located(path: str):
    context = SparkSession.active().sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()), target


def exists(path: str) -> bool:
    files, target = _located(path)
    return files.exists(target)


def listed_files(folder: str) -> list[tuple[str, int, int]]:
    """Name, size and modification time (milliseconds) of the files right in ``folder``, by name."""
    files, target = _located(folder)
    if not files.exists(target):
        return []
    entries = [e for e in files.listStatus(target) if e.isFile()]
    return sorted((e.getPath().getName(), e.getLen(), e.getModificationTime()) for e in entries)


def listed_names(folder: str) -> list[str]:
    """Names of all entries right in ``folder``."""
    files, target = _located(folder)
    return sorted(e.getPath().getName() for e in files.listStatus(target)) if files.exists(target) else []


def listed_folders(folder: str) -> list[str]:
    """Names of the folders right in ``folder``."""
    files, target = _located(folder)
    if not files.exists(target):
        return []
    return sorted(e.getPath().getName() for e in files.listStatus(target) if e.isDirectory())


def move_file(source: str, target: str) -> None:
    """Move a file to a path that nothing has yet, making its folder where needed."""
    files, old = _located(source)
    new = _located(target)[1]
    files.mkdirs(new.getParent())
    if files.exists(new) or not files.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def write_whole(path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all."""
    files, target = _located(path)
    draft = _located(f"{path}.draft-{uuid.uuid4().hex}")[1]
    stream = files.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if files.exists(target) or not files.rename(draft, target):
        raise OSError(f"{path} exists already")


def read_whole(path: str) -> str:
    """The text of a small file."""
    files, target = _located(path)
    stream = files.open(target)
    try:
        return SparkSession.active().sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
