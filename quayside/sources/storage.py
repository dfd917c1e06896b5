"""Folders as Spark tasks see them: one resolver for listing and for deleting files.

Spark names storage by Hadoop schemes (``s3a://``, ``abfss://``), while tasks reach it through
``pyarrow.fs``, where an object store's bucket or container is the first part of a path. Both
spellings are brought together here and nowhere else.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import SparkSession

# Spark's names for a scheme that pyarrow knows under another one.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasbs": "abfss"}


def split_location(path: str) -> tuple[str, str, str]:
    """(scheme, bucket or host, path in it); scheme and host are empty for a local or relative path.

    The path keeps its characters as they are: a space stays a space, a percent sign itself.
    """
    if path.startswith("file:"):
        return "", "", posixpath.normpath("/" + path[len("file:"):].lstrip("/"))
    if "://" not in path:
        return "", "", posixpath.normpath(path)
    scheme, rest = path.split("://", 1)
    host, _, key = rest.partition("/")
    return ARROW_SCHEMES.get(scheme, scheme), host, posixpath.normpath("/" + key)


def open_location(uri: str, from_uri: Callable | None = None):
    """The pyarrow file system that holds folder ``uri``, and the folder's path there."""
    from pyarrow import fs
    scheme, host, path = split_location(uri)
    if not scheme:
        return fs.LocalFileSystem(), path
    filesystem, base = (from_uri or fs.FileSystem.from_uri)(f"{scheme}://{host}/")
    return filesystem, (base.rstrip("/") + path).rstrip("/")


def path_below(path: str, root: str) -> str | None:
    """``path`` relative to the folder ``root``, or None if it lies outside.

    A path without a scheme is relative to ``root`` unless it starts with a slash. One that
    starts with a slash can't be placed in an object store or on another host, which is an error.
    """
    scheme, host, full = split_location(path)
    root_scheme, root_host, base = split_location(root)
    if not scheme and not full.startswith("/"):
        full = posixpath.normpath(posixpath.join(base, full))
    elif root_scheme and not scheme:
        raise ValueError(f"{path!r} names no storage; expected a path on {root_scheme}://{root_host} or a relative one")
    elif (scheme, host) != (root_scheme, root_host):
        return None
    inside = base.rstrip("/") + "/"
    return full[len(inside):] if full.startswith(inside) else None


def delete_below(rows, from_uri: Callable | None = None) -> None:
    """Delete the files of (root, path) rows that lie below their own root; others are left alone.

    Runs in Spark tasks. A file that is gone already is no error, so a task can be run again.
    """
    opened: dict[str, tuple] = {}
    for root, path in rows:
        relative = path_below(path, root)
        if relative is None:
            continue
        if root not in opened:
            opened[root] = open_location(root, from_uri)
        filesystem, base = opened[root]
        try:
            filesystem.delete_file(f"{base}/{relative}")
        except FileNotFoundError:
            pass


class Folder:
    """A folder as the Spark driver sees it, through the file systems that Spark itself uses."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._gateway, self._jvm = spark.sparkContext._gateway, spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._at("").getFileSystem(self._conf)

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self) -> list[str]:
        """Names of what lies directly in the folder; none if there is no folder."""
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._at(""))) if self.exists() else []

    def move(self, name: str, other: Folder, new_name: str) -> None:
        """Rename ``name`` to ``new_name`` in folder ``other``, on the same file system."""
        target = other._at(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._at(name), target):
            raise OSError(f"could not move {self.path}/{name} to {other.path}/{new_name}")

    def remove(self, name: str = "") -> None:
        self._fs.delete(self._at(name), True)

    def read_text(self, name: str) -> str | None:
        """Content of a small file, or None if there is none."""
        if not self.exists(name):
            return None
        stream = self._fs.open(self._at(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def replace_text(self, name: str, text: str) -> None:
        """Write a small file whole: readers see the old content or the new one."""
        fresh = self._at(f"_new-{name}")
        stream = self._fs.create(fresh, True)
        stream.write(bytearray(text.encode("utf-8")))
        stream.close()
        rename = getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename")
        overwrite = self._gateway.new_array(rename, 1)
        overwrite[0] = rename.OVERWRITE
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fresh.toUri(), self._conf)
        context.rename(context.makeQualified(fresh), context.makeQualified(self._at(name)), overwrite)
