"""Path helpers: normalisation, overlap checks, and the data-file naming rule."""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTITION_SEGMENT = re.compile(r"^[^/=]+=[^/]*$")


def normalize_path(path: str) -> str:
    """A comparable form of a path or URI: ``file:`` dropped, dots and slashes folded."""
    path = str(path)
    if path.startswith("file:"):
        path = path[len("file:"):]
        if path.startswith("//"):
            path = path[2:]
            if not path.startswith("/"):
                path = "/" + path.split("/", 1)[1] if "/" in path else "/"
    scheme = ""
    match = re.match(r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/]*)(/.*)?$", path)
    if match:
        scheme, path = match.group(1), match.group(2) or "/"
    return scheme + posixpath.normpath(path)


def paths_overlap(a: str, b: str) -> bool:
    """True when ``a`` and ``b`` are the same folder or one lies inside the other."""
    a, b = normalize_path(a).rstrip("/"), normalize_path(b).rstrip("/")
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def table_root(file_path: str) -> str:
    """The folder of a data file with trailing ``name=value`` partition folders removed."""
    folder = posixpath.dirname(normalize_path(file_path))
    while _PARTITION_SEGMENT.match(posixpath.basename(folder) or ""):
        folder = posixpath.dirname(folder)
    return folder


def input_roots(df: DataFrame) -> set[str]:
    """Folders and files that ``df`` was told to read (empty for data not read from files).

    They come from the scans of the analyzed plan, so no file list reaches the Spark driver.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    found = set()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.nodeName().startswith("LogicalRelation") or leaf.getClass().getSimpleName() == "LogicalRelation":
            relation = leaf.relation()
            if relation.getClass().getSimpleName() == "HadoopFsRelation":
                roots = relation.location().rootPaths()
                found |= {normalize_path(roots.apply(k).toString()) for k in range(roots.size())}
    return found


def ensure_disjoint(target: str, sources: set[str] | list[str] | tuple[str, ...]) -> None:
    """Refuse a write target that equals, contains or lies inside one of ``sources``.

    Parquet has no transaction log: overwriting a folder that the same job reads from
    deletes the input before it is read.
    """
    for source in sources:
        if paths_overlap(target, source):
            raise ValueError(f"target {target!r} overlaps input {source!r}; refusing to write")


def is_data_file_name(name: Column) -> Column:
    """True for a file name that does not start with '_' or '.' (markers, checksums)."""
    return ~(name.startswith("_") | name.startswith("."))


def last_segment(path: Column) -> Column:
    """The last segment of a '/'-separated path."""
    return F.element_at(F.split(path, "/"), -1)


def relative_to(root: str, file_uri: Column) -> Column:
    """``file_uri`` (as Spark reports it, percent-encoded) relative to ``root``."""
    base = normalize_path(root).rstrip("/")
    base = base.split("://", 1)[1].split("/", 1)[1] if "://" in base else base.lstrip("/")
    decoded = F.url_decode(F.regexp_replace(file_uri, r"\+", "%2B"))
    return F.regexp_replace(decoded, r"^([a-zA-Z][a-zA-Z0-9+.-]*:)?(//[^/]*)?/*" + re.escape(base) + "/", "")
