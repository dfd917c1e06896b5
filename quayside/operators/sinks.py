"""Table writers: whole overwrite, partitioned writes, partition replacement, merged copies.

Plain Parquet has no transaction log, so two rules hold throughout:

- a target that equals, contains or lies inside an input folder is refused, because an
  overwrite deletes its input before reading it;
- an overwrite is not atomic. Jobs that must leave the old table intact on failure build
  the new content in a staging folder first (see :func:`swap_in`).
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.rows import row_fingerprint
from quayside.operators.transform import quoted
from quayside.sources.paths import ensure_disjoint, input_roots

PARTITION_COLUMNS = ("year", "month", "day")


@contextlib.contextmanager
def microsecond_timestamps(spark: SparkSession):
    """Write timestamps as INT64 microseconds, which carry min/max statistics.

    The legacy INT96 encoding has no usable statistics, so readers could not skip files
    by date.
    """
    key = "spark.sql.parquet.outputTimestampType"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if old is not None:
            spark.conf.set(key, old)
        else:
            spark.conf.unset(key)


def _guard(df: DataFrame, path: str, sources: Iterable[str] | None) -> None:
    """Refuse ``path`` if it overlaps a folder that ``df`` reads or one named in ``sources``."""
    ensure_disjoint(path, input_roots(df) | set(sources or ()))


def write_overwrite(df: DataFrame, path: str, format: str = "parquet",
                    partition_by: Iterable[str] = (), sources: Iterable[str] | None = None,
                    **options) -> None:
    """Replace the whole table at ``path``, partitions absent from ``df`` included.

    With ``partition_by`` the rows of a partition are brought together first, so it gets a few
    files and not one from every task.
    """
    _guard(df, path, sources)
    by = list(partition_by)
    rows = cluster_for_write(df, by, [c for c in ("date",) if c in df.columns]) if by else df
    writer = rows.write.mode("overwrite").format(format).option("partitionOverwriteMode", "static")
    if by:
        writer = writer.partitionBy(*by)
    with microsecond_timestamps(df.sparkSession):
        writer.options(**options).save(path)


def cluster_for_write(df: DataFrame, by: Iterable[str] = PARTITION_COLUMNS,
                      sort_by: Iterable[str] = ("date",), num_ranges: int | None = None) -> DataFrame:
    """Range-partition on (partition columns, sort columns) and sort inside each task.

    Each task then holds a contiguous key range, so every written file is sorted and
    the [min, max] ranges of files in one partition do not overlap. A row hash is the
    last range key: a single hot date value is split across tasks rather than landing
    in one. The local sort starts with the partition columns, which is the order the
    partitioned writer needs, so Spark adds no second sort that would scramble dates.
    """
    by, sort_by = list(by), list(sort_by)
    keys = [quoted(c).asc_nulls_first() for c in by + sort_by]
    fingerprint = row_fingerprint(df).asc()
    if num_ranges:
        ranged = df.repartitionByRange(num_ranges, *keys, fingerprint)
    else:
        ranged = df.repartitionByRange(*keys, fingerprint)
    return ranged.sortWithinPartitions(*keys)


def write_partitioned(df: DataFrame, path: str, by: Iterable[str] = PARTITION_COLUMNS,
                      sort_by: Iterable[str] = ("date",), mode: str = "overwrite",
                      format: str = "parquet", sources: Iterable[str] | None = None,
                      max_rows_per_file: int | None = None, num_ranges: int | None = None,
                      partition_overwrite: str = "static") -> None:
    """Write one folder per partition value, files sorted by ``sort_by``.

    Null partition values go to the ``__HIVE_DEFAULT_PARTITION__`` folder.
    ``partition_overwrite="dynamic"`` replaces only the partitions present in ``df``.
    """
    by = list(by)
    _guard(df, path, sources)
    clustered = cluster_for_write(df, by, sort_by, num_ranges)
    writer = (clustered.write.mode(mode).format(format).partitionBy(*by)
              .option("partitionOverwriteMode", partition_overwrite))
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
    with microsecond_timestamps(df.sparkSession):
        writer.save(path)


def replace_partitions(df: DataFrame, path: str, by: Iterable[str] = PARTITION_COLUMNS,
                       sort_by: Iterable[str] = ("date",), format: str = "parquet",
                       sources: Iterable[str] | None = None) -> None:
    """Replace exactly the partitions that hold a row of ``df``; keep every other one.

    Spark's dynamic partition overwrite stages the new files and swaps them in per
    partition at commit; untouched partitions keep their files.
    """
    write_partitioned(df, path, by, sort_by, mode="overwrite", format=format,
                      sources=sources, partition_overwrite="dynamic")


def copy_merge_files(df: DataFrame, dst: str, format: str = "parquet", num_files: int | None = 1,
                     sources: Iterable[str] | None = None, **options) -> None:
    """Write all rows of ``df`` into ``num_files`` files at ``dst``, duplicates kept.

    The read stays parallel; only the final write runs in ``num_files`` tasks. With
    ``num_files=None`` the rows are rebalanced into files of about the adaptive advisory
    partition size instead, which is what a large copy needs: one file means one writer.
    """
    _guard(df, dst, sources)
    merged = df.hint("rebalance") if num_files is None else df.repartition(num_files)
    with microsecond_timestamps(df.sparkSession):
        merged.write.mode("overwrite").format(format).options(**options).save(dst)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path, jvm


def ensure_same_storage(spark: SparkSession, *paths: str) -> None:
    """Refuse paths on different file systems, between which a table can't be moved by renaming."""
    homes = {_hadoop_fs(spark, p)[0].getUri().toString() for p in paths}
    if len(homes) > 1:
        raise ValueError(f"cannot swap tables between file systems: {sorted(homes)}")


def swap_in(spark: SparkSession, staged: str, target: str, retired: str) -> None:
    """Move a fully written ``staged`` table into place at ``target``.

    The old table is moved to ``retired`` (nothing is deleted), then the staged one to
    ``target``. Both moves are renames, which are cheap on HDFS and local disks. A
    reader sees the old table or the new one, never files of both; between the two
    renames the folder is briefly absent. If the second move fails, the old table is moved
    back before the error is raised. Staged and target must lie on one file system, which is
    checked before anything moves.
    """
    fs, target_path, jvm = _hadoop_fs(spark, target)
    staged_path = jvm.org.apache.hadoop.fs.Path(staged)
    retired_path = jvm.org.apache.hadoop.fs.Path(retired)
    ensure_same_storage(spark, staged, target, retired)
    had_table = fs.exists(target_path)
    if had_table:
        fs.mkdirs(retired_path.getParent())
        if not fs.rename(target_path, retired_path):
            raise OSError(f"could not move {target} aside to {retired}")
    else:
        fs.mkdirs(target_path.getParent())
    try:
        moved = fs.rename(staged_path, target_path)
    except Exception:
        if had_table:
            fs.rename(retired_path, target_path)
        raise
    if not moved:
        if had_table:
            fs.rename(retired_path, target_path)
        raise OSError(f"could not move {staged} into {target}")


def move_aside(spark: SparkSession, path: str, folders: Iterable[str], retired: str) -> None:
    """Move those of ``folders`` that exist below ``path`` to the same place below ``retired``."""
    fs, _, jvm = _hadoop_fs(spark, path)
    for folder in folders:
        old, new = (jvm.org.apache.hadoop.fs.Path(f"{top.rstrip('/')}/{folder}") for top in (path, retired))
        if fs.exists(old):
            fs.mkdirs(new.getParent())
            if not fs.rename(old, new):
                raise OSError(f"could not move {old} aside to {new}")


def read_back(spark: SparkSession, path: str, schema=None, format: str = "parquet") -> DataFrame:
    """Read a written table, with partition discovery; pass ``schema`` for exact types."""
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
