"""Table maintenance: file reports, compaction, date clustering and vacuum.

The inputs are a file inventory (one row per file: path, table_name, partition,
size_bytes, date statistics, modified_at, removed_at, live) or a table folder. Files
whose names start with '_' or '.' (commit markers, checksums) are never data.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators import sinks
from quayside.functions.rows import row_fingerprint
from quayside.operators.ranking import GROUP_SIZE, RANK, rank_within_groups, running_sum_within_groups
from quayside.operators.transform import as_instant, quoted
from quayside.session import work_path, written
from quayside.sources.files import list_files
from quayside.sources.paths import is_data_file_name, last_segment, relative_to
from quayside.sources.storage import delete_below

DEFAULT_RETAIN_HOURS = 168
SMALL_FILE_BYTES = 128 * 1024 * 1024
TABLE_PARTITION = ["table_name", "partition"]


def _is_data(path_col: str = "path"):
    return is_data_file_name(last_segment(F.col(path_col)))


def small_file_report(files: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Per table partition with a live data file: live and small file counts and bytes."""
    live = files.where(F.col("live") & _is_data())
    small = F.col("size_bytes") < F.lit(small_bytes)
    return (live.groupBy(*TABLE_PARTITION).agg(
        F.count(F.lit(1)).alias("live_files"),
        F.sum("size_bytes").cast("long").alias("live_bytes"),
        F.count_if(small).alias("small_files"),
        F.coalesce(F.sum(F.when(small, F.col("size_bytes"))), F.lit(0)).cast("long").alias("small_bytes_total"))
        .withColumn("needs_compaction", F.col("small_files") >= F.lit(2)))


def clustering_overlap(files: DataFrame) -> DataFrame:
    """Per table partition: files with date ranges, overlapping pairs, files without ranges.

    Two closed ranges overlap when the later start is at or before the earlier end. Put
    all starts and ends of one partition on one line, a start before an end at the same
    instant; the pairs are then the sum over ends of (starts up to that end) minus
    n(n+1)/2. The starts up to each end are a running count along the line
    (:func:`running_sum_within_groups`), so no pair is formed and a partition holding
    most files is still spread over many tasks.
    """
    live = files.where(F.col("live") & _is_data())
    ranged = F.col("min_date").isNotNull() & F.col("max_date").isNotNull()
    counts = live.groupBy(*TABLE_PARTITION).agg(
        F.count_if(ranged).alias("files"), F.count_if(~ranged).alias("unknown_files"))
    with_range = live.where(ranged)
    events = (with_range.select(*TABLE_PARTITION, "path", F.col("min_date").alias("t"), F.lit(0).alias("is_end"))
              .unionByName(with_range.select(*TABLE_PARTITION, "path", F.col("max_date").alias("t"),
                                             F.lit(1).alias("is_end"))))
    order = [F.col("t").asc(), F.col("is_end").asc(), F.col("path").asc()]
    counted = running_sum_within_groups(events, TABLE_PARTITION, order, F.lit(1) - F.col("is_end"), "starts")
    pairs = counted.where(F.col("is_end") == F.lit(1)).groupBy(*TABLE_PARTITION).agg(
        F.sum("starts").cast("long").alias("start_sum"), F.count(F.lit(1)).alias("n"))
    overlap = (F.col("start_sum") - F.col("n") * (F.col("n") + 1) / 2).cast("long")
    return (counts.join(pairs, TABLE_PARTITION, "left")
            .select(*TABLE_PARTITION, F.col("files").cast("long").alias("files"),
                    F.coalesce(overlap, F.lit(0)).cast("long").alias("overlapping_pairs"),
                    F.col("unknown_files").cast("long").alias("unknown_files")))


def storage_by_table(files: DataFrame) -> DataFrame:
    """Per table: files and bytes that are live, removed (superseded) or orphaned."""
    live = F.col("live")
    removed = ~live & F.col("removed_at").isNotNull()
    orphan = ~live & F.col("removed_at").isNull()
    aggs = []
    for name, cond in (("live", live), ("removed", removed), ("orphan", orphan)):
        aggs += [F.count_if(cond).alias(f"{name}_files"),
                 F.coalesce(F.sum(F.when(cond, F.col("size_bytes"))), F.lit(0)).cast("long").alias(f"{name}_bytes")]
    return files.groupBy("table_name").agg(*aggs)


def _cutoff(as_of: datetime | str, retain_hours: float) -> datetime:
    return as_instant(as_of) - timedelta(hours=retain_hours)


def expires(as_of: datetime | str, retain_hours: float = DEFAULT_RETAIN_HOURS):
    """Condition: a non-live data file whose removal (or write) is strictly before the cutoff."""
    since = F.coalesce(F.col("removed_at"), F.col("modified_at"))
    return ~F.col("live") & _is_data() & (since < F.lit(_cutoff(as_of, retain_hours)))


def reclaimable_bytes(files: DataFrame, as_of: datetime | str,
                      retain_hours: float = DEFAULT_RETAIN_HOURS) -> DataFrame:
    """Per table: files and bytes a vacuum at ``as_of`` would remove (0 when none)."""
    cond = expires(as_of, retain_hours)
    return files.groupBy("table_name").agg(
        F.count_if(cond).alias("files"),
        F.coalesce(F.sum(F.when(cond, F.col("size_bytes"))), F.lit(0)).cast("long").alias("bytes"))


def expired_files(files: DataFrame, as_of: datetime | str, retain_hours: float = DEFAULT_RETAIN_HOURS,
                  keep: Iterable[str] = ()) -> DataFrame:
    """The files a vacuum at ``as_of`` removes, with the instant they stopped being needed.

    Live files never expire. A table with no live file at all is refused: its rows are
    left out, since an inventory without live files usually means a broken listing.
    """
    tables_with_live = files.groupBy("table_name").agg(F.bool_or("live").alias("has_live")) \
        .where(F.col("has_live")).select("table_name")
    expired = files.where(expires(as_of, retain_hours))
    return (expired.join(tables_with_live, "table_name", "left_semi")
            .select("path", "table_name", "size_bytes",
                    F.coalesce(F.col("removed_at"), F.col("modified_at")).alias("expired_since"), *keep))


def vacuum(files: DataFrame, root: str | Column, as_of: datetime | str,
           retain_hours: float = DEFAULT_RETAIN_HOURS, dry_run: bool = True) -> DataFrame:
    """Find, and unless ``dry_run`` delete, the expired files of the tables in ``files``.

    ``root`` is the folder of the table, or a column over ``files`` that gives each table's own
    folder, so one run can clean many tables. Paths are absolute or relative to that folder, and a
    listed file outside it is never touched. The list of expired files is checkpointed before
    anything is deleted, so the returned rows stay the same after deletion and a retried task
    deletes nothing new. Deletion runs in Spark tasks.
    """
    folder = root if isinstance(root, Column) else F.lit(root)
    plan = expired_files(files.withColumn("_root", folder), as_of, retain_hours, keep=("_root",))
    if dry_run:
        return plan.drop("_root")
    plan = plan.checkpoint()
    plan.select("_root", "path").foreachPartition(delete_below)
    return plan.drop("_root")


def compaction_bin_packing(files: DataFrame, target_bytes: int = SMALL_FILE_BYTES,
                           small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Assign each partition's small live data files to rewrite bins of about ``target_bytes``.

    Files are taken smallest first and cut into consecutive runs whose sizes add up to
    about the target (next-fit over a running sum, computed in one balanced pass by
    :func:`running_sum_within_groups`). Only bins of two or more files are worth a
    rewrite. One row per file: its bin number and the bin's file count and bytes.
    """
    small = files.where(F.col("live") & _is_data() & (F.col("size_bytes") < F.lit(small_bytes)))
    order = [F.col("size_bytes").asc(), F.col("path").asc()]
    running = running_sum_within_groups(small, TABLE_PARTITION, order, F.col("size_bytes"))
    binned = running.withColumn(
        "bin", F.floor((F.col("_running") - F.col("size_bytes")) / F.lit(target_bytes)).cast("int"))
    per_bin = binned.groupBy(*TABLE_PARTITION, "bin").agg(
        F.count(F.lit(1)).alias("bin_files"), F.sum("size_bytes").cast("long").alias("bin_bytes"))
    return (binned.join(per_bin, TABLE_PARTITION + ["bin"])
            .select(*TABLE_PARTITION, "bin", "path", "size_bytes", "bin_files", "bin_bytes")
            .withColumn("worth_rewrite", F.col("bin_files") >= F.lit(2)))


def rewrite_partitions(df: DataFrame, path: str, by: Iterable[str], sort_by: Iterable[str] = (),
                       max_rows_per_file: int | None = None) -> None:
    """Write ``df`` partitioned by ``by``, each file sorted by ``sort_by``.

    Without ``max_rows_per_file`` each partition value becomes one file, written by one
    task. With it, rows get their exact rank inside their partition
    (:func:`rank_within_groups`, balanced even when one partition holds most rows), rank
    blocks of ``max_rows_per_file`` become file numbers, and files are spread over tasks
    by (partition, file number): a partition of n rows becomes ceil(n / max) files that
    follow one another in sort order.
    """
    by, sort_by = list(by), list(sort_by)
    sort_keys = [quoted(c).asc_nulls_first() for c in sort_by]
    keys = [quoted(c).asc_nulls_first() for c in by] + sort_keys
    writer_options = {}
    if max_rows_per_file:
        ranked = rank_within_groups(df, by, sort_keys + [row_fingerprint(df).asc()])
        file_no = F.floor((F.col(RANK) - F.lit(1)) / F.lit(int(max_rows_per_file))).alias("_file_no")
        numbered = ranked.select(*[quoted(c) for c in df.columns], file_no)
        laid_out = (numbered.repartition(*[quoted(c) for c in by], F.col("_file_no"))
                    .sortWithinPartitions(*[quoted(c).asc_nulls_first() for c in by], "_file_no", *sort_keys)
                    .drop("_file_no"))
        writer_options["maxRecordsPerFile"] = str(int(max_rows_per_file))
    else:
        laid_out = df.repartition(*[quoted(c) for c in by]).sortWithinPartitions(*keys)
    writer = laid_out.write.mode("overwrite").partitionBy(*by).format("parquet").options(**writer_options)
    with sinks.microsecond_timestamps(df.sparkSession):
        writer.save(path)


def _matching(left: DataFrame, right: DataFrame, keys: Iterable[str]) -> DataFrame:
    """``left`` with the other columns of ``right``, which has one row per value of ``keys``, null included."""
    keys = list(keys)
    named = right.select(*[quoted(c).alias(f"_r_{i}") for i, c in enumerate(keys)], *[c for c in right.columns if c not in keys])
    same = reduce(lambda a, b: a & b, [quoted(c).eqNullSafe(F.col(f"_r_{i}")) for i, c in enumerate(keys)])
    return left.join(named, same).drop(*[f"_r_{i}" for i in range(len(keys))])


def _write_slots(slotted: DataFrame, slots: int, path: str, by: list[str], sort_by: list[str], columns: list[str]) -> None:
    """Write each ``_slot`` as one file, by a task of its own, in order of ``sort_by``."""
    laid_out = (slotted.repartitionById(max(1, slots), F.col("_slot").cast("int"))
                .sortWithinPartitions(*[quoted(c).asc_nulls_first() for c in by + sort_by]).select(*map(quoted, columns)))
    with sinks.microsecond_timestamps(slotted.sparkSession):
        laid_out.write.mode("overwrite").partitionBy(*by).parquet(path)


def write_clustered(df: DataFrame, path: str, by: Iterable[str] = sinks.PARTITION_COLUMNS, col: str = "date",
                    files_per_partition: int = 4) -> None:
    """Write ``df`` with ``files_per_partition`` files in each partition, each a range of ``col``.

    A quantile sketch of ``col`` per partition, from a scan of those columns only, gives every
    partition its own split points, so a hot day is written by as many tasks as a quiet one and
    its files are just larger. Rows of a value that fills whole ranges are dealt over them by a
    hash, as are rows without a value; else ranges don't overlap.
    """
    by, n = list(by), files_per_partition
    shares = [i / n for i in range(1, n)] or [0.5]
    splits = df.groupBy(*map(quoted, by)).agg(F.percentile_approx(quoted(col), shares, 10_000).alias("_splits"))
    numbered = splits.withColumn("_first", (F.row_number().over(Window.orderBy(*map(quoted, by))) - 1) * n)
    numbered = written(numbered, "split-points")
    below = F.size(F.filter("_splits", lambda s: s < quoted(col)))
    equal = F.size(F.filter("_splits", lambda s: s == quoted(col)))
    dealt = F.pmod(row_fingerprint(df), F.when(quoted(col).isNull(), n).otherwise(F.greatest(equal, F.lit(1))))
    place = F.least(F.when(quoted(col).isNull(), 0).otherwise(below) + dealt, F.lit(n - 1))
    _write_slots(_matching(df, numbered, by).withColumn("_slot", F.col("_first") + place), numbered.count() * n,
                 path, by, [col], df.columns)


def _limits(table: DataFrame, by: list[str], target_rows: int) -> DataFrame:
    """Rows per file for each partition: ``target_rows``, or more where the partition would else get
    more files than it has, or as many although several of them are small."""
    files = table.groupBy(*map(quoted, by), F.col("_metadata.file_path").alias("_file")).agg(F.count(F.lit(1)).alias("n"))
    held = files.groupBy(*map(quoted, by)).agg(
        F.sum("n").alias("n"), (F.count(F.lit(1)) - (F.count_if(F.col("n") < target_rows) > 1).cast("int")).alias("files"))
    return held.select(*map(quoted, by), F.greatest(F.lit(target_rows), F.ceil(F.col("n") / F.col("files"))).cast("long").alias("_limit"))


def rewrite_clustered(table: DataFrame, path: str, by: list[str], col: str, target_rows: int) -> None:
    """Write a table's rows as files of about ``target_rows``, each a range of ``col``.

    Rows are cut into blocks by their exact rank in the partition. A value of ``col`` that crosses
    into the next block goes there whole, so file ranges are disjoint; only a value
    with more rows than a block spans files.
    """
    ranked = rank_within_groups(table, by, [quoted(col).asc_nulls_first(), row_fingerprint(table).asc()]).drop(GROUP_SIZE)
    ranked = _matching(ranked, written(_limits(table, by, target_rows), "file-limits"), by)
    ranked = ranked.withColumn("_block", F.floor((F.col(RANK) - 1) / F.col("_limit")))
    starts = ranked.where((F.col(RANK) - 1) % F.col("_limit") == 0).select(*map(quoted, by), "_block", quoted(col).alias("_start"))
    of_partition = Window.partitionBy(*map(quoted, by)).orderBy("_block")
    blocks = written(starts.select("*", F.lead(F.struct("_start")).over(of_partition).alias("_next"),
                                   (F.row_number().over(Window.orderBy(*map(quoted, by), "_block")) - 1).alias("_slot")), "file-starts")
    crosses = F.col("_next").isNotNull() & quoted(col).eqNullSafe(F.col("_next._start")) & ~quoted(col).eqNullSafe(F.col("_start"))
    slotted = _matching(ranked, blocks, [*by, "_block"]).withColumn("_slot", F.col("_slot") + crosses.cast("int"))
    _write_slots(slotted, blocks.count(), path, by, [col], table.columns)


def partition_key(by: Iterable[str]):
    """The partition folder path Spark writes for a row, e.g. ``year=2024/month=1/day=5``."""
    parts = []
    for c in by:
        value = F.coalesce(quoted(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
        parts.append(F.concat(F.lit(f"{c}="), value))
    return F.concat_ws("/", *parts)


def fragmented_partitions(spark: SparkSession, path: str, min_files: int = 2) -> list[str]:
    """Partition folders of the table at ``path`` holding ``min_files`` data files or more.

    The listing runs in Spark tasks; only the folder names, one per partition, reach
    the Spark driver.
    """
    listing = list_files(spark, path)
    folder = F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1)
    counts = listing.groupBy(folder.alias("folder")).agg(F.count(F.lit(1)).alias("files"))
    return [r.folder for r in counts.where(F.col("files") >= F.lit(min_files)).select("folder").collect()]


def rows_for_file_size(spark: SparkSession, path: str, target_file_bytes: int, schema=None) -> int:
    """Rows per file that give files of about ``target_file_bytes``, from the table's
    current bytes per row (file sizes from a listing, rows from a count)."""
    size = list_files(spark, path).agg(F.sum("size_bytes")).first()[0] or 0
    rows = sinks.read_back(spark, path, schema).count()
    if not size or not rows:
        return 1
    return max(1, int(target_file_bytes * rows / size))


def optimize_table(spark: SparkSession, path: str, by: Iterable[str] = sinks.PARTITION_COLUMNS,
                   sort_by: Iterable[str] = (), max_rows_per_file: int | None = None,
                   schema=None, only_fragmented: bool = False,
                   target_file_bytes: int | None = None, cluster_by: str | None = None) -> DataFrame:
    """Compact the table at ``path`` in place.

    No file gets more than ``max_rows_per_file`` rows. With ``cluster_by`` files are disjoint
    ranges of that column instead, the number is a target, and no partition gets more files than
    it had (see :func:`rewrite_clustered`).

    The new layout is written to a staging folder in the shared checkpoint folder and
    then swapped in with renames, so a failed rewrite leaves the table as it was. The
    old files are moved aside, not deleted, for a later vacuum.

    By default the whole table is rewritten and swapped at once: a reader sees the old
    table or the new one, never files of both. With ``only_fragmented`` only partitions
    holding several files are read, rewritten and swapped, one partition folder at a
    time, which costs work in proportion to the fragmented part of the table; a reader
    then never sees old and new files of one partition together, but may see some
    partitions already rewritten and others not yet.

    ``target_file_bytes`` turns into a row limit per file from the table's measured
    bytes per row, so files come out near that size and a large partition is written by
    many tasks instead of one.
    """
    by = list(by)
    if target_file_bytes and not max_rows_per_file:
        max_rows_per_file = rows_for_file_size(spark, path, target_file_bytes, schema)
    table = sinks.read_back(spark, path, schema)
    schema = table.schema
    if only_fragmented:
        folders = fragmented_partitions(spark, path)
        if not folders:
            return table
        table = table.where(partition_key(by).isin(folders))
    staged = work_path(spark, "optimize-staged")
    retired = work_path(spark, "optimize-retired")
    if cluster_by and max_rows_per_file:
        rewrite_clustered(table, staged, by, cluster_by, int(max_rows_per_file))
    else:
        rewrite_partitions(table, staged, by, [cluster_by] if cluster_by else sort_by, max_rows_per_file)
    if only_fragmented:
        for folder in folders:
            sinks.swap_in(spark, f"{staged}/{folder}", f"{path.rstrip('/')}/{folder}", f"{retired}/{folder}")
    else:
        sinks.swap_in(spark, staged, path, retired)
    return sinks.read_back(spark, path, schema)


def compact_files(spark: SparkSession, path: str, by: Iterable[str] = sinks.PARTITION_COLUMNS,
                  max_rows_per_file: int | None = None, schema=None, only_fragmented: bool = False,
                  target_file_bytes: int | None = None, sort_by: Iterable[str] = ("date",)) -> DataFrame:
    """Rewrite each partition's files as one file, or files of at most ``max_rows_per_file``
    rows (or about ``target_file_bytes`` bytes), in order of the columns of ``sort_by`` that
    the table has, so readers can still skip files by them."""
    kept = [c for c in sort_by if c in sinks.read_back(spark, path, schema).columns]
    return optimize_table(spark, path, by, kept, max_rows_per_file, schema, only_fragmented, target_file_bytes)


def optimize_zorder(spark: SparkSession, path: str, by: Iterable[str] = sinks.PARTITION_COLUMNS,
                    col: str = "date", target_rows: int | None = None, schema=None,
                    only_fragmented: bool = False, target_file_bytes: int | None = None) -> DataFrame:
    """Compact and cluster by ``col``: each file sorted, file ranges disjoint in a partition."""
    return optimize_table(spark, path, by, (), target_rows, schema, only_fragmented, target_file_bytes, cluster_by=col)


def table_file_inventory(spark: SparkSession, root: str, table_name: str, date_col: str = "date",
                         schema=None) -> DataFrame:
    """The file inventory of a plain Parquet table folder, in the shape the reports take.

    One row per file below ``root`` (files and folders whose names start with '_' or
    '.' left out): path relative to ``root``, table name, partition folder, size, rows and
    the [min, max] of ``date_col`` inside the file, modification time, and ``live`` =
    the current table reads it. Without a transaction log nothing is ever superseded,
    so ``removed_at`` is null; files the reader skips (markers, empty or stray files)
    are not live. Statistics come from one scan of the date column, grouped by file.
    """
    listing = list_files(spark, root)
    table = sinks.read_back(spark, root, schema)
    stats = (table.select(relative_to(root, F.col("_metadata.file_path")).alias("path"), F.col(date_col))
             .groupBy("path").agg(F.count(F.lit(1)).alias("num_rows"), F.min(date_col).alias("min_date"),
                                  F.max(date_col).alias("max_date")))
    folder = F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1)
    joined = listing.join(stats, "path", "left")
    return joined.select(
        "path", F.lit(table_name).alias("table_name"), folder.alias("partition"), "size_bytes",
        F.col("num_rows").cast("long"), "min_date", "max_date", "modified_at",
        F.lit(None).cast("timestamp").alias("removed_at"), F.col("num_rows").isNotNull().alias("live"))
