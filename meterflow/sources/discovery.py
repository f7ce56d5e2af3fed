"""Finding a run's feed files and stacking their rows.

A feed file belongs to a route (utility, feed, folder) when it lies in the
route's folder and its name is ``<prefix_len characters><yyyyMMdd><6
characters>.xlsx``. One file can feed several utilities. The route table is a
fixed configuration of a few dozen rows and is broadcast; the file listing and
the feed rows are joined by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.dates import date_key, file_name_date
from meterflow.operators.ordering import number_rows
from meterflow.operators.prepare import UTILITY
from meterflow.sources.tables import FEED_SHEETS

FEEDS = ("867", "814")


def feed_sheet(feed_col="feed"):
    """Name of the sheet a readable workbook of the feed holds."""
    expr = None
    for feed, sheet in FEED_SHEETS.items():
        expr = (F.when if expr is None else expr.when)(F.col(feed_col) == feed, F.lit(sheet))
    return expr


def pull_dates(latest: DataFrame, lookback_days: int, as_of) -> DataFrame:
    """``utility, day, date_key``: from ``max_day - lookback`` through ``as_of + 1`` day.

    No rows for a utility whose start is after the end.
    """
    start = F.date_sub(F.col("max_day"), lookback_days)
    end = F.date_add(F.lit(as_of).cast("date"), 1)
    days = (
        latest.where(F.col("max_day").isNotNull())
        .where(start <= end)
        .select(UTILITY, F.explode(F.sequence(start, end)).alias("day"))
    )
    return days.select(UTILITY, "day", date_key(F.col("day")).alias("date_key"))


def match_routes(files: DataFrame, routes: DataFrame) -> DataFrame:
    """Files whose folder and name length fit a route: one row per route row and file."""
    return (
        files.join(F.broadcast(routes), "folder")
        .where(F.length("file_name") == F.col("prefix_len") + 19)
        .where(F.col("file_name").endswith(".xlsx"))
        .withColumn("name_date", file_name_date(F.col("file_name")))
        .withColumn("readable", F.array_contains(F.col("sheets"), feed_sheet()))
    )


def discover_files(files: DataFrame, routes: DataFrame, window: DataFrame) -> DataFrame:
    """Files of each utility and feed whose name date lies in the run's pull window.

    One row per (utility, feed, file_id), with the smallest matching folder rank.
    The window has one row per utility and day, a size set by the lookback.
    """
    matched = match_routes(files, routes).join(
        F.broadcast(window.select(UTILITY, F.col("day").alias("name_date"))), [UTILITY, "name_date"]
    )
    return matched.groupBy(UTILITY, "feed", "file_id").agg(
        F.first("file_name").alias("file_name"),
        F.min("folder_rank").alias("folder_rank"),
        F.first("name_date").alias("name_date"),
        F.first("readable").alias("readable"),
    ).select(UTILITY, "feed", "file_id", "file_name", "folder_rank", "name_date", "readable")


def union_file_lists(discovered: DataFrame) -> DataFrame:
    """Discovered files numbered per (utility, feed): first folder by date, then second folder."""
    files = discovered.select(UTILITY, "feed", "file_id", "folder_rank", "name_date", "file_name")
    return number_rows(files, [UTILITY, "feed"], ["folder_rank", "name_date", "file_name", "file_id"], "file_seq")


def quarantine_bad_files(files: DataFrame, routes: DataFrame) -> DataFrame:
    """Route-matching files that cannot be read as their feed: ``unreadable`` or ``missing_sheet``."""
    bad = match_routes(files, routes).where(~F.col("readable"))
    return (
        bad.select(
            UTILITY,
            "feed",
            "file_id",
            "file_name",
            F.when(F.size("sheets") == 0, F.lit("unreadable")).otherwise(F.lit("missing_sheet")).alias("problem"),
        )
        .dropDuplicates([UTILITY, "feed", "file_id"])
    )


def rows_per_file(rows: DataFrame) -> DataFrame:
    """``utility, file_id, rows``: delivered rows per utility and file (map-side combined)."""
    return rows.groupBy(UTILITY, "file_id").agg(F.count(F.lit(1)).alias("rows"))


def feed_health(files: DataFrame, routes: DataFrame, usage: DataFrame, responses: DataFrame) -> DataFrame:
    """Per utility, feed and name date: files found, readable files and delivered rows."""
    matched = (
        match_routes(files, routes)
        .where(F.col("name_date").isNotNull())
        .select(UTILITY, "feed", "file_id", "name_date", "readable")
        .distinct()
    )
    counts = rows_per_file(usage).withColumn("feed", F.lit("867")).unionByName(
        rows_per_file(responses).withColumn("feed", F.lit("814"))
    )
    joined = matched.join(counts, [UTILITY, "feed", "file_id"], "left")
    return joined.groupBy(UTILITY, "feed", "name_date").agg(
        F.count_distinct("file_id").alias("files"),
        F.count_distinct(F.when(F.col("readable"), F.col("file_id"))).alias("readable_files"),
        F.coalesce(F.sum(F.when(F.col("readable"), F.col("rows"))), F.lit(0)).cast("bigint").alias("rows"),
    )


def readable_rows(rows: DataFrame, discovered: DataFrame, feed: str) -> DataFrame:
    """Feed rows whose (utility, file_id) the run discovered as readable for ``feed``."""
    keep = discovered.where((F.col("feed") == feed) & F.col("readable")).select(UTILITY, "file_id")
    return rows.join(keep, [UTILITY, "file_id"], "left_semi")


def optional_feed(
    profiles: DataFrame, discovered: DataFrame, usage: DataFrame, responses: DataFrame
) -> DataFrame:
    """Per utility and feed: files found, readable files and rows, zeros where the feed is absent."""
    grid = profiles.select(UTILITY, F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed"))
    found = discovered.groupBy(UTILITY, "feed").agg(
        F.count(F.lit(1)).alias("files_found"), F.count_if(F.col("readable")).alias("files_readable")
    )
    rows = (
        rows_per_file(readable_rows(usage, discovered, "867"))
        .withColumn("feed", F.lit("867"))
        .unionByName(rows_per_file(readable_rows(responses, discovered, "814")).withColumn("feed", F.lit("814")))
        .groupBy(UTILITY, "feed")
        .agg(F.sum("rows").alias("rows"))
    )
    zero = F.lit(0).cast("bigint")
    return grid.join(found, [UTILITY, "feed"], "left").join(rows, [UTILITY, "feed"], "left").select(
        UTILITY,
        "feed",
        F.coalesce("files_found", zero).alias("files_found"),
        F.coalesce("files_readable", zero).alias("files_readable"),
        F.coalesce("rows", zero).cast("bigint").alias("rows"),
    )


UNION_FEED_COLUMNS = [
    UTILITY,
    "file_id",
    "row_no",
    "account_raw",
    "from_raw",
    "to_raw",
    "projected_usage",
    "total_usage",
    "ldc",
    "acct_no",
]


def union_feeds(usage: DataFrame, discovered: DataFrame) -> DataFrame:
    """867 rows of every readable discovered file, both layouts in one table; repeats stay."""
    return readable_rows(usage, discovered, "867").select(*UNION_FEED_COLUMNS)


def read_feed_workbooks(usage: DataFrame, responses: DataFrame, file_list: DataFrame) -> DataFrame:
    """Rows of the discovered workbooks of both feeds with their file and row positions.

    One table for both feeds, stacked by column name; columns a feed lacks are
    null. ``file_seq`` is the file's position in the run's ordered file list.
    """
    readable = file_list.select(UTILITY, "feed", "file_id", "file_seq")
    u = usage.withColumn("feed", F.lit("867")).join(readable, [UTILITY, "feed", "file_id"])
    r = responses.withColumn("feed", F.lit("814")).join(readable, [UTILITY, "feed", "file_id"])
    return u.unionByName(r, allowMissingColumns=True)
