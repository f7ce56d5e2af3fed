"""Cleaning of the submission sheet and the 867 and 814 feeds.

Sheet order matters for the submission sheet (blanks mean "as above") and
file order matters for the feeds (the first copy of a reading wins). Both are
explicit columns here: ``row_no`` for the sheet, and folder rank, name date,
file name and row number for the feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.dates import file_name_date, parse_date
from meterflow.functions.text import clean_rfp_name, normalize_account, strip_text

UTILITY = "utility"

# Sheet rows per fill block. Forward fill runs one window per utility and block,
# so no task ever holds more than this many rows of one utility's sheet.
FILL_BLOCK_ROWS = 1 << 20

# Tasks that the rows of one account are dealt to when feed rows are looked up by account.
ACCOUNT_SHARES = 8

_MAX_INT = 2**31 - 1
_LAST_DAY = "9999-12-31"


def profile_columns(profiles: DataFrame, *cols: str) -> DataFrame:
    """The profile table narrowed to ``utility`` and ``cols``, hinted for broadcast.

    The profile has one row per configured utility, a fixed handful, so
    broadcasting it never grows with the data.
    """
    return F.broadcast(profiles.select(UTILITY, *cols))


# --- submissions ---------------------------------------------------------------------------


def project_columns(submissions: DataFrame) -> DataFrame:
    """The four sheet columns the jobs use, under engine names; nothing cleaned."""
    return submissions.select(
        "row_no",
        UTILITY,
        "account_raw",
        "day_raw",
        F.col("rfp_raw").alias("rfp_name"),
        F.col("broker_raw").alias("broker"),
    )


def drop_null_keys(submissions: DataFrame) -> DataFrame:
    """Rows with an account; done before any fill so dropped rows leave nothing behind."""
    return submissions.where(F.col("account_raw").isNotNull())


def forward_fill(
    df: DataFrame,
    cols: list[str],
    partition: str = UTILITY,
    order: str = "row_no",
    block_rows: int = FILL_BLOCK_ROWS,
) -> DataFrame:
    """Replace nulls in each of ``cols`` by the nearest earlier non-null value of the partition.

    Distributed in two passes so that one partition key never lands in one task:
    rows are cut into blocks of ``block_rows`` consecutive ``order`` values; a
    small per-block summary carries the last value of each earlier block, and a
    window bounded to the block fills the rest.
    """
    blk = "_fill_block"
    df = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_rows)))
    # Last non-null value of every block.
    block_last = df.groupBy(partition, blk).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols]
    )
    before = Window.partitionBy(partition).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = block_last.select(
        partition, blk, *[F.last(c, ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols]
    )
    within = Window.partitionBy(partition, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    filled = df.join(carry, [partition, blk], "left")
    return filled.select(
        *[
            F.coalesce(F.last(c, ignorenulls=True).over(within), F.col(f"_carry_{c}")).alias(c)
            if c in cols
            else F.col(c)
            for c in df.columns
            if c != blk
        ]
    )


def fill_raw_cells(submissions: DataFrame) -> DataFrame:
    """Rows with an account, with blank day, deal and broker text filled from above."""
    return forward_fill(drop_null_keys(submissions), ["day_raw", "rfp_raw", "broker_raw"])


def fill_submission_days(submissions: DataFrame) -> DataFrame:
    """``row_no, utility, day_submitted``: parsed days, unparseable ones taken from above."""
    parsed = drop_null_keys(submissions).select("row_no", UTILITY, parse_date(F.col("day_raw")).alias("day_submitted"))
    return forward_fill(parsed, ["day_submitted"])


def clean_cells(submissions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every sheet row with an account, its cells cleaned; blanks stay null.

    Columns: row_no, utility, account, day_submitted, rfp_name, broker.
    """
    return drop_null_keys(submissions).join(profile_columns(profiles, "width"), UTILITY, "left").select(
        "row_no",
        UTILITY,
        normalize_account(strip_text(F.col("account_raw")), F.col("width")).alias("account"),
        parse_date(F.col("day_raw")).alias("day_submitted"),
        clean_rfp_name(F.col("rfp_raw")).alias("rfp_name"),
        strip_text(F.col("broker_raw")).alias("broker"),
    )


def clean_submissions(submissions: DataFrame, profiles: DataFrame) -> DataFrame:
    """The whole sheet cleaned and filled, without a lookback; columns as in ``clean_cells``."""
    return forward_fill(clean_cells(submissions, profiles), ["day_submitted", "rfp_name", "broker"])


def latest_submission_day(dated: DataFrame) -> DataFrame:
    """``utility, max_day``: the latest filled submission day of each utility."""
    return dated.groupBy(UTILITY).agg(F.max("day_submitted").alias("max_day"))


def lookback_filter(dated: DataFrame, lookback_days: int) -> DataFrame:
    """Rows dated within ``lookback_days`` of their utility's latest day, boundary included.

    The anchor is the sheet's own latest day, so rerunning later keeps the
    same window. The per-utility maximum is one row per utility.
    """
    anchor = latest_submission_day(dated)
    return (
        dated.join(F.broadcast(anchor), UTILITY)
        .where(F.col("day_submitted") >= F.date_sub(F.col("max_day"), lookback_days))
        .drop("max_day")
    )


def prepare_submissions(submissions: DataFrame, profiles: DataFrame, lookback_days: int) -> DataFrame:
    """Cleaned, filled submission rows inside each utility's lookback window."""
    return lookback_filter(clean_submissions(submissions, profiles), lookback_days)


def distinct_rfps(prepared: DataFrame) -> DataFrame:
    """``utility, rfp_name, first_row_no``: deals in first-seen order."""
    return (
        prepared.where(F.col("rfp_name").isNotNull())
        .groupBy(UTILITY, "rfp_name")
        .agg(F.min("row_no").alias("first_row_no"))
    )


# --- feed file order -------------------------------------------------------------------------


def feed_file_order(files: DataFrame, routes: DataFrame, feed: str) -> DataFrame:
    """Per (utility, file_id) of a feed's folders: the order attributes of the file.

    ``folder_rank`` is the smallest rank among the utility's routes of ``feed``
    naming the file's folder; ``name_date`` is the date in the file name. The
    route table is a fixed configuration, so it is broadcast.
    """
    feed_routes = F.broadcast(
        routes.where(F.col("feed") == feed).groupBy(UTILITY, "folder").agg(F.min("folder_rank").alias("folder_rank"))
    )
    return files.select("file_id", "folder", "file_name").join(feed_routes, "folder").select(
        UTILITY,
        "file_id",
        "folder_rank",
        file_name_date(F.col("file_name")).alias("name_date"),
        "file_name",
    )


def file_order_key(*extra: Column) -> Column:
    """Struct that sorts rows in file order; nulls sort after every real value."""
    return F.struct(
        F.coalesce(F.col("folder_rank"), F.lit(_MAX_INT)).alias("o_rank"),
        F.coalesce(F.col("name_date"), F.lit(_LAST_DAY).cast("date")).alias("o_date"),
        F.col("file_name").alias("o_name"),
        F.col("row_no").alias("o_row"),
        F.col("file_id").alias("o_file"),
        *extra,
    )


def with_file_order(rows: DataFrame, order: DataFrame) -> DataFrame:
    """Feed rows with the order attributes of their file (left join; unknown files sort last)."""
    return rows.join(order, [UTILITY, "file_id"], "left")


# --- usage (867) -----------------------------------------------------------------------------


def usage_qty(usage: DataFrame) -> Column:
    """One quantity per row: projected usage, else total usage."""
    return F.coalesce(F.col("projected_usage"), F.col("total_usage"))


def harmonize_usage(usage: DataFrame, profiles: DataFrame) -> DataFrame:
    """Both 867 layouts as one: ``qty`` and an LDC code on every row, decided per row."""
    return usage.join(profile_columns(profiles, "ldc_code"), UTILITY, "left").select(
        UTILITY,
        "file_id",
        "row_no",
        usage_qty(usage).alias("qty"),
        F.coalesce(F.col("ldc"), F.col("ldc_code").cast("string")).alias("ldc"),
    )


READING_PERIOD = ["account_raw", "from_raw", "to_raw"]
READING_KEY = [*READING_PERIOD, "qty"]
# What the rows of ``readings_by_account`` are spread by, besides the utility; equal for copies of a reading.
SPREAD = ["_account", "_share"]


def dedupe_usage(
    usage: DataFrame, order: DataFrame, payload: list[str] | None = None, tasks: int | None = None
) -> DataFrame:
    """First copy of every raw reading per utility, in file order, with the copy count.

    Readings are equal when account, dates and quantity text are equal (nulls
    equal). One aggregation; the minimum of an ordered struct picks the first copy,
    so a group never has to fit into memory. Given a number of ``tasks``, rows are
    spread over them first; otherwise copies are combined before the shuffle. Rows from
    ``readings_by_account`` are spread already and are grouped where they are.
    """
    payload = payload or []
    keyed = with_file_order(usage.withColumn("qty", usage_qty(usage)), order)
    if tasks:
        keyed = keyed.repartition(tasks, UTILITY, *READING_PERIOD)
    first = F.min(file_order_key(*[F.col(c) for c in payload])).alias("_first")
    spread = [c for c in SPREAD if c in usage.columns]
    grouped = keyed.groupBy(UTILITY, *spread, *READING_KEY).agg(first, F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        UTILITY,
        F.col("_first.o_file").alias("file_id"),
        F.col("_first.o_row").alias("row_no"),
        *READING_KEY,
        "copies",
        *[F.col(f"_first.{c}").alias(c) for c in payload],
    )


def rows_of_accounts(
    usage: DataFrame, profiles: DataFrame, accounts: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Raw feed rows whose padded account is among ``accounts``.

    Copies of a reading share their account text, so filtering before
    ``dedupe_usage`` keeps the same readings and spares the rest the shuffle.
    Only the accounts are held in memory. Every account is listed once per share, so that
    the rows of a very large one are dealt to several tasks.
    """
    wanted = accounts.where(F.col("account").isNotNull()).select(UTILITY, F.col("account").alias("_account")).distinct()
    shares = wanted.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(ACCOUNT_SHARES - 1))))
    key = [UTILITY, "_account", "_share"]
    padded = (
        usage.join(profile_columns(profiles, "width"), UTILITY, "left")
        .withColumn("_account", normalize_account(F.col("account_raw"), F.col("width")))
        .withColumn("_share", F.pmod(F.xxhash64("file_id", "row_no"), F.lit(ACCOUNT_SHARES)).cast("int"))
        .where(F.col("_account").isNotNull())
    )
    if tasks:
        padded = padded.repartition(tasks, *key)
    return padded.join(shares.hint("shuffle_hash"), key, "left_semi").select(*usage.columns)


def readings_by_account(
    usage: DataFrame, profiles: DataFrame, accounts: DataFrame, tasks: int, large: DataFrame
) -> DataFrame:
    """Like ``rows_of_accounts``, spread over ``tasks`` so that ``dedupe_usage`` needs no further shuffle.

    ``large`` names accounts with too many rows for one task and the number of ``buckets`` for each. Their rows
    are dealt by billing period, which keeps the copies of a reading together.
    """
    key = [UTILITY, *SPREAD]
    buckets = F.broadcast(large.select(UTILITY, F.col("account").alias("_account"), "buckets"))
    wanted = accounts.where(F.col("account").isNotNull()).select(UTILITY, F.col("account").alias("_account")).distinct()
    shares = wanted.join(buckets, key[:2], "left").select(
        *key[:2], F.explode(F.sequence(F.lit(0), F.coalesce("buckets", F.lit(1)) - 1)).alias("_share")
    )
    share = F.coalesce(F.pmod(F.xxhash64("from_raw", "to_raw"), F.col("buckets")), F.lit(0)).cast("int")
    padded = (
        usage.join(profile_columns(profiles, "width"), UTILITY, "left")
        .withColumn("_account", normalize_account(F.col("account_raw"), F.col("width")))
        .where(F.col("_account").isNotNull())
        .join(buckets, key[:2], "left")
        .withColumn("_share", share)
    )
    # With fewer tasks than this setting Spark would shuffle the rows again for the join.
    tasks = max(tasks, int(usage.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Every share is listed once, so this join adds no rows. A semi join would be done before the rows are spread.
    return padded.repartition(tasks, *key).join(shares.hint("shuffle_hash"), key).select(*usage.columns, *SPREAD)


def type_readings(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pad accounts, parse period dates and default the LDC code of raw readings.

    Columns beyond the reading key and ``ldc`` (pass-through report columns)
    are kept after ``meter_no``.
    """
    prof = profile_columns(profiles, "width", "ldc_code")
    fixed = {UTILITY, "file_id", "row_no", "account_raw", "from_raw", "to_raw", "qty", "ldc", "meter_no", "copies"}
    extra = [c for c in readings.columns if c not in fixed]
    return readings.join(prof, UTILITY, "left").select(
        UTILITY,
        "file_id",
        "row_no",
        normalize_account(F.col("account_raw"), F.col("width")).alias("account"),
        parse_date(F.col("from_raw")).alias("from_date"),
        parse_date(F.col("to_raw")).alias("to_date"),
        "qty",
        F.coalesce(F.col("ldc"), F.col("ldc_code").cast("string")).alias("ldc"),
        "meter_no",
        *extra,
    )


def prepare_usage(usage: DataFrame, files: DataFrame, routes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct readings per utility with padded account, parsed dates, qty and LDC code."""
    order = feed_file_order(files, routes, "867")
    first = dedupe_usage(usage, order, payload=["ldc", "meter_no"])
    return type_readings(first, profiles)


# --- responses (814) ---------------------------------------------------------------------------


def prepare_responses(responses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every response row with a padded (untrimmed) account."""
    return responses.join(profile_columns(profiles, "width"), UTILITY, "left").select(
        UTILITY,
        "file_id",
        "row_no",
        normalize_account(F.col("account_raw"), F.col("width")).alias("account"),
        "description",
        "reason",
    )


def first_per_key(prepared: DataFrame, order: DataFrame) -> DataFrame:
    """The first response of every (utility, account) in file order.

    An aggregation rather than a window, so an account with very many
    responses is combined map-side instead of sorted in one task.
    """
    keyed = with_file_order(prepared.where(F.col("account").isNotNull()), order)
    first = keyed.groupBy(UTILITY, "account").agg(
        F.min(file_order_key(F.col("description"), F.col("reason"))).alias("_first")
    )
    return first.select(
        UTILITY,
        "account",
        F.col("_first.o_file").alias("file_id"),
        F.col("_first.o_row").alias("row_no"),
        F.col("_first.description").alias("description"),
        F.col("_first.reason").alias("reason"),
    )


def utility_profile_lookup(profiles: DataFrame, *frames: DataFrame) -> DataFrame:
    """Width, LDC code and end offset for every utility found in ``frames``."""
    found = None
    for f in frames:
        u = f.select(UTILITY).distinct()
        found = u if found is None else found.union(u)
    return found.distinct().join(profile_columns(profiles, "width", "ldc_code", "end_offset"), UTILITY, "left")
