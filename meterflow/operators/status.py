"""Account status, responses, missing counts and report decisions.

An account is "Back" when the utility has sent any reading for it. A deal's
report is named by the number of its accounts still missing and is reissued
within a quarter only for a missing count not issued yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.dates import date_key, parse_date, quarter_label
from meterflow.functions.text import normalize_account
from meterflow.operators.prepare import UTILITY, profile_columns

KEY = [UTILITY, "account"]
BACK, NOT_BACK = "Back", "Not Back"
WRITE, EXISTS, WAITING = "write", "exists", "not_back"


def padded_accounts(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct (utility, account) of raw feed rows, padded as readings are.

    Raw account text is de-duplicated first (map-side), so padding runs once
    per distinct raw id.
    """
    raw = rows.where(F.col("account_raw").isNotNull()).select(UTILITY, "account_raw").distinct()
    return (
        raw.join(profile_columns(profiles, "width"), UTILITY, "left")
        .select(UTILITY, normalize_account(F.col("account_raw"), F.col("width")).alias("account"))
        .distinct()
    )


def account_status(prepared_subs: DataFrame, accounts_with_usage: DataFrame) -> DataFrame:
    """One row per submitted (utility, account): the deal of its first sheet row and Back / Not Back."""
    first = prepared_subs.groupBy(UTILITY, "account").agg(
        F.min(F.struct(F.col("row_no"), F.col("rfp_name"))).alias("_first")
    )
    seen = accounts_with_usage.select(*KEY).withColumn("_back", F.lit(True))
    return first.join(seen, KEY, "left").select(
        UTILITY,
        "account",
        F.col("_first.rfp_name").alias("rfp_name"),
        F.when(F.col("_back"), F.lit(BACK)).otherwise(F.lit(NOT_BACK)).alias("status"),
    )


def attach_responses(status: DataFrame, first_responses: DataFrame) -> DataFrame:
    """Status rows with the account's first 814 description and reason (nulls when none)."""
    answers = first_responses.select(*KEY, "description", "reason")
    return status.join(answers, KEY, "left").select(
        UTILITY, "account", "rfp_name", "status", "description", "reason"
    )


def missing_account_count(rfps: DataFrame, status: DataFrame) -> DataFrame:
    """Per deal: accounts listed under it that are still Not Back (0 when none)."""
    missing = (
        status.where(F.col("status") == NOT_BACK)
        .groupBy(UTILITY, "rfp_name")
        .agg(F.count(F.lit(1)).alias("missing"))
    )
    return rfps.select(UTILITY, "rfp_name").join(missing, [UTILITY, "rfp_name"], "left").select(
        UTILITY, "rfp_name", F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("missing")
    )


def deals_with_usage(prepared_subs: DataFrame, status: DataFrame) -> DataFrame:
    """Deals that list at least one account with usage, whichever deal its status is shown under."""
    back = status.where(F.col("status") == BACK).select(*KEY)
    return prepared_subs.where(F.col("rfp_name").isNotNull()).join(back, KEY, "left_semi").select(UTILITY, "rfp_name").distinct()


def report_decisions(missing: DataFrame, with_usage: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """Per deal: ``not_back`` unless it is in ``with_usage``, ``exists`` when already issued, else ``write``.

    Issued means a ledger row of the same quarter and deal whose missing count
    is 0 (the complete report) or equals the current count.
    """
    quarter = quarter_label(F.lit(as_of).cast("date"))
    with_q = missing.withColumn("quarter", quarter)
    has_usage = with_usage.select(UTILITY, "rfp_name").withColumn("_has_usage", F.lit(True))
    issued = (
        ledger.select(UTILITY, "quarter", "rfp_name", F.col("missing").alias("_issued_missing"))
        .join(with_q.select(UTILITY, "quarter", "rfp_name", "missing"), [UTILITY, "quarter", "rfp_name"])
        .where((F.col("_issued_missing") == 0) | (F.col("_issued_missing") == F.col("missing")))
        .select(UTILITY, "rfp_name")
        .distinct()
        .withColumn("_issued", F.lit(True))
    )
    return (
        with_q.join(has_usage, [UTILITY, "rfp_name"], "left")
        .join(issued, [UTILITY, "rfp_name"], "left")
        .select(
            UTILITY,
            "rfp_name",
            "quarter",
            "missing",
            F.when(F.col("_has_usage").isNull(), F.lit(WAITING))
            .when(F.col("_issued"), F.lit(EXISTS))
            .otherwise(F.lit(WRITE))
            .alias("decision"),
        )
    )


def report_name(decisions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Folder ``<output_root>/<quarter>`` and file name of each deal's report."""
    file_name = (
        F.when(F.col("missing") == 0, F.concat(F.col("rfp_name"), F.lit(".xlsx")))
        .otherwise(F.concat(F.col("rfp_name"), F.lit(" - ("), F.col("missing").cast("string"), F.lit(").xlsx")))
    )
    return decisions.join(profile_columns(profiles, "output_root"), UTILITY, "left").select(
        *decisions.columns,
        F.concat(F.col("output_root"), F.lit("/"), F.col("quarter")).alias("folder"),
        file_name.alias("file_name"),
    )


def shared_accounts(prepared_subs: DataFrame) -> DataFrame:
    """Accounts under two or more deals: the deal status lists and the deal usage is credited to."""
    named = prepared_subs.where(F.col("rfp_name").isNotNull())
    return (
        named.groupBy(UTILITY, "account")
        .agg(
            F.count_distinct("rfp_name").alias("deals"),
            F.min(F.struct("row_no", "rfp_name")).alias("_first"),
            F.min("rfp_name").alias("usage_rfp"),
        )
        .where(F.col("deals") >= 2)
        .select(UTILITY, "account", "deals", F.col("_first.rfp_name").alias("status_rfp"), "usage_rfp")
    )


def rfp_status_summary(
    decisions: DataFrame, status: DataFrame, readings: DataFrame, complete: DataFrame
) -> DataFrame:
    """One line per deal: accounts, back, not back, readings, complete months, missing, decision."""
    deal = [UTILITY, "rfp_name"]
    st = status.groupBy(*deal).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("status") == BACK).alias("back"),
        F.count_if(F.col("status") == NOT_BACK).alias("not_back"),
    )
    cm = complete.groupBy(*deal).agg(F.count(F.lit(1)).alias("complete_months"))
    out = decisions.join(st, deal, "left").join(readings, deal, "left").join(cm, deal, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        UTILITY,
        "rfp_name",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["accounts", "back", "not_back", "readings", "complete_months"]],
        "missing",
        "decision",
    )


def latest_file(snapshots: DataFrame) -> DataFrame:
    """Newest snapshot file per utility; ties on modification time go to the smallest name."""
    files = snapshots.select(UTILITY, "file_name", "modification_time").distinct()
    best = files.groupBy(UTILITY).agg(
        F.max(F.struct(F.col("modification_time"), F.col("file_name"))).alias("_t"),
    )
    newest = files.join(
        best.select(UTILITY, F.col("_t.modification_time").alias("modification_time")), [UTILITY, "modification_time"]
    )
    return newest.groupBy(UTILITY, "modification_time").agg(F.min("file_name").alias("file_name")).select(
        UTILITY, "file_name", "modification_time"
    )


def read_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of each utility's newest snapshot, with the date rewritten as ``yyyyMMdd``.

    The chosen-file table has one row per utility, so it is broadcast.
    """
    chosen = F.broadcast(latest_file(snapshots))
    return snapshots.join(chosen, [UTILITY, "file_name", "modification_time"]).select(
        UTILITY,
        "file_name",
        "row_idx",
        "account_raw",
        date_key(parse_date(F.col("date_raw"))).alias("date_key"),
        "cap_tag",
        "trans_tag",
    )


def cap_tags_for_submissions(status: DataFrame, snapshot_rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Status rows with the tags of the account's first row in the newest snapshot."""
    tagged = (
        snapshot_rows.join(profile_columns(profiles, "width"), UTILITY, "left")
        .withColumn("account", normalize_account(F.col("account_raw"), F.col("width")))
        .where(F.col("account").isNotNull())
        .groupBy(*KEY)
        .agg(F.min(F.struct("row_idx", "cap_tag", "trans_tag", "date_key")).alias("_t"))
    )
    return status.join(tagged, KEY, "left").select(
        UTILITY,
        "account",
        "rfp_name",
        F.col("_t.cap_tag").alias("cap_tag"),
        F.col("_t.trans_tag").alias("trans_tag"),
        F.col("_t.date_key").alias("date_key"),
    )
