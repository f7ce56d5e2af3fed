"""The scheduled pull: discover, clean, join, summarise, decide, write, log and notify.

A run is a sequence of idempotent stages over one state folder:

1. ``quarantine`` - route-matching files that cannot be read are recorded and
   left out; the rest of their feed is still read.
2. ``plan`` - decisions per deal, frozen under ``runs/<run_id>/plan`` so a
   resumed run acts on the same decisions.
3. ``reports`` - the five report tables of every deal marked ``write``, the
   workbooks (atomic rename) and last the manifest. Each attempt writes its rows to
   a folder of its own, clustered by report, and the manifest names the attempt that
   holds a report, so what a stopped attempt left behind is never read.
4. ``ledger`` - issued reports merged into the ledger on (utility, quarter,
   rfp_name, missing), with their write time.
5. ``outbox`` - one message per issued report, merged on the same key.

Stopping between or inside stages and starting again finishes the same run and
issues every due report exactly once. A run that finished is never reopened: the
next one decides afresh, and the ledger keeps it from issuing a report twice.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote, urlparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators import status as st
from meterflow.operators.prepare import UTILITY
from meterflow.operators.sheets import SHEET_ORDER, in_file_order, numbered_sheet_rows, stacked_sheet_rows
from meterflow.operators.skew import key_counts
from meterflow.plans.context import DEFAULT_LOOKBACK_DAYS, RunContext
from meterflow.session import ship_package
from meterflow.sources import store
from meterflow.sources.tables import USAGE_PASS_THROUGH
from meterflow.sources.workbook import workbook_bytes, write_atomically

STAGES = ("quarantine", "plan", "reports", "ledger", "outbox")
DEAL = [UTILITY, "rfp_name"]
LEDGER_KEY = [UTILITY, "quarter", "rfp_name", "missing"]

PLAN_COLUMNS = [UTILITY, "rfp_name", "quarter", "missing", "decision", "folder", "file_name"]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField(UTILITY, T.StringType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("rfp_name", T.StringType()),
        T.StructField("missing", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("report_path", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)

# Sheets of a deal report in workbook order, with the columns each shows.
SHEETS = {
    "Acct_Data": ["account", "rfp_name", "status", "description", "reason"],
    "867 Data": ["account", "from_date", "to_date", "qty", *USAGE_PASS_THROUGH, "rfp_name", "broker"],
    "cal_summary": ["rfp_name", "account", *[f"m{i:02d}" for i in range(1, 13)]],
    "tab_summary": ["rfp_name", "account"],
    "ts_data": ["rfp_name", "account", "month_end", "attr_days_sum", "month_days", "prorated_use"],
}
# Rows of a sheet that one workbook file takes; larger deals are continued in further files.
PART_ROWS = 100_000
COUNT_COLUMNS = ["acct_rows", "usage_rows", "cal_rows", "tab_rows", "ts_rows"]
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField(UTILITY, T.StringType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("rfp_name", T.StringType()),
        T.StructField("missing", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("report_id", T.LongType()),
        *[T.StructField(c, T.LongType()) for c in COUNT_COLUMNS],
        T.StructField("workbook_paths", T.ArrayType(T.StringType())),
        T.StructField("attempt", T.StringType()),
    ]
)


def local_path(uri: str) -> str | None:
    """The file-system path of ``uri`` (plain path or ``file:`` URI); None for other schemes.

    Workbooks go to other schemes through their URI.
    """
    parsed = urlparse(uri)
    if parsed.scheme == "":
        return uri
    if parsed.scheme == "file":
        return unquote(parsed.path)
    return None


def report_id():
    """Stable id of one issued report: a hash of utility, quarter, deal and missing count.

    Names the workbook files, so deal names of any text never become file names.
    """
    return F.xxhash64(F.col(UTILITY), F.col("quarter"), F.col("rfp_name"), F.col("missing"))


TABLE_NAMES = {
    "Acct_Data": "acct_data",
    "867 Data": "usage_data",
    "cal_summary": "cal_summary",
    "tab_summary": "tab_summary",
    "ts_data": "ts_data",
}


class PullRun:
    """One pull over ``root`` writing into ``state_dir``.

    ``utilities=None`` runs every menu utility; a list runs just those, in or
    out of the menu, exactly as if they were the only ones. A run ``after`` another that
    failed acts on the decisions which that one had stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        state_dir: str,
        lookback_days: int = DEFAULT_LOOKBACK_DAYS,
        as_of: dt.date | str | None = None,
        utilities: list[str] | None = None,
        run_id: str | None = None,
        part_rows: int = PART_ROWS,
        after: PullRun | None = None,
    ):
        self.spark = spark
        self.state = state_dir.rstrip("/")
        self.ctx = RunContext(
            spark,
            root,
            lookback_days=lookback_days,
            as_of=as_of,
            utilities=utilities,
            menu_only=utilities is None,
            windowed=True,
        )
        scope = "all" if utilities is None else "+".join(sorted(utilities))
        self.run_id = run_id or self.open_run(f"{self.ctx.as_of.isoformat()}_L{lookback_days}_{scope}")
        self.part_rows = part_rows
        self.after = after
        self._frozen = False

    def open_run(self, name: str) -> str:
        """The id of the run called ``name`` that has not finished yet, or a new one."""
        number = 1
        while store.exists(self.spark, self.run_path(f"{name}_{number}", "finished")):
            number += 1
        return f"{name}_{number}"

    def finish(self) -> None:
        """Mark the run finished, so that the next one decides afresh."""
        done = self.spark.range(1).select(F.lit(self.run_id).alias("run_id"), F.current_timestamp().alias("finished_at"))
        done.write.mode("overwrite").parquet(self.run_path(self.run_id, "finished"))

    def freeze_inputs(self) -> None:
        """Write the run's shared intermediate tables once and read them back.

        Readings, prepared submissions, status, first answers and monthly sums
        feed the plan and all five report tables; materialising them cuts the
        lineage, so each later stage starts from stored tables instead of
        recomputing the de-duplication and joins, and a resumed run sees the
        same intermediates.
        """
        if self._frozen:
            return
        ctx = self.ctx
        base = self.run_path(self.run_id)
        ctx.prepared_subs = store.write_once(ctx.prepared_subs, f"{base}/submissions")
        ctx.deal_readings = store.write_once(ctx.deal_readings, f"{base}/readings")
        # Exact readings per account from the stored table: a two-column read, no second pass over the feed.
        ctx.account_counts = key_counts(ctx.deal_readings, [UTILITY, "account"])
        ctx.status = store.write_once(ctx.status, f"{base}/status")
        ctx.first_responses = store.write_once(ctx.first_responses, f"{base}/first_responses")
        ctx.monthly = store.write_once(ctx.monthly, f"{base}/monthly")
        self._frozen = True

    # --- paths -----------------------------------------------------------------------------

    def path(self, *parts: str) -> str:
        return "/".join([self.state, *parts])

    def run_path(self, run_id: str, *parts: str) -> str:
        return self.path("runs", quote(run_id, safe=""), *parts)

    @property
    def plan_path(self) -> str:
        return self.run_path(self.run_id, "plan")

    # --- stages ----------------------------------------------------------------------------

    def quarantine(self) -> DataFrame:
        """Record this run's unreadable feed files in the error table."""
        bad = (
            self.ctx.discovered.where(~F.col("readable"))
            .join(self.ctx.inputs.files.select("file_id", "sheets"), "file_id")
            .select(
                UTILITY,
                "feed",
                "file_id",
                "file_name",
                F.when(F.size("sheets") == 0, F.lit("unreadable")).otherwise(F.lit("missing_sheet")).alias("problem"),
                F.lit(self.run_id).alias("run_id"),
            )
        )
        return store.append_new(bad, self.path("quarantine"), [UTILITY, "feed", "file_id"])

    def issued(self) -> DataFrame:
        return store.read_or_empty(self.spark, self.path("ledger"), LEDGER_SCHEMA)

    def plan(self) -> DataFrame:
        """Frozen decisions of the run (computed once per run id)."""
        if store.exists(self.spark, self.plan_path):
            return self.spark.read.parquet(self.plan_path)
        if self.after and store.exists(self.spark, self.after.plan_path):
            return store.write_once(self.ctx.scoped(self.spark.read.parquet(self.after.plan_path)), self.plan_path)
        self.freeze_inputs()
        decisions = self.ctx.named_decisions(self.issued()).select(*PLAN_COLUMNS)
        return store.write_once(decisions, self.plan_path)

    def to_write(self) -> DataFrame:
        return self.plan().where(F.col("decision") == st.WRITE)

    def report_tables(self, deals: DataFrame) -> dict[str, DataFrame]:
        """The five sheets of the given deals as long tables keyed by deal."""
        self.freeze_inputs()
        return self.sheets(self.ctx, deals.select(*DEAL, "quarter", "missing"))

    def sheets(self, ctx: RunContext, keys: DataFrame) -> dict[str, DataFrame]:
        """The rows of ``ctx`` for each sheet of the deals in ``keys``, with the columns of ``keys``."""
        sheet_row = ctx.prepared_subs.groupBy(UTILITY, "account").agg(F.min("row_no").alias("sheet_row"))
        return {
            "Acct_Data": ctx.acct_data.join(sheet_row, [UTILITY, "account"], "left").join(keys, DEAL),
            "867 Data": in_file_order(ctx.joined, ctx.usage_order).join(keys, DEAL),
            "cal_summary": ctx.pivot.join(keys, DEAL),
            "tab_summary": ctx.monthly.select(*DEAL, "account", "month_end", "prorated_use").join(keys, DEAL),
            "ts_data": ctx.complete.join(keys, DEAL),
        }

    def manifest(self) -> DataFrame:
        return store.read_or_empty(self.spark, self.path("reports", "manifest"), MANIFEST_SCHEMA)

    def report_rows(self, sheet: str) -> DataFrame:
        """The rows of one sheet of all issued reports, with the columns of ``LEDGER_KEY``, ``report_id`` and ``attempt``."""
        rows = self.spark.read.parquet(self.path("reports", TABLE_NAMES[sheet]))
        return rows.join(self.manifest().select("report_id", "attempt"), ["report_id", "attempt"], "left_semi")

    def reports(self) -> DataFrame:
        """Write report tables and workbooks of deals marked write and not reported yet.

        Returns the manifest of every deal the plan marks write.
        """
        deals = self.to_write()
        pending = deals.join(self.manifest(), LEDGER_KEY, "left_anti").select(*LEDGER_KEY, "folder", "file_name")
        attempt = uuid.uuid4().hex
        stored = {}
        for sheet, df in self.report_tables(pending).items():
            path = self.path("reports", TABLE_NAMES[sheet], f"attempt={attempt}")
            # Files of a good size whatever the number of reports; a large report spans several.
            clustered = df.withColumn("report_id", report_id()).hint("rebalance", "report_id").sortWithinPartitions("report_id")
            clustered.write.parquet(path)
            stored[sheet] = self.spark.read.schema(clustered.schema).parquet(path)
        counts = pending.withColumn("report_id", report_id())
        for sheet, column in zip(SHEETS, COUNT_COLUMNS, strict=True):
            rows = F.count_distinct("account") if sheet == "tab_summary" else F.count(F.lit(1))
            counts = counts.join(stored[sheet].groupBy("report_id").agg(rows.alias(column)), "report_id", "left")
        counts = counts.na.fill(0, COUNT_COLUMNS).checkpoint()
        manifest = counts.join(self.write_workbooks(stored, counts), "report_id", "left")
        # One file, so that all reports of the attempt are there at once.
        committed = manifest.withColumn("attempt", F.lit(attempt)).select(*MANIFEST_SCHEMA.fieldNames())
        committed.coalesce(1).write.mode("append").parquet(self.path("reports", "manifest"))
        return self.manifest().join(deals.select(*LEDGER_KEY), LEDGER_KEY, "left_semi")

    def write_workbooks(self, stored: dict[str, DataFrame], reports: DataFrame) -> DataFrame:
        """Write every report's workbook files; returns the paths per ``report_id``.

        Each file holds the five sheets, with at most ``part_rows`` rows of each. Rows are
        sorted by file, sheet and place, and encoded as they come, so a task never holds a whole file's rows.
        Only the rows of reports that take several files are numbered, over range partitions.
        """
        tab = stored["tab_summary"].withColumn("month_end", F.col("month_end").cast("string"))
        months = tab.groupBy("report_id").agg(F.array_sort(F.collect_set("month_end")).alias("months"))
        use = F.map_from_entries(F.collect_list(F.struct("month_end", "prorated_use"))).alias("use")
        sheets = {
            sheet: df.withColumn("payload", F.to_json(F.struct(*SHEETS[sheet], *(["use"] if sheet == "tab_summary" else []))))
            for sheet, df in (stored | {"tab_summary": tab.groupBy("report_id", "rfp_name", "account").agg(use)}).items()
        }
        longest = F.greatest(*COUNT_COLUMNS)
        last_part = (F.ceil(longest / self.part_rows) - 1).cast("int")
        # Every file begins with a row of its own that says what all of its rows share.
        heads = reports.where(longest > 0).join(months, "report_id", "left").select(
            "report_id", F.explode(F.sequence(F.lit(0), last_part)).alias("part"), F.to_json(F.struct("folder", "months")).alias("payload"),
        )
        # Few, as each has more than ``part_rows`` rows.
        several = reports.where(longest > self.part_rows).select("report_id")
        if several.isEmpty():
            rows = stacked_sheet_rows(sheets, ["report_id"]).withColumn("part", F.lit(0))
        else:
            one, more = ({s: df.join(F.broadcast(several), "report_id", how) for s, df in sheets.items()} for how in ("left_anti", "left_semi"))
            part = F.floor((F.col("row_order") - 1) / self.part_rows).cast("int")
            numbered = numbered_sheet_rows(more, ["report_id"]).withColumn("part", part).drop("row_order")
            rows = stacked_sheet_rows(one, ["report_id"]).withColumn("part", F.lit(0)).unionByName(numbered)
        number = F.coalesce(F.array_position(F.array(*map(F.lit, SHEETS)), F.col("sheet")), F.lit(0)).cast("int")
        placed = rows.unionByName(heads, allowMissingColumns=True).withColumn("sheet", number)
        files = placed.repartition("report_id", "part").sortWithinPartitions("report_id", "part", "sheet", *SHEET_ORDER)
        root = local_path(self.path("workbooks")) or self.path("workbooks")

        def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return _encode_files(frames, root)

        ship_package()
        written = files.select("report_id", "part", "sheet", "payload").mapInPandas(encode, "report_id long, workbook_path string")
        return written.groupBy("report_id").agg(F.array_sort(F.collect_list("workbook_path")).alias("workbook_paths"))

    def ledger(self) -> DataFrame:
        """Merge issued reports into the ledger; returns the rows added now."""
        rows = self.to_write().select(
            *LEDGER_KEY,
            F.current_timestamp().alias("written_at"),
            F.concat(F.col("folder"), F.lit("/"), F.col("file_name")).alias("report_path"),
            F.lit(self.run_id).alias("run_id"),
        )
        return store.append_new(rows, self.path("ledger"), LEDGER_KEY)

    def outbox(self) -> DataFrame:
        """Queue a message for every issued report that has none yet; returns the messages added now."""
        files = self.manifest().select(*LEDGER_KEY, "workbook_paths")
        rows = self.issued().join(files, LEDGER_KEY, "left").select(
            *LEDGER_KEY,
            F.concat(F.col(UTILITY), F.lit("--"), F.col("rfp_name")).alias("subject"),
            F.col("rfp_name").alias("body"),
            F.col("report_path").alias("attachment"),
            "workbook_paths",
            F.current_timestamp().alias("queued_at"),
            "run_id",
        )
        return store.append_new(rows, self.path("outbox"), LEDGER_KEY)

    def run(self, stages: tuple[str, ...] = STAGES) -> DataFrame:
        """Run the given stages in order and return the frozen plan; the last stage finishes the run."""
        for stage in STAGES:
            if stage in stages:
                getattr(self, stage)()
        if STAGES[-1] in stages:
            self.finish()
        return self.plan()


def _file_sheets(rows: Iterator[tuple], months: list[str]) -> Iterator[tuple[str, list[str], Iterator[list]]]:
    """The sheets of one file, from its rows in order; the cells of a row are read when it is written."""
    waiting = next(rows, None)

    def cells(number: int, cols: list[str], shown: list[str]) -> Iterator[list]:
        nonlocal waiting
        while waiting is not None and waiting[2] == number:
            record = json.loads(waiting[3])
            yield [*map(record.get, cols), *(record["use"].get(m) for m in shown)]
            waiting = next(rows, None)

    for number, (sheet, cols) in enumerate(SHEETS.items(), 1):
        shown = months if sheet == "tab_summary" else []
        yield sheet, [*cols, *shown], cells(number, cols, shown)


def _encode_files(frames: Iterator[pd.DataFrame], root: str) -> Iterator[pd.DataFrame]:
    """Build and write workbook files from JSON rows sorted by file and sheet, each file's common values first."""
    rows = (row for f in frames for row in zip(f["report_id"], f["part"], f["sheet"], f["payload"], strict=True))
    written = []
    for (report, part), of_file in groupby(rows, itemgetter(0, 1)):
        head = json.loads(next(of_file)[3])
        path = "/".join([root, head["folder"].strip("/"), f"{report}-{part + 1:05d}.xlsx"])
        write_atomically(path, workbook_bytes([*_file_sheets(of_file, head.get("months") or [])]))
        written.append((report, path))
    yield pd.DataFrame(written, columns=["report_id", "workbook_path"])


def pull_decisions(run: PullRun) -> DataFrame:
    """The run's rows in the pull_all_utilities layout."""
    return run.plan().select(*PLAN_COLUMNS)

