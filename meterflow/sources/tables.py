"""Declared schemas of the input tables and a reader bound to one data folder.

Inputs are Parquet tables named ``<folder>/<table>.parquet``. Reading with a
declared schema keeps types stable across deliveries and lets Catalyst prune
columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampNTZType(),
)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "utility_profiles": _schema(
        ("utility", S), ("width", I), ("ldc_code", I), ("end_offset", I), ("in_menu", B), ("output_root", S)
    ),
    "feed_routes": _schema(("utility", S), ("feed", S), ("folder", S), ("folder_rank", I), ("prefix_len", I)),
    "feed_files": _schema(
        ("file_id", L),
        ("folder", S),
        ("file_name", S),
        ("modification_time", TS),
        ("size_bytes", L),
        ("sheets", T.ArrayType(S, True)),
    ),
    "usage_raw": _schema(
        ("file_id", L),
        ("row_no", L),
        ("utility", S),
        ("account_raw", S),
        ("from_raw", S),
        ("to_raw", S),
        ("projected_usage", D),
        ("total_usage", D),
        ("ldc", S),
        ("acct_no", S),
        ("meter_no", S),
        ("rate_code", S),
        ("read_note", S),
        ("read_code", S),
        ("multiplier", D),
        ("start_read", D),
        ("end_read", D),
        ("demand_kw", D),
        ("power_factor", D),
    ),
    "responses": _schema(
        ("file_id", L), ("row_no", L), ("utility", S), ("account_raw", S), ("description", S), ("reason", S)
    ),
    "submissions": _schema(
        ("row_no", L), ("utility", S), ("account_raw", S), ("day_raw", S), ("rfp_raw", S), ("broker_raw", S)
    ),
    "cap_snapshots": _schema(
        ("file_name", S),
        ("modification_time", TS),
        ("utility", S),
        ("row_idx", L),
        ("account_raw", S),
        ("date_raw", S),
        ("cap_tag", D),
        ("trans_tag", D),
    ),
    "report_ledger": _schema(
        ("utility", S), ("quarter", S), ("rfp_name", S), ("missing", L), ("written_at", TS), ("report_path", S)
    ),
}

# Usage columns carried through to the 867 Data sheet of a report.
USAGE_PASS_THROUGH = [
    "ldc",
    "acct_no",
    "meter_no",
    "rate_code",
    "read_note",
    "read_code",
    "multiplier",
    "start_read",
    "end_read",
    "demand_kw",
    "power_factor",
]

# Sheet a readable workbook of each feed must contain.
FEED_SHEETS = {"867": "HU867_Export", "814": "R814_Export"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Inputs:
    """The input tables of one data folder, read lazily and once per object."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def profiles(self) -> DataFrame:
        return self.table("utility_profiles")

    @property
    def routes(self) -> DataFrame:
        return self.table("feed_routes")

    @property
    def files(self) -> DataFrame:
        return self.table("feed_files")

    @property
    def usage(self) -> DataFrame:
        return self.table("usage_raw")

    @property
    def responses(self) -> DataFrame:
        return self.table("responses")

    @property
    def submissions(self) -> DataFrame:
        return self.table("submissions")

    @property
    def snapshots(self) -> DataFrame:
        return self.table("cap_snapshots")

    @property
    def ledger(self) -> DataFrame:
        return self.table("report_ledger")
