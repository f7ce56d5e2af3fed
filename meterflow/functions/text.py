"""Column expressions for account numbers, deal names and free text.

Every function returns a Spark ``Column`` built from JVM-side built-ins, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that break file names and mail subjects in deal names. Each one is
# replaced by a single space; backslash is deliberately not among them.
RFP_NAME_BREAKERS = "#,@/?:;"

# White space trimmed from sheet text: every Unicode White_Space character plus
# the ASCII file, group, record and unit separators, which spreadsheets also
# treat as blanks.
_WS = r"[\s\x1c-\x1f]"
_TRIM_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def normalize_account(account: Column, width: Column) -> Column:
    """'E' + account left-padded with '0' to ``width``; longer text is never cut.

    Spreadsheets drop leading zeros, so ``123`` and ``0000000123`` become the
    same id. Null stays null, and spaces are kept as characters.
    """
    return F.concat(F.lit("E"), F.lpad(account, F.greatest(width, F.length(account)), "0"))


def sanitize_rfp_name(name: Column) -> Column:
    """Replace each of ``# , @ / ? : ;`` by one space; the length never changes."""
    return F.translate(name, RFP_NAME_BREAKERS, " " * len(RFP_NAME_BREAKERS))


def strip_text(text: Column) -> Column:
    """Trim Unicode white space at both ends; inner white space stays."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def clean_rfp_name(name: Column) -> Column:
    """Deal name as reports and the ledger use it: sanitized, then trimmed."""
    return strip_text(sanitize_rfp_name(name))
