"""Postal-code files: one code per non-blank line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.text import remove_whitespace, strip


def read_postal_codes(postal_lines: DataFrame) -> DataFrame:
    """list_id, line_no, code: each non-blank line stripped; a byte-order mark on line 1 is dropped.

    Repeated deliveries of the same (list_id, line_no) count once.
    """
    line = F.when(F.col("line_no") == 1, F.regexp_replace("line", r"^\x{feff}", "")).otherwise(F.col("line"))
    return (
        postal_lines.dropDuplicates(["list_id", "line_no"])
        .select("list_id", "line_no", strip(line).alias("code"))
        .where(F.col("code") != "")
    )


def empty_postal_lists(postal_lines: DataFrame) -> DataFrame:
    """list_id of every file that holds no code, with the reason reported for it."""
    codes = read_postal_codes(postal_lines).select("list_id").distinct()
    return (
        postal_lines.select("list_id")
        .distinct()
        .join(codes, "list_id", "left_anti")
        .select("list_id", F.lit("no_postal_codes").alias("reason"))
    )


def normalise_postal_codes(codes: DataFrame) -> DataFrame:
    """list_id, code: distinct codes with every white-space character removed; empty ones dropped."""
    return (
        codes.select("list_id", remove_whitespace(F.col("code")).alias("code"))
        .where(F.col("code") != "")
        .distinct()
    )
