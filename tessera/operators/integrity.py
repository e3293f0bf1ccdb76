"""Integrity checks of planning tables: ranges, NOT NULL, keys, references; and text helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_violations(table: DataFrame, name: str, column: str, lo: float, hi: float) -> DataFrame:
    """Rows whose ``column`` lies outside [lo, hi]; NULL passes, as in a CHECK constraint."""
    bad = (F.col(column) < lo) | (F.col(column) > hi)
    return table.filter(bad).select(F.lit(name).alias("table"), "row_id", F.lit("range").alias("rule"))


def not_null_violations(table: DataFrame, name: str, column: str) -> DataFrame:
    return table.filter(F.col(column).isNull()).select(F.lit(name).alias("table"), "row_id",
                                                       F.lit("not_null").alias("rule"))


def unique_violations(table: DataFrame, name: str, key: list[str]) -> DataFrame:
    """Every row of a key that occurs more than once among rows with no NULL key part."""
    full = table
    for k in key:
        full = full.filter(F.col(k).isNotNull())
    dup = full.groupBy(*key).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).drop("_n")
    return full.join(dup, key, "left_semi").select(F.lit(name).alias("table"), "row_id",
                                                   F.lit("unique").alias("rule"))


def orphan_rows(child: DataFrame, name: str, parent: DataFrame, keys: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """Child rows with non-null keys and no parent row with the same keys, with the columns named in ``carry``."""
    c = child
    for k in keys:
        c = c.filter(F.col(k).isNotNull())
    return c.join(parent.select(*keys).distinct(), keys, "left_anti").select(
        F.lit(name).alias("table"), "row_id", *keys, *carry
    )


def citations(table: DataFrame, column: str = "reference", sep: str = "; ") -> DataFrame:
    """Distinct citations of a separated reference column, with the number of rows naming each."""
    import re

    pieces = table.filter(F.col(column).isNotNull()).select(
        "row_id", F.explode(F.array_distinct(F.split(F.col(column), re.escape(sep), -1))).alias("citation")
    ).filter(F.length("citation") > 1)
    return pieces.groupBy("citation").agg(F.count("*").alias("n_rows"))


def clean_label(col):
    """Keep Unicode letters, Unicode digits, space and ``- / ( )`` and the en dash."""
    return F.regexp_replace(col, r"[^\p{L}\p{N} \-/()–]", "")


def strip_label(col):
    """A clean label without the digits 1 to 9 (0 is kept), lower-cased."""
    return F.lower(F.translate(clean_label(col), "123456789", ""))


def is_existing(col, suffix: str = "-EXS"):
    """Whether a label names an existing-capacity variant (ends with ``-EXS`` once trailing spaces go)."""
    return F.rtrim(col).endswith(suffix)
