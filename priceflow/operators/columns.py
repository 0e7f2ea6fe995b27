"""Helpers for validating, adding and renaming columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (substring, new name) pairs. Matching is case-insensitive, and the first matching rule applies.
RenameRules = Sequence[tuple[str, str]]


def require_columns(
    df: DataFrame, names: Iterable[str], input_name: str = "The input"
) -> None:
    """Raise a ValueError listing all missing columns, so that invalid input fails before a job starts."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{input_name}: missing columns {', '.join(missing)}")


def with_fallback(df: DataFrame, name: str, fallback: str) -> DataFrame:
    """If column `fallback` exists, use its string value where `name` is missing, null or empty, then drop it."""
    if fallback not in df.columns:
        return df
    primary = (
        F.nullif(F.col(name).cast("string"), F.lit(""))
        if name in df.columns
        else F.lit(None)
    )
    return df.withColumn(
        name, F.coalesce(primary, F.col(fallback).cast("string"))
    ).drop(fallback)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns whose expressions are evaluated only once per row.

    With `withColumns`, predicate pushdown inlines an expression into every downstream filter and join condition
    that is pushed towards the scan, so text would be re-parsed for each. A generator acts as a pushdown barrier.
    """
    return df.select(
        "*", F.inline(F.array(F.struct(*columns.values()))).alias(*columns)
    )


def renamed(name: Column, rules: RenameRules) -> Column:
    """Apply rename rules to names stored as column values, such as scraped headers."""
    matches = (
        F.when(F.lower(name).contains(substring.lower()), target)
        for substring, target in rules
    )
    return F.coalesce(*matches, name)


def rename_columns(df: DataFrame, rules: RenameRules) -> DataFrame:
    """Apply rename rules to a DataFrame's column names."""
    names = (
        next(
            (
                target
                for substring, target in rules
                if substring.lower() in name.lower()
            ),
            name,
        )
        for name in df.columns
    )
    return df.toDF(*names)
