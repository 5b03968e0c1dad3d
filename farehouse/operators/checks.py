"""Data quality checks. Each returns its violations, so an empty result means it passed."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.relational import any_of, label_matches, join_dimension
from farehouse.operators.staging import DEFAULT_RULES, ValidityRules


def check_unique(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return duplicate non-null values of ``column`` with a ``copies`` count and ``extra_aggs``."""
    counts = df.groupBy(column).agg(F.count(column).alias("copies"), *extra_aggs)
    return counts.filter("copies > 1")


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null value in ``columns``, identified by ``column_name``."""
    return label_matches(
        df, {name: F.col(name).isNull() for name in columns}, "column_name"
    )


def check_accepted_values(
    df: DataFrame, column: str, accepted: Collection
) -> DataFrame:
    """Return non-null values of ``column`` not in ``accepted``, with row counts in ``records``."""
    invalid_rows = df.filter(~F.col(column).isin(*accepted))
    return invalid_rows.groupBy(column).agg(F.count("*").alias("records"))


def flag_orphaned_keys(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``df`` joined to its parent tables, and an is-orphaned condition per foreign key.

    ``parents`` maps a column of ``df`` to a single-column DataFrame of its allowed values. Null
    foreign keys are treated as intentional and are not flagged.
    """
    conditions = {}
    for name, keys in parents.items():
        match_col = f"_known_{name}"
        df = join_dimension(
            df, keys.toDF(name).distinct().withColumn(match_col, F.lit(True)), name
        )
        conditions[name] = F.col(name).isNotNull() & F.col(match_col).isNull()
    return df, conditions


def check_relationships(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return each row once per orphaned foreign key, with ``column_name`` and ``missing_value``.

    All keys in ``parents`` (see ``flag_orphaned_keys``) are checked in a single pass over ``df``.
    """
    columns = df.columns
    df, conditions = flag_orphaned_keys(df, parents)
    values = [
        F.when(orphaned, F.col(name).cast("string"))
        for name, orphaned in conditions.items()
    ]
    violations = F.explode(F.map_from_arrays(F.lit(list(conditions)), F.array(*values)))
    return (
        df.filter(any_of(conditions.values()))
        .select(*columns, violations.alias("column_name", "missing_value"))
        .filter(F.col("missing_value").isNotNull())
    )


@dataclass(frozen=True)
class Assertion:
    """A row-level rule on a trip column. ``broken`` is true for rows that violate it."""

    name: str
    column: str
    broken: Column


def trip_assertions(rules: ValidityRules = DEFAULT_RULES) -> list[Assertion]:
    """Build assertions for dropoff after pickup, positive fares and tip outliers. Nulls pass."""
    non_positive_duration = F.col("dropoff_datetime") <= F.col("pickup_datetime")
    non_positive_fare = F.least("fare_amount", "total_amount") <= 0
    return [
        Assertion("dropoff_after_pickup", "dropoff_datetime", non_positive_duration),
        Assertion("positive_fares", "fare_amount", non_positive_fare),
        Assertion("tip_outliers", "tip_pct", F.col("tip_pct") > rules.max_tip_ratio),
    ]


def check_assertions(df: DataFrame, assertions: Iterable[Assertion]) -> DataFrame:
    """Return each row once per assertion it violates, identified by ``check_name``."""
    return label_matches(
        df, {rule.name: rule.broken for rule in assertions}, "check_name"
    )


@dataclass(frozen=True)
class Check:
    """A check on one model column. ``failures`` is an aggregate that counts its violations."""

    name: str
    column: str
    failures: Column


def count_failures(model: str, df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` count, in a single pass over ``df``."""
    results = (
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.column).alias("column_name"),
            F.zeroifnull(check.failures).alias("failures"),
        )
        for check in checks
    )
    counts = df.agg(F.array(*results).alias("results"))
    return counts.select(F.lit(model).alias("model"), F.inline("results"))


def count_key_failures(model: str, df: DataFrame, key: str) -> DataFrame:
    """Run ``count_failures`` with unique and not-null checks on the ``key`` column."""
    row_count, is_null = F.col("count"), F.isnull(key)
    checks = [
        Check("unique", key, F.count_if(~is_null & (row_count > 1))),
        Check("not_null", key, F.sum(F.when(is_null, row_count))),
    ]
    return count_failures(model, df.groupBy(key).count(), checks)
