"""Relational helpers shared by models and reports."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast join threshold: about fifty years of hourly data, or tens of megabytes of narrow rows.
BROADCAST_ROWS = 500_000


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Keep one full row per key: the first in ascending order of the ``by`` columns, nulls last.

    Uses an aggregate rather than a window for two reasons. Partial aggregation removes duplicates
    before the shuffle, so even a hot key costs only one row per task. And when a query reads only
    key columns, Catalyst prunes the aggregate expression and runs a plain distinct.
    """
    columns = df.columns
    if set(columns) == set(keys):
        return df.distinct()
    sort_exprs = [f"`{name}` is null, `{name}`" for name in by]
    other_columns = [
        f"`{name}`" for name in columns if name not in keys and name not in by
    ]
    min_row = F.expr(f"min(struct({', '.join(sort_exprs + other_columns)}))").alias(
        "_lowest"
    )
    select_exprs = [
        f"`{name}`" if name in keys else f"_lowest.`{name}`" for name in columns
    ]
    return df.groupBy(*keys).agg(min_row).selectExpr(*select_exprs)


def join_dimension(
    df: DataFrame,
    dimension_df: DataFrame,
    join_keys: str | list[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a narrow dimension table, using a left join by default.

    Eagerly counts the dimension and broadcasts it if it is small, so ``df`` is not shuffled and key
    skew has no effect. Otherwise both sides shuffle and AQE splits skewed partitions.
    """
    if dimension_df.count() <= BROADCAST_ROWS:
        dimension_df = F.broadcast(dimension_df)
    return df.join(dimension_df, join_keys, how)


def label_matches(
    df: DataFrame, conditions: Mapping[str, Column], label_column: str
) -> DataFrame:
    """Return each row once per matching condition, with the condition name in ``label_column``."""
    labels = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    matched_df = df.filter(any_of(conditions.values()))
    return matched_df.withColumn(label_column, F.explode(labels)).filter(
        F.col(label_column).isNotNull()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    dfs = list(dfs)
    # Union pairwise, because Spark re-analyses both sides of every union.
    while len(dfs) > 1:
        unioned_dfs = [
            left.unionByName(right) for left, right in zip(dfs[::2], dfs[1::2])
        ]
        dfs = unioned_dfs + dfs[2 * len(unioned_dfs) :]
    return dfs[0]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR."""
    return reduce(operator.or_, conditions)
