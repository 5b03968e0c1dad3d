"""Impact analysis for tuning the validity rules: what they reject and what they miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.numbers import exact_sum, to_fixed_point, percent
from farehouse.functions.times import month_label
from farehouse.operators.relational import all_of
from farehouse.operators.staging import (
    DEFAULT_RULES,
    TRIP_KEY,
    ValidityRules,
    validity_conditions,
    with_zone_ids,
)
from farehouse.runtime import stored


def rule_impact(raw_df: DataFrame, rules: ValidityRules = DEFAULT_RULES) -> DataFrame:
    """Return each rule's violation count, and the trips and revenue that disabling it would add.

    A trip is lost to a rule if one of its rows violates only that rule and none of them is valid.
    Few trips have such a row, so a semi join on the key hash filters the rows before aggregation.
    """
    conditions = validity_conditions(rules)
    rule_bits = {rule: 1 << position for position, rule in enumerate(conditions)}
    valid_bit = 1 << len(rule_bits)
    bitmask = F.col("broken")
    violations = sum(
        (~cond).cast("int") * rule_bits[rule] for rule, cond in conditions.items()
    )
    flagged_df = with_zone_ids(raw_df).select(*TRIP_KEY, violations.alias("broken"))
    key_hash = F.xxhash64(*TRIP_KEY)
    hashes_df = stored(
        flagged_df.filter(F.bit_count(bitmask) == 1)
        .select(key_hash)
        .toDF("hash")
        .distinct()
    )
    # A shuffle hash join keeps only one partition of the hashes per task and avoids a sort.
    candidates_df = flagged_df.filter(F.bit_count(bitmask) <= 1).join(
        hashes_df.hint("shuffle_hash"), key_hash == F.col("hash"), "left_semi"
    )
    trip_mask = F.bit_or(F.when(bitmask == 0, valid_bit).otherwise(bitmask))
    lost_df = (
        candidates_df.groupBy(*TRIP_KEY)
        .agg(trip_mask.alias("broken"))
        .filter(bitmask < valid_bit)
    )

    lost_totals_df = lost_df.groupBy("broken").agg(
        F.count("*").alias("trips"),
        F.sum(to_fixed_point("total_amount")).alias("cents"),
    )
    totals_df = (
        flagged_df.groupBy("broken")
        .count()
        .unionByName(lost_totals_df, allowMissingColumns=True)
    )

    def summarize_rule(rule: str) -> Column:
        def sum_for_rule(column: str) -> Column:
            return F.zeroifnull(
                F.sum(F.when(bitmask.bitwiseAND(rule_bits[rule]) > 0, F.col(column)))
            )

        return F.struct(
            F.lit(rule).alias("rule"),
            sum_for_rule("count").alias("breaking_rows"),
            sum_for_rule("trips").alias("lost_trips"),
            (sum_for_rule("cents") / 100).alias("lost_revenue"),
        )

    return totals_df.agg(
        F.array(*map(summarize_rule, conditions)).alias("costs")
    ).select(F.inline("costs"))


def misfiled_trips(
    raw_df: DataFrame, rules: ValidityRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize, per pickup month, the otherwise valid rows delivered in another month's file.

    Rejecting such a row is harmless if the trip is also in the correct file. The rest count as
    ``lost_trips``: late-arriving records, or records with an incorrect timestamp.
    """
    other_conditions = dict(validity_conditions(rules))
    is_misfiled = ~other_conditions.pop("month")
    candidates_df = with_zone_ids(raw_df.filter(all_of(other_conditions.values())))
    trips_df = candidates_df.groupBy(*TRIP_KEY).agg(
        F.count_if(is_misfiled).alias("rows"),
        F.when(F.bool_and(is_misfiled), F.col("total_amount")).alias("lost"),
    )
    return (
        trips_df.filter("rows > 0")
        .groupBy(month_label(F.col("pickup_datetime")).alias("pickup_month"))
        .agg(
            F.sum("rows").alias("misfiled_rows"),
            F.count("lost").alias("lost_trips"),
            F.zeroifnull(exact_sum("lost")).alias("lost_revenue"),
        )
    )


def refunded_trips(staged_df: DataFrame) -> DataFrame:
    """Summarize, per month, the valid trips with a refund row (same key, negated amounts).

    The rules reject the refund and keep the charge, so revenue is overstated by the refund total.
    """
    amount_cols = ("fare_amount", "total_amount")
    trips_df = (
        staged_df.filter("is_valid or (fare_amount < 0 and total_amount < 0)")
        .withColumns({name: F.abs(name) for name in amount_cols})
        .groupBy(*TRIP_KEY)
        .agg(
            F.bool_or("is_valid").alias("charged"),
            F.when(~F.bool_and("is_valid"), F.col("total_amount")).alias("refund"),
        )
        .filter("charged")
    )
    refunds = F.zeroifnull(exact_sum("refund"))
    revenue = exact_sum("total_amount")
    month = F.trunc(F.col("pickup_datetime").cast("date"), "month").alias(
        "source_month"
    )
    monthly_df = trips_df.groupBy(month).agg(
        F.count("refund").alias("refunded_trips"),
        refunds.alias("refunded_revenue"),
        percent(refunds, revenue).alias("refunded_pct"),
    )
    return monthly_df.withColumn("source_month", month_label(F.col("source_month")))
