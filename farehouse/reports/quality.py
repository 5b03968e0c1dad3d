"""Reports on raw data quality, the impact of cleaning, and reconciliation across layers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse.functions.building import array_literal
from farehouse.functions.numbers import exact_mean, exact_sum, percent, round_half_away
from farehouse.operators.dimensions import DEFAULT_CALENDAR, Calendar
from farehouse.operators.staging import DEFAULT_RULES
from farehouse.runtime import cached


def month_inventory(raw: DataFrame) -> DataFrame:
    """Return the row count and the earliest and latest pickup for each source month."""
    return raw.groupBy("source_month").agg(
        F.count("*").alias("raw_rows"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def month_overview(quality_mart: DataFrame, revenue_mart: DataFrame) -> DataFrame:
    """Return raw and rejected row counts, trips and revenue for each month in either mart."""
    return quality_mart.join(revenue_mart, "source_month", "full").select(
        "source_month",
        "raw_rows",
        "rejected_rows",
        "trips",
        "revenue",
        "revenue_mom_pct",
    )


def rule_outcomes(
    staged: DataFrame, quality_mart: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return each layer's monthly validation results and the count of tips over the default limit.

    Staging's ``invalid_rows`` equals the mart's ``rejected_rows`` if both apply the same rules.
    """
    invalid = staged.groupBy("source_month").agg(
        F.count_if(~F.col("is_valid")).alias("invalid")
    )
    valid = fact.groupBy("source_month").agg(
        F.count("*").alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        F.count_if(F.col("tip_pct") > DEFAULT_RULES.max_tip_ratio).alias(
            "tip_outliers"
        ),
    )
    joined = invalid.join(quality_mart, "source_month", "left").join(
        valid, "source_month", "left"
    )
    return joined.fillna(0).select(
        "source_month",
        F.col("invalid").alias("invalid_rows"),
        "rejected_rows",
        *valid.columns[1:],
    )


def storage_usage(live_rows: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Compare a table's live row count with the row count across all its data files, by month."""
    live_totals = live_rows.groupBy("source_month").agg(
        F.count("*").alias("live_rows"), exact_sum("total_amount").alias("total_sum")
    )
    stored_counts = stored_rows.groupBy("source_month").agg(
        F.count("*").alias("stored_rows")
    )
    joined = stored_counts.join(live_totals, "source_month", "left").fillna(
        0, ["live_rows"]
    )
    return joined.select("source_month", "live_rows", "stored_rows", "total_sum")


def bad_distance_breakdown(staged: DataFrame) -> DataFrame:
    """Count rows with a distance outside the default limits, by month and violation type."""
    miles = F.col("trip_distance")
    return staged.groupBy("source_month").agg(
        F.count_if(miles < 0).alias("negative"),
        F.count_if(miles == 0).alias("zero_miles"),
        F.count_if((miles > 0) & (miles < DEFAULT_RULES.min_miles)).alias(
            "under_0_1_miles"
        ),
        F.count_if(miles > DEFAULT_RULES.max_miles).alias("over_200_miles"),
    )


def zero_mile_profile(staged: DataFrame) -> DataFrame:
    """Return a single row summarizing the fares and durations of zero-distance trips."""
    fare = F.col("fare_amount")
    trips = staged.filter("trip_distance = 0").withColumn(
        "paid", F.when(fare > 0, fare)
    )
    return trips.agg(
        F.count("*").alias("zero_mile_trips"),
        F.count("paid").alias("with_positive_fare"),
        round_half_away(exact_mean("paid"), 2).alias("avg_fare_when_positive"),
        round_half_away(exact_mean("trip_minutes"), 1).alias("avg_minutes"),
    )


def rejected_revenue(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Return a single row comparing paid fares on rejected zero-mile trips with valid revenue."""
    rejected = staged.filter("trip_distance = 0 and fare_amount > 0").select(
        "fare_amount"
    )
    amounts = rejected.unionByName(
        fact.select("total_amount"), allowMissingColumns=True
    )
    lost_fares = F.zeroifnull(exact_sum("fare_amount"))
    valid_revenue = exact_sum("total_amount")
    return amounts.agg(
        F.count("fare_amount").alias("paid_zero_mile_rows"),
        lost_fares.alias("lost_fares"),
        F.zeroifnull(valid_revenue).alias("valid_revenue"),
        percent(lost_fares, valid_revenue).alias("lost_pct"),
    )


def rejection_reasons(rejected: DataFrame) -> DataFrame:
    """Count rejected rows by month and combination of failed rules."""
    return rejected.groupBy("source_month", "reasons").agg(
        F.count("*").alias("rejected_rows")
    )


def layer_reconciliation(
    quality_mart: DataFrame,
    fact: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Reconcile each month's raw row count with its rejected rows, duplicates and loaded trips.

    Also counts trips excluded from the demand and weather marts due to a missing dimension row.
    """
    zone_keys = zones.selectExpr("zone_id as pickup_zone_id", "true as has_zone")
    weather_keys = weather.selectExpr(
        "weather_hour as pickup_hour", "true as has_weather"
    )
    out_of_range = (
        ~F.col("pickup_hour").cast("date").between(calendar.start, calendar.end)
    )
    trips = F.col("trips")
    fact_counts = (
        fact.groupBy("source_month", "pickup_hour", "pickup_zone_id")
        .agg(F.count("*").alias("trips"))
        .join(zone_keys, "pickup_zone_id", "left")
        .join(weather_keys, "pickup_hour", "left")
        .groupBy("source_month")
        .agg(
            F.sum(trips).alias("trips"),
            F.sum(F.when(F.isnull("has_zone") | out_of_range, trips)).alias(
                "outside_demand_mart"
            ),
            F.sum(F.when(F.isnull("has_weather"), trips)).alias("outside_weather_mart"),
        )
    )
    joined = quality_mart.join(fact_counts, "source_month", "left").fillna(0)
    return joined.select(
        "source_month",
        "raw_rows",
        "rejected_rows",
        (F.col("valid_rows") - trips).alias("duplicate_rows"),
        "trips",
        "outside_demand_mart",
        "outside_weather_mart",
    )


def fact_drift(
    kept: DataFrame, due: DataFrame, suspects: Collection[str] = ()
) -> DataFrame:
    """Report monthly drift of the incremental fact table ``kept`` from the expected table ``due``.

    Detects late-arriving, corrected and emptied months, all of which a full refresh fixes. Both
    tables are scanned in full, and trips are compared by a 64-bit checksum of all columns.
    Checksums are first summed per month without shuffling the rows. Trips are then joined by key
    only for months present in both tables with different sums. Months in ``suspects`` are expected
    to differ, so they skip the sums and go straight to the join. This affects cost, not results.
    """
    common_schema = kept.select(due.columns).unionByName(due).schema
    kept = _row_checksums(kept, common_schema)
    due = _row_checksums(due, common_schema)
    is_suspect = F.col("source_month").isin(sorted(suspects)).eqNullSafe(True)
    with cached(due.filter(~is_suspect)) as cached_expected:
        actual_sums = _collect_monthly_checksums(kept.filter(~is_suspect))
        expected_sums = _collect_monthly_checksums(cached_expected)
        drift_rows, mismatched_months = [], []
        for month, sums in (actual_sums | expected_sums).items():
            if month not in expected_sums:
                drift_rows.append({"source_month": month, "stale_trips": sums.trips})
            elif month not in actual_sums:
                drift_rows.append({"source_month": month, "missing_trips": sums.trips})
            elif actual_sums[month] == expected_sums[month]:
                drift_rows.append({"source_month": month, "equal_trips": sums.trips})
            else:
                mismatched_months.append(month)
        is_mismatched = F.col("source_month").isin(mismatched_months)
        expected_subset = due.filter(is_suspect).unionByName(
            cached_expected.filter(is_mismatched)
        )
        diff_counts = _paired_drift(
            kept.filter(is_suspect | is_mismatched), expected_subset
        )
        drift_rows += [row.asDict() for row in diff_counts.collect()]
    counts = F.inline(
        array_literal(drift_rows, f"array<{diff_counts.schema.simpleString()}>")
    )
    has_drift = F.expr("changed_trips + stale_trips + missing_trips > 0")
    return (
        due.sparkSession.range(1)
        .select(counts)
        .fillna(0)
        .withColumn("needs_refresh", has_drift)
    )


def _row_checksums(fact: DataFrame, schema: StructType) -> DataFrame:
    """Return each trip's month, join key (two 64-bit hashes of ``trip_id``) and row checksum."""
    values = [F.col(field.name).cast(field.dataType) for field in schema]
    key_hashes = (
        F.xxhash64(F.lit(salt), "trip_id").alias(f"key_{salt}") for salt in (1, 2)
    )
    # xxhash64 skips nulls, so include null flags to capture which columns are null.
    checksum = F.xxhash64(*values, *map(F.isnull, values))
    return fact.select("source_month", *key_hashes, checksum.alias("checksum"))


def _collect_monthly_checksums(trips: DataFrame) -> dict[str, Row]:
    """Collect monthly trip counts and checksums, summed in 32-bit halves to avoid overflow."""
    halves = (F.shiftright(F.shiftleft("checksum", bits), 32) for bits in (0, 32))
    totals = trips.groupBy("source_month").agg(
        F.count("*").alias("trips"), *map(F.sum, halves)
    )
    return {row.source_month: row for row in totals.collect()}


def _paired_drift(kept: DataFrame, due: DataFrame) -> DataFrame:
    joined = kept.alias("kept").join(
        due.alias("due"), ["key_1", "key_2", "source_month"], "full"
    )
    actual = F.col("kept.checksum")
    expected = F.col("due.checksum")
    return joined.groupBy("source_month").agg(
        F.count_if(actual == expected).alias("equal_trips"),
        F.count_if(actual != expected).alias("changed_trips"),
        F.count_if(expected.isNull()).alias("stale_trips"),
        F.count_if(actual.isNull()).alias("missing_trips"),
    )
