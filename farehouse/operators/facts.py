"""The trip fact table: one row per valid trip."""

from __future__ import annotations

import math
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.functions.building import built_once, array_literal
from farehouse.functions.narrowing import BitPacker, BitField
from farehouse.functions.numbers import round_half_away
from farehouse.functions.times import hour_start
from farehouse.operators.dimensions import CARD_PAYMENT
from farehouse.operators.relational import deduplicate_by_key, join_dimension
from farehouse.operators.staging import TRIP_KEY, trip_duration, trip_key

# Duplicates of a trip can differ in these columns. The row that sorts first by them is kept.
DEDUPE_ORDER = ("tip_amount", "tolls_amount", "payment_type_id", "passenger_count")

# Pickup time comes first because Spark compares the sort prefix without reading the full row.
# A valid trip's pickup time determines its month, so adding the month does not change the groups.
_DEDUPE_KEYS = tuple(dict.fromkeys(("pickup_datetime", *TRIP_KEY, "source_month")))

# Shuffle partitioning columns. Duplicates of a trip match on all of them.
_TRIP_ENDPOINT_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_zone_id",
    "dropoff_zone_id",
)

# Maximum target rows per span (a range partition of pickup days). Sorting this many trips takes
# about 200 MB per task; a sort that exceeds available memory spills to disk.
_SPAN_ROWS = 1_000_000

# Each span costs a task and a file, so small spans are used only to keep all cores busy. The
# minimum is about 1 MB of shuffle data, matching Spark's own minimum partition size.
_SMALL_SPAN_ROWS = 250_000
_LEAST_SPAN_ROWS = 40_000

# Bit widths for packing a typical trip for the shuffle. Trips that do not fit are left unpacked.
_PACKED_BIT_WIDTHS = {
    "_amounts": {
        "fare_amount": 16,
        "total_amount": 17,
        "tip_amount": 15,
        "trip_distance": 15,
    },
    "_ride": {
        "_duration": 15,
        "pickup_zone_id": 12,
        "dropoff_zone_id": 12,
        "payment_type_id": 4,
        "passenger_count": 4,
        "tolls_amount": 16,
    },
}

# Heavily duplicated trips are detected by counting rows per hash bucket. A bucket is skewed if it
# has several times the average row count and enough rows to cause a straggler task.
_BUCKETS = 8192
_CROWDED_SHARES = 4
_CROWDED_ROWS = 10_000


def dedupe_trips(staged_df: DataFrame) -> DataFrame:
    """Return one row per valid trip. Invalid rows are dropped first, so none displaces a valid one.

    Grouping by the key columns rather than their hash lets Spark push time, month and zone filters
    down to the scan, and skip the MD5 unless ``trip_id`` is read.
    """
    return deduplicate_by_key(
        _select_valid_rows(staged_df), _DEDUPE_KEYS, by=DEDUPE_ORDER
    )


def fact_trips(staged_df: DataFrame) -> DataFrame:
    """Return deduplicated valid trips with their pickup hour and date, tip ratio and speed."""
    return dedupe_trips(staged_df).select(*_fact_columns())


def build_range_partitioned_fact(staged_df: DataFrame) -> DataFrame:
    """Build ``fact_trips`` range-partitioned by pickup day, ready to write without another shuffle.

    A single shuffle both partitions the rows and co-locates duplicates, before ``trip_id`` and the
    derived columns double the row size. Heavily duplicated trips are deduplicated first; detecting
    them eagerly scans the two timestamp columns. That scan also counts rows per day, so range
    boundaries need no sampling, and more data means more partitions rather than larger sorts.
    """
    pickup = F.col("pickup_datetime")
    bucket_counts, day_counts = _count_rows_per_bucket(
        staged_df, _hash_bucket(), _day_bucket(pickup)
    )
    rows_per_span = _target_rows_per_span(staged_df.sparkSession, bucket_counts)
    df = _repartition_by_span(
        _dedupe_skewed_rows(staged_df, bucket_counts), rows_per_span, day_counts
    )
    span_id = _span(rows_per_span, day_counts, *map(F.col, _TRIP_ENDPOINT_COLUMNS))
    df = df.withColumns({"_day": pickup.cast("date"), "_span": span_id})
    # Lead with the table's sort order so one sort serves both deduplication and the write.
    # The span does not change the groups, but tells Spark that duplicates are already co-located.
    window_keys = dict.fromkeys(
        ("source_month", "_day", "pickup_zone_id", *_DEDUPE_KEYS, "_span")
    )
    window = Window.partitionBy(*window_keys)
    row_number = F.row_number().over(
        window.orderBy(*map(F.asc_nulls_last, DEDUPE_ORDER))
    )
    trips_df = (
        df.withColumn("_place", row_number)
        .filter("_place = 1")
        .select(*_fact_columns(), "_day")
    )
    return trips_df.withColumn("pickup_date", F.col("_day")).drop("_day")


def pair_fact_with_previous(staged_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Pair ``fact_trips`` rows (``new``) with ``previous_df`` rows (``old``) by ``trip_id``.

    Either side may be null. ``previous_df`` must have the fact columns and may have others. Pairing
    and deduplication share one shuffle, so new trips are not shuffled twice. The shuffle uses hash
    partitioning because computing range boundaries would scan both inputs again.
    """
    df = _dedupe_skewed_rows(staged_df).unionByName(
        previous_df, allowMissingColumns=True
    )
    df = df.repartition(*_TRIP_ENDPOINT_COLUMNS).withColumns(
        {"_is_new": F.isnull("trip_id"), "trip_id": F.coalesce("trip_id", trip_key())}
    )
    is_new, (_, *other_columns) = F.col("_is_new"), _fact_columns()
    sort_key = F.struct(
        *(expr for name in DEDUPE_ORDER for expr in (F.isnull(name), F.col(name)))
    )
    pairs_df = df.groupBy(*_TRIP_ENDPOINT_COLUMNS, "trip_id").agg(
        F.first(
            F.when(~is_new, F.struct(*previous_df.columns)), ignorenulls=True
        ).alias("old"),
        F.min_by(F.struct("trip_id", *other_columns), F.when(is_new, sort_key)).alias(
            "new"
        ),
    )
    return pairs_df.select("old", "new")


@built_once
def tip_ratio() -> Column:
    """Return ``tip_pct``: tip / fare to four decimals. Cards only, as cash tips are unrecorded."""
    fare = F.col("fare_amount")
    is_tip_recorded = (F.col("payment_type_id") == CARD_PAYMENT) & (fare > 0)
    return F.when(is_tip_recorded, round_half_away(F.col("tip_amount") / fare, 4))


def filter_by_pickup_range(fact_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return trips with a pickup date from ``start`` to ``end``, inclusive.

    In the fact table ``source_month`` is always the pickup month, so filtering on it as well lets
    the scan skip other months.
    """
    in_month_range = F.col("source_month").between(f"{start:%Y-%m}", f"{end:%Y-%m}")
    return fact_df.filter(in_month_range & F.col("pickup_date").between(start, end))


def enrich_trips(
    fact_df: DataFrame,
    zones: DataFrame,
    payments: DataFrame,
    dates: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Left join the fact table to every dimension, leaving nulls where there is no match."""

    def alias_zone_columns(end: str) -> DataFrame:
        return zones.selectExpr(
            f"zone_id as {end}_zone_id",
            f"borough as {end}_borough",
            f"zone_name as {end}_zone_name",
        )

    date_lookup_df = dates.selectExpr(
        "date_id as pickup_date", "day_name", "is_weekend"
    )
    weather_lookup_df = weather.selectExpr(
        "weather_hour as pickup_hour", "weather_category", "temperature_c"
    )
    dimensions = {
        "pickup_zone_id": alias_zone_columns("pickup"),
        "dropoff_zone_id": alias_zone_columns("dropoff"),
        "payment_type_id": payments,
        "pickup_date": date_lookup_df,
        "pickup_hour": weather_lookup_df,
    }
    for join_key, dimension_df in dimensions.items():
        fact_df = join_dimension(fact_df, dimension_df, join_key)
    return fact_df


def _select_valid_rows(staged_df: DataFrame) -> DataFrame:
    return staged_df.filter("is_valid").selectExpr(*_DEDUPE_KEYS, *DEDUPE_ORDER)


def _repartition_by_span(
    rows: DataFrame, rows_per_span: int, days: dict[int, int] | None = None
) -> DataFrame:
    """Repartition ``rows`` into one partition per ``_span``.

    Rows are bit-packed for the shuffle and losslessly unpacked afterwards.
    """
    pickup = F.col("pickup_datetime")
    days = days or {}
    with_duration_df = rows.withColumn("_duration", F.col("dropoff_datetime") - pickup)
    packer = _build_bit_packer(*with_duration_df.dtypes)
    unpacked = {
        **packer.restored,
        "dropoff_datetime": pickup + packer.restored["_duration"],
    }
    passthrough_columns = [name for name in rows.columns if name not in unpacked]
    columns = {name: unpacked.get(name, F.col(name)) for name in rows.columns}
    flagged_df = with_duration_df.withColumn("_fits", packer.fits)
    packed_df = flagged_df.select(
        *passthrough_columns, *packer.narrowed(F.col("_fits"))
    )

    num_partitions = max(1, math.ceil(sum(days.values()) / rows_per_span))
    span_id = _span(
        rows_per_span, days, *(columns[name] for name in _TRIP_ENDPOINT_COLUMNS)
    )
    shuffled_df = packed_df.repartitionById(num_partitions, span_id)
    return shuffled_df.select(*(column.alias(name) for name, column in columns.items()))


def _target_rows_per_span(spark: SparkSession, sizes: dict[int, int]) -> int:
    """Return a span size that evenly divides the rows outside skewed buckets.

    Large inputs may need more partitions than ``spark.sql.shuffle.partitions``.
    """
    total_rows = sum(sizes.values())
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_useful_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_rows / _SMALL_SPAN_ROWS)
    )
    num_tasks = max(
        min(shuffle_partitions, max_useful_tasks), math.ceil(total_rows / _SPAN_ROWS)
    )
    non_skewed_rows = total_rows - sum(
        sizes[bucket] for bucket in _find_skewed_buckets(sizes)
    )
    return min(
        _SPAN_ROWS, max(_LEAST_SPAN_ROWS, math.ceil(non_skewed_rows / num_tasks))
    )


def _span(
    rows_per_span: int, days: dict[int, int], pickup: Column, *hash_columns: Column
) -> Column:
    """Return a row's span ID, with rows ordered by day and split every ``rows_per_span`` rows.

    ``days`` maps each ``_day_bucket`` to its row count. A hash sets the row's position within its
    day, so a high-volume day or hour is spread evenly over several spans.
    """
    buckets = range(min(days, default=0), max(days, default=0) + 1)
    row_counts = [days.get(bucket, 0) for bucket in buckets]
    day_index = _day_bucket(pickup) - buckets.start
    day_offset = F.get(
        array_literal([0, *accumulate(row_counts)], "array<bigint>"), day_index
    )
    day_row_count = F.get(array_literal(row_counts, "array<bigint>"), day_index)
    position = day_offset + F.abs(
        F.try_mod(F.xxhash64(pickup, *hash_columns), day_row_count)
    )
    return F.coalesce((position / rows_per_span).cast("int"), F.lit(0))


@built_once
def _build_bit_packer(*dtypes: tuple[str, str]) -> BitPacker:
    column_types = dict(dtypes)
    groups = {
        group: [
            BitField(name, column_types[name], bits)
            for name, bits in bit_widths.items()
        ]
        for group, bit_widths in _PACKED_BIT_WIDTHS.items()
    }
    return BitPacker(groups)


def _hash_bucket() -> Column:
    return F.pmod(F.xxhash64("pickup_datetime", "dropoff_datetime"), F.lit(_BUCKETS))


def _day_bucket(pickup: Column) -> Column:
    """Map days to consecutive bucket IDs, wrapping so that outlier dates cannot grow the range."""
    return F.pmod(F.unix_date(pickup.cast("date")), F.lit(_BUCKETS))


def _count_rows_per_bucket(
    staged_df: DataFrame, *bucket_exprs: Column
) -> list[dict[int, int]]:
    """Count rows per bucket for each of ``bucket_exprs`` in a single scan."""
    counter_ids = F.array(
        *(bucket + i * _BUCKETS for i, bucket in enumerate(bucket_exprs))
    )
    counts_df = (
        staged_df.select(F.explode(counter_ids).alias("counter"))
        .dropna()
        .groupBy("counter")
        .count()
    )
    bucket_counts = [{} for _ in bucket_exprs]
    for counter_id, row_count in counts_df.collect():
        bucket_counts[counter_id // _BUCKETS][counter_id % _BUCKETS] = row_count
    return bucket_counts


def _find_skewed_buckets(sizes: dict[int, int]) -> list[int]:
    threshold = max(_CROWDED_ROWS, _CROWDED_SHARES * sum(sizes.values()) / _BUCKETS)
    return [bucket for bucket, size in sizes.items() if size > threshold]


def _dedupe_skewed_rows(
    staged_df: DataFrame, sizes: dict[int, int] | None = None
) -> DataFrame:
    """Return the valid rows, deduplicating only those in skewed hash buckets."""
    valid_df = _select_valid_rows(staged_df)
    bucket = _hash_bucket()
    if sizes is None:
        (sizes,) = _count_rows_per_bucket(staged_df, bucket)
    skewed_buckets = _find_skewed_buckets(sizes)
    if not skewed_buckets:
        return valid_df
    deduped_df = deduplicate_by_key(
        valid_df.filter(bucket.isin(skewed_buckets)), _DEDUPE_KEYS, by=DEDUPE_ORDER
    )
    return valid_df.filter(~bucket.isin(skewed_buckets)).unionByName(deduped_df)


@built_once
def _fact_columns() -> tuple[Column, ...]:
    pickup = F.col("pickup_datetime")
    speed = F.try_divide(F.col("trip_distance") * 60.0, trip_duration())
    return (
        trip_key().alias("trip_id"),
        pickup,
        F.col("dropoff_datetime"),
        hour_start(pickup).alias("pickup_hour"),
        pickup.cast("date").alias("pickup_date"),
        F.col("pickup_zone_id"),
        F.col("dropoff_zone_id"),
        F.col("payment_type_id"),
        F.col("passenger_count"),
        F.col("trip_distance"),
        trip_duration().alias("trip_minutes"),
        F.col("fare_amount"),
        F.col("tip_amount"),
        F.col("tolls_amount"),
        F.col("total_amount"),
        tip_ratio().alias("tip_pct"),
        round_half_away(speed, 1).alias("avg_speed_mph"),
        F.col("source_month"),
    )
