"""Mix sources to target weights using Poisson resampling.

A source's repetition rate is its target output size divided by its input size. Each document's
copy count is drawn from a Poisson distribution with that mean, using inverse transform sampling
on the document's hash. The copies are then sorted by a second hash. The process is deterministic,
so the output corpus is the same regardless of partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.frames import (
    BROADCAST_BYTES,
    COPIES_AT_ONCE,
    has_duplicates,
    rehash_duplicates,
    repeat_rows,
    text_bytes,
)
from farehouse.runtime import stored

# Beyond this distance from the mean, Poisson tail probabilities fall below double precision.
_TAIL_DEVIATIONS, _TAIL_COUNTS = 9, 20
_UNIFORM_BITS = 53


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, output ``target_share`` and repetition ``rate`` of each ``source``.

    ``weights`` need not sum to one. Omitted sources get zero weight, and the weight of a source
    with no documents is redistributed. By default, a source's weight is its size raised to
    ``1 / temperature``, which upsamples small sources. The output is ``epochs`` times the input
    size. ``size`` measures each document and defaults to its byte length plus one for the end
    token, so empty and null texts also count. A null source is treated as a separate source.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "Weights and epochs must not be negative, nor the temperature zero."
        )
    size = F.length(text_bytes()) + 1 if size is None else size
    sources = docs.groupBy("source").agg(F.sum(size).alias("size")).filter("size > 0")
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = docs.sparkSession.createDataFrame(
            weight_rows, "listed string, weight double"
        )
        sources = sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("listed")), "left"
        )
    sources = stored(sources)
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.coalesce(F.try_divide("weight", F.lit(total_weight or 0.0)), F.lit(0.0))
    rate = share * (epochs * float(total_size or 0)) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def resample_documents(
    docs: DataFrame, rates: DataFrame, *, seed: int = 0
) -> DataFrame:
    """Return shuffled copies with ``doc`` (the input row), ``rate``, ``copy`` and ``shuffle_key``.

    ``rates`` has one row per ``source``; documents from other sources are dropped. Sampling is
    keyed on ID and text. Duplicates are rehashed and sampled independently, so even a very large
    group of them neither distorts its source's share nor skews the sort into one partition.
    """
    cdfs = stored(_build_poisson_cdfs(rates))
    row_bytes = F.length(text_bytes(F.col("source").cast("string"))) + 8 * F.size(
        "cumulative"
    )
    total_bytes, max_copies = cdfs.agg(F.sum(row_bytes), F.max("most")).first()
    if (total_bytes or 0) <= BROADCAST_BYTES:
        cdfs = F.broadcast(cdfs)

    # Alias the input columns by position to avoid name collisions with the columns added here.
    aliases = {name: f"column_{index}" for index, name in enumerate(docs.columns)}
    hashed = docs.select(
        "*", "source", F.xxhash64(F.lit(seed), "doc_id", text_bytes())
    ).toDF(*aliases.values(), "origin", "draw")
    if has_duplicates(docs, "doc_id"):
        hashed = rehash_duplicates(hashed, "draw")
    uniform = F.shiftrightunsigned("draw", 64 - _UNIFORM_BITS) / float(
        1 << _UNIFORM_BITS
    )
    sampled = hashed.join(cdfs, F.col("origin").eqNullSafe(F.col("source"))).withColumn(
        "copies",
        F.col("fewest") + F.size(F.filter("cumulative", lambda p: p <= uniform)),
    )
    copies = repeat_rows(
        sampled, "copies", spread=(max_copies or 0) > COPIES_AT_ONCE
    ).select(
        F.struct(*(F.col(alias).alias(name) for name, alias in aliases.items())).alias(
            "doc"
        ),
        "rate",
        "copy",
        F.xxhash64("draw", "copy").alias("shuffle_key"),
    )
    return copies.orderBy("shuffle_key")


def mix_sources(
    docs: DataFrame, rates: DataFrame | None = None, *, seed: int = 0
) -> DataFrame:
    """Return the mixed and shuffled corpus, with the same columns as ``docs``.

    ``rates`` is the output of ``compute_repetition_rates``, called with its defaults if omitted.
    Empty input produces an empty result.
    """
    rates = compute_repetition_rates(docs) if rates is None else rates
    return resample_documents(docs, rates, seed=seed).select("doc.*")


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF (``cumulative``) over ``fewest`` to ``most`` copies.

    Probability masses are computed relative to the first and normalized at the end, because
    ``exp(-rate)`` underflows for large rates.
    """
    rate = F.col("rate")
    half_width = _TAIL_DEVIATIONS * F.sqrt("rate")
    ranges = rates.filter(rate > 0).select(
        "source",
        "rate",
        F.greatest(F.floor(rate - half_width), F.lit(0)).alias("fewest"),
        F.ceil(rate + half_width + _TAIL_COUNTS).alias("most"),
    )
    counts = ranges.withColumn("copies", F.explode(F.sequence("fewest", "most")))
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("copies").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    log_ratio = F.when(
        F.col("copies") > F.col("fewest"), F.log(rate / F.col("copies"))
    ).otherwise(0.0)
    cdf_values = (
        counts.withColumn("mass", F.exp(F.sum(log_ratio).over(running_window)))
        .withColumn("mass", F.sum("mass").over(running_window))
        .withColumn("mass", F.col("mass") / F.max("mass").over(source_window))
    )
    cumulative = F.sort_array(F.collect_list("mass")).alias("cumulative")
    return cdf_values.groupBy(*ranges.columns).agg(cumulative)
