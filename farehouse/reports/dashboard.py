"""Dashboard datasets in a format that any charting tool can consume."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.operators.relational import union_all
from farehouse.plans.models import Models
from farehouse.reports.demand import headline_kpis, hourly_profile
from farehouse.reports.zones import top_zone_labels

PANELS = ("kpis", "hours", "zones", "weather", "revenue", "quality")


@dataclass(frozen=True)
class Panel:
    """The data, label column and series columns for one chart.

    Labels are sorted ascending, or by ``ranked_by`` descending if it is set. If ``series_in`` is
    set, the data is already in long format and that column holds the series name.
    """

    rows: DataFrame
    label: str
    series: tuple[str, ...]
    ranked_by: str | None = None
    series_in: str | None = None

    def ordered(self) -> DataFrame:
        """Return the panel's rows with all columns, sorted in display order."""
        return self.rows.orderBy(*self._order())

    def points(self) -> DataFrame:
        """Return one row per label and series, with a 1-based ``label_order``."""
        if self.series_in:
            series_names = [F.col(self.series_in)]
        else:
            series_names = [F.lit(name) for name in self.series]
        series_values = [F.col(name).cast("double") for name in self.series]
        ranked = self.rows.select(
            F.col(self.label).cast("string").alias("label"),
            F.dense_rank().over(Window.orderBy(*self._order())).alias("label_order"),
            F.map_from_arrays(F.array(*series_names), F.array(*series_values)).alias(
                "values"
            ),
        )
        return ranked.select(
            "label", "label_order", F.explode("values").alias("series", "value")
        )

    def _order(self) -> list[Column]:
        rank_cols = [F.desc(self.ranked_by)] if self.ranked_by else []
        return [*rank_cols, F.asc(self.label)]


def build_panel(models: Models, name: str) -> Panel:
    """Build one of ``PANELS``. Raises ``TableMissing`` if the warehouse has not been built."""
    match name:
        case "kpis":
            totals = headline_kpis(models["fact_trips"]).withColumn(
                "scope", F.lit("all")
            )
            return Panel(totals, "scope", ("trips", "revenue", "fare"))
        case "hours":
            profile = hourly_profile(models["fact_trips"], models.calendar)
            return Panel(
                profile, "hour_of_day", ("avg_trips_per_day",), series_in="day_type"
            )
        case "zones":
            top_zones = top_zone_labels(models["mart_hourly_zone_demand"])
            return Panel(top_zones, "zone", ("trips",), ranked_by="trips")
        case "weather":
            series = ("avg_trips_per_hour", "avg_tip_pct")
            return Panel(
                models["mart_weather_impact"], "weather_category", series, series[0]
            )
        case "revenue":
            series = ("revenue", "revenue_3m_avg")
            return Panel(models["mart_monthly_revenue"], "source_month", series)
        case "quality":
            quality = models["mart_data_quality"]
            return Panel(
                quality, "source_month", tuple(quality.drop("source_month").columns)
            )
    raise ValueError(f"Unknown panel {name!r}. Choose one of {', '.join(PANELS)}.")


def export_panels(models: Models) -> DataFrame:
    """Union the data points of all panels into one long-format DataFrame."""
    points = (
        build_panel(models, name).points().withColumn("panel", F.lit(name))
        for name in PANELS
    )
    return union_all(points).select("panel", "label", "series", "label_order", "value")
