"""Detect each circuit's high-load corners from telemetry and compute per-lap corner features.

Tyre wear is concentrated in a few corners, which average lap speed does not capture. No track map
is needed: averaging all cars' samples by lap distance gives the speed profile and the racing line.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintworks.functions.numeric import safe_ratio
from stintworks.operators.lookups import selective_join
from stintworks.operators.salts import SaltColumns
from stintworks.operators.unions import union_all
from stintworks.plans.grain import SESSION_KEYS
from stintworks.plans.staging import STAGED_NAMES
from stintworks.sources.workspace import materialize

GRAVITY = 9.80665
KMH_PER_MS = 3.6


@dataclass(frozen=True)
class CornerRule:
    """Thresholds for detecting high-load corners.

    The lap is binned into steps of ``step_m``. A corner spans ``zone_steps`` either side of its
    apex, the slowest step within twice that distance, so corners never overlap. A corner is
    high-load if its apex is at least ``min_speed_drop`` km/h slower than the fastest step within
    four times that distance, or if lateral acceleration there is at least ``min_lateral_g``.
    """

    step_m: float = 50.0
    zone_steps: int = 4
    min_speed_drop: float = 50.0
    min_lateral_g: float = 3.0


def track_corners(telemetry: DataFrame, rule: CornerRule = CornerRule()) -> DataFrame:
    """Return one row per race and high-load corner, numbered in track order.

    The windows run over one aggregated row per circuit step, regardless of the number of cars.
    """
    profile = (
        _moving_samples(telemetry, rule)
        .groupBy(*SESSION_KEYS, "step")
        .agg(
            F.round(F.avg("speed_kmh"), 3).alias("speed"),
            F.struct(F.avg("pos_x").alias("x"), F.avg("pos_y").alias("y")).alias(
                "point"
            ),
        )
    )
    track_window = Window.partitionBy(*SESSION_KEYS).orderBy("step")

    def make_zone_window(num_zones: int):
        return track_window.rangeBetween(
            -num_zones * rule.zone_steps, num_zones * rule.zone_steps
        )

    speed = F.col("speed")
    half_zone = max(1, rule.zone_steps // 2)
    curvature = _curvature(
        F.lag("point", half_zone).over(track_window),
        F.col("point"),
        F.lead("point", half_zone).over(track_window),
    )
    step_metrics = profile.withColumns(
        {
            "slowest_step": F.min(F.struct("speed", "step")).over(make_zone_window(2))[
                "step"
            ],
            "speed_drop_kmh": F.max(speed).over(make_zone_window(4)) - speed,
            "lateral_g": (speed / KMH_PER_MS) ** 2 * curvature / GRAVITY,
        }
    )
    is_hard_braking = F.col("speed_drop_kmh") >= rule.min_speed_drop
    is_high_lateral_g = F.col("lateral_g") >= rule.min_lateral_g
    is_apex = F.col("step") == F.col("slowest_step")
    return step_metrics.filter(is_apex & (is_hard_braking | is_high_lateral_g)).select(
        *SESSION_KEYS,
        F.row_number().over(track_window).alias("corner_number"),
        ((F.col("step") + 0.5) * rule.step_m).alias("apex_distance_m"),
        F.col("point.x").alias("apex_x"),
        F.col("point.y").alias("apex_y"),
        speed.alias("field_apex_speed_kmh"),
        "speed_drop_kmh",
        "lateral_g",
    )


def corner_features(
    telemetry: DataFrame,
    corners: DataFrame,
    rule: CornerRule = CornerRule(),
    spread_by: SaltColumns = ("driver_code",),
) -> DataFrame:
    """Return each lap's minimum speed in each of the ``track_corners`` where it has samples.

    Samples are prefiltered to the corner steps before any shuffle.
    """
    apex_step = F.floor(F.col("apex_distance_m") / rule.step_m)
    zone = F.sequence(apex_step - rule.zone_steps, apex_step + rule.zone_steps)
    corner_steps = materialize(
        corners.withColumn("step", F.explode(zone)), "corner_steps"
    )
    samples = _moving_samples(telemetry, rule).dropna(
        subset=["driver_code", "lap_number"]
    )
    return (
        selective_join(
            samples, corner_steps, [*SESSION_KEYS, "step"], spread_by=spread_by
        )
        .groupBy(
            *SESSION_KEYS,
            "driver_code",
            "lap_number",
            *corners.drop(*SESSION_KEYS).columns,
        )
        .agg(F.min("speed_kmh").alias("min_speed_kmh"), F.count("*").alias("samples"))
    )


def union_traces(telemetry: DataFrame, traces: DataFrame) -> DataFrame:
    """Union staged telemetry with raw full-rate ``traces`` from a second logger.

    Distances and speeds are comparable across the two sources, but positions are not. Only trace
    positions are kept, because only the traces are sampled densely enough to estimate curvature.
    """
    without_positions = telemetry.drop("pos_x", "pos_y")
    return union_all([without_positions, traces.withColumnsRenamed(STAGED_NAMES)])


def _moving_samples(telemetry: DataFrame, rule: CornerRule) -> DataFrame:
    """Keep samples with positive speed and non-negative distance, and bin them into steps.

    Samples before the start line belong to another lap, and a stationary car looks like a corner.
    """
    moving = telemetry.filter((F.col("speed_kmh") > 0) & (F.col("distance_m") >= 0))
    return moving.withColumn("step", F.floor(F.col("distance_m") / rule.step_m))


def _curvature(a: Column, b: Column, c: Column) -> Column:
    """Return the curvature (1 / radius) of the circle through three points."""

    def distance(p: Column, q: Column) -> Column:
        return F.hypot(q["x"] - p["x"], q["y"] - p["y"])

    cross = (b["x"] - a["x"]) * (c["y"] - a["y"]) - (b["y"] - a["y"]) * (
        c["x"] - a["x"]
    )
    return safe_ratio(
        F.abs(cross) * 2, distance(a, b) * distance(b, c) * distance(a, c)
    )
