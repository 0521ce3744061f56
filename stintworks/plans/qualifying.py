"""Use Q3 lap times as a baseline to detect car upgrades and measure race pace loss.

In Q3 every car runs on low fuel and new tyres at full pace, so these laps are the most comparable.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintworks.functions.racing import (
    SAFETY_CAR_CODES,
    YELLOW_FLAG_CODES,
    has_track_status,
)
from stintworks.operators.lookups import lookup_join, with_group_min
from stintworks.operators.ordering import with_row_number
from stintworks.operators.quantiles import group_quantiles
from stintworks.plans.grain import CAR_KEYS, SESSION_KEYS
from stintworks.sources.workspace import materialize

FINAL_SEGMENT = "Q3"
RAIN_COMPOUNDS = ("INTERMEDIATE", "WET")
# Gain relative to the field, in percent of lap time, that a circuit change alone rarely explains.
UPGRADE_GAIN_PCT = 0.3
# With fewer teams, a single team's improvement would shift the median it is compared against.
MIN_TEAMS = 3


def baseline_laps(qualifying: DataFrame) -> DataFrame:
    """Return each car's fastest clean Q3 lap as ``baseline_seconds``, taking the earliest on a tie.

    A clean lap is a flying lap with a valid, accurate time that was neither deleted nor run under
    a yellow flag or safety car.
    """
    lap_time = F.col("lap_time")
    clean_laps = qualifying.filter(
        (F.col("segment") == FINAL_SEGMENT)
        & (lap_time > 0)
        & (lap_time < float("inf"))
        & F.col("is_accurate")
        & ~F.col("deleted")
        & F.coalesce("pit_in_time", "pit_out_time").isNull()
        & ~has_track_status(F.col("track_status"), YELLOW_FLAG_CODES + SAFETY_CAR_CODES)
    )
    lap = F.struct(
        F.col("driver").alias("driver_code"),
        "team",
        "compound",
        lap_time.alias("baseline_seconds"),
    )
    fastest_lap = F.min_by(lap, F.struct(lap_time, "lap_number"))
    return (
        clean_laps.groupBy(*CAR_KEYS)
        .agg(fastest_lap.alias("lap"))
        .select(*CAR_KEYS, "lap.*")
    )


def upgrade_signals(
    baselines: DataFrame, rounds: DataFrame, min_gain_pct: float = UPGRADE_GAIN_PCT
) -> DataFrame:
    """Compute the pace gain since the previous round for each team and event in ``baseline_laps``.

    Lap times aren't comparable across circuits, but their ratios are. ``field_ratio`` is the median
    ratio of this round's best lap to the previous round's, among teams that reached Q3 in both.
    ``gain_pct`` is the percentage by which a team's ratio is below that median. It and
    ``is_upgrade`` are null unless the two events are consecutive in ``rounds``, both laps were run
    on dry tyres and at least ``MIN_TEAMS`` teams can be compared.
    """
    on_rain_tyres = F.coalesce(F.col("compound").isin(*RAIN_COMPOUNDS), F.lit(False))
    best_lap = F.min(
        F.struct(F.col("baseline_seconds").alias("seconds"), on_rain_tyres.alias("wet"))
    )
    event_numbers = rounds.select(
        "year", F.col("event_name").alias("race"), "event_number"
    ).distinct()
    team_best_laps = (
        baselines.filter(F.col("team").isNotNull())
        .groupBy(*SESSION_KEYS, "team")
        .agg(best_lap.alias("best"))
    )
    team_rounds = lookup_join(
        team_best_laps, event_numbers, SESSION_KEYS, "left", spread_by=["team"]
    )

    event_number = F.col("event_number").cast("long")
    season_window = Window.partitionBy("team", "year").orderBy(event_number)
    current_round = season_window.rangeBetween(0, 0)
    previous_round = season_window.rangeBetween(-1, -1)
    event_count = F.count("*")
    is_consecutive = (
        (event_number > 1)
        & (event_count.over(current_round) == 1)
        & (event_count.over(previous_round) == 1)
    )
    previous_result = F.when(
        is_consecutive, F.first(F.struct("race", "best")).over(previous_round)
    )
    both_dry = ~F.col("best.wet") & ~F.col("previous.best.wet")
    lap_ratios = team_rounds.withColumn("previous", previous_result).select(
        *SESSION_KEYS,
        "team",
        "event_number",
        F.col("best.seconds").alias("best_lap_seconds"),
        F.col("previous.race").alias("previous_race"),
        F.col("previous.best.seconds").alias("previous_best_lap_seconds"),
        F.when(both_dry, F.col("best.seconds") / F.col("previous.best.seconds")).alias(
            "ratio"
        ),
    )
    lap_ratios = materialize(lap_ratios, "qualifying_steps")

    race_pair_keys = [*SESSION_KEYS, "previous_race"]
    field_medians = group_quantiles(
        lap_ratios, "ratio", {"field_ratio": 0.5}, by=race_pair_keys
    )
    team_count = F.coalesce("observations", F.lit(0))
    gain_pct = F.when(
        team_count >= MIN_TEAMS, 100 * (1 - F.col("ratio") / F.col("field_ratio"))
    )
    return lookup_join(
        lap_ratios, field_medians, race_pair_keys, "left", spread_by=["team"]
    ).select(
        *lap_ratios.drop("ratio").columns,
        team_count.alias("teams_compared"),
        "field_ratio",
        gain_pct.alias("gain_pct"),
        (gain_pct >= min_gain_pct).alias("is_upgrade"),
    )


def race_pace_against_baseline(baselines: DataFrame, race_laps: DataFrame) -> DataFrame:
    """Return each car's baseline, its rank in the event and its pace loss over ``race_laps``."""
    sort_cols = ["baseline_seconds", "driver_number"]
    numbered = with_row_number(baselines, "place", by=SESSION_KEYS, order=sort_cols)
    tie_keys = [*SESSION_KEYS, "baseline_seconds"]
    ranked = with_group_min(
        numbered, "place", "rank", by=tie_keys, spread_by=["driver_number"]
    )
    race_pace = (
        race_laps.filter(F.abs("lap_time_seconds") < float("inf"))
        .groupBy(*CAR_KEYS)
        .agg(
            F.count("*").alias("laps"),
            F.avg("lap_time_seconds").alias("race_pace_seconds"),
        )
    )
    return ranked.join(race_pace, CAR_KEYS, "left").select(
        *CAR_KEYS,
        "driver_code",
        "team",
        "baseline_seconds",
        F.col("rank").cast("int").alias("baseline_rank"),
        F.coalesce("laps", F.lit(0)).alias("race_laps"),
        "race_pace_seconds",
        (100 * (F.col("race_pace_seconds") / F.col("baseline_seconds") - 1)).alias(
            "pace_loss_pct"
        ),
    )
