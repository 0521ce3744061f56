"""Test upgrade detection on synthetic qualifying sessions."""

import pytest

from stintworks.jobs import reports
from tests.racing_data import lap, write_exports
from tests.support import values

# Event name -> (round number, best lap time per team). Round 3 was cancelled.
ROUNDS = {
    "Zeta GP": (1, {"A": 99, "B": 100, "C": 102}),
    "Alpha GP": (2, {"A": 79.2, "B": 80, "C": 80.784, "D": 81}),
    "Beta GP": (4, {"A": 50, "B": 60, "C": 61}),
    "Wet GP": (5, {"A": 90, "B": 80, "C": 90}),
    "Unnumbered GP": (None, {"A": 90, "B": 70, "C": 90}),
}


def make_qualifying_lap(race, team, time, number=2, **columns):
    q3_fields = {
        "race": race,
        "team": team,
        "lap_time": time,
        "session_type": "Q",
        "segment": "Q3",
    }
    return lap(
        number,
        team,
        **{**q3_fields, "compound": "WET" if "Wet" in race else "SOFT", **columns}
    )


@pytest.fixture
def exports(tmp_path):
    laps = [
        make_qualifying_lap(race, team, time)
        for race, (_, best_laps) in ROUNDS.items()
        for team, time in best_laps.items()
    ]
    invalid_cases = [
        {"deleted": True},
        {"track_status": "12"},
        {"segment": "Q2"},
        {"session_type": "SQ"},
    ]
    invalid_cases += [{"is_accurate": None}, {"pit_in_time": 1.0}, {"lap_time": 0.0}]
    laps += [
        make_qualifying_lap("Alpha GP", "A", 70.0, n, **overrides)
        for n, overrides in enumerate(invalid_cases, start=3)
    ]
    events = [
        {"event_name": r, "year": 2024, "event_number": n}
        for r, (n, _) in ROUNDS.items()
    ]
    write_exports(
        tmp_path,
        event_schedule=events,
        event_rounds=events * 2,
        qualifying_laps=laps * 2,
        session_laps=[lap(2, "B", team="B", lap_time=60.0)],
    )
    return tmp_path


def test_detects_upgrade_from_relative_gain_between_consecutive_dry_rounds(
    spark, exports
):
    signals_df = reports.qualifying_upgrade_detection(spark, str(exports))
    assert values(signals_df, "race", "team", "best_lap_seconds") == sorted(
        (race, *team_best)
        for race, (_, best_laps) in ROUNDS.items()
        for team_best in best_laps.items()
    )
    compared_df = signals_df.filter("gain_pct IS NOT NULL OR is_upgrade IS NOT NULL")
    assert values(
        compared_df, "team", "previous_race", "race", "gain_pct", "is_upgrade"
    ) == [
        ("A", "Zeta GP", "Alpha GP", pytest.approx(0), False),
        ("B", "Zeta GP", "Alpha GP", pytest.approx(0), False),
        ("C", "Zeta GP", "Alpha GP", pytest.approx(1), True),
    ]


def test_comparisons_are_null_without_event_rounds(spark, exports):
    (exports / "event_rounds.parquet").unlink()
    signals_df = reports.qualifying_upgrade_detection(spark, str(exports))
    assert (
        values(signals_df, "previous_race", "gain_pct", "is_upgrade")
        == [(None, None, None)] * 16
    )
