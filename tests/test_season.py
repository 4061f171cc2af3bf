"""A whole season loaded from made-up rows: every row accounted for, and the same tables after a second run."""

from touchline.plans import event_jobs, season_jobs

from .helpers import at, event_row, lineup_row, setup_row, track_row, write_tables

NAN = float("nan")


def situation(i, source="live", match_id=1, stamina=80.0, distance=20.0):
    return (i, source, match_id, "A", 9, at(i), stamina, distance, 1, 80.0, 10)


TABLES = {
    # Side A of match 1 has a correction; side B's latest version is invalid, so nothing of B is stored. Match 2 is invalid.
    "match_setup": [setup_row(1, "A", 2, 4), setup_row(1, "A", 3, 4, updated=5.0), setup_row(1, "B", 1, 4),
                    setup_row(1, "B", -1, 4, updated=5.0), setup_row(2, "A", 1, 0)],
    "lineups": [lineup_row(1, "A", 9, 4), lineup_row(1, "A", 9, 4), lineup_row(2, "A", 9, 4)],
    # A re-delivered row, a dropout that is its key's earliest row, and a glitch.
    "tracking": [track_row(1, 0, "A", 9, 300.0, 300.0), track_row(1, 0, "A", 9, 300.0, 300.0, delay=9.0),
                 track_row(1, 1, "A", 9, None, None), track_row(1, 1, "A", 9, 300.0, 300.0, delay=9.0),
                 track_row(3, 0, "A", 9, -999.0, 300.0), track_row(3, 1, "A", 9, 300.0, 300.0)],
    "match_events": [event_row(1, 1, "A", 9, "pass_completed"), event_row(1, 1, "A", 9, " Pass_Completed ", received_delay=9.0),
                     event_row(1, 2, "A", 9, "foul"), event_row(1, 2, "A", 9, "foul"), event_row(2, 1, "B", 8, "shot_goal")],
    "situations": [situation(1), situation(1), situation(2, stamina=NAN), situation(3, match_id=2), situation(4, "generated", None)],
}
ACCOUNT = [  # rows read, stored, quarantined, repeats, stored without stored rules
    ("lineups", 3, 2, 0, 1, 1), ("match_events", 5, 2, 2, 1, 1), ("match_setup", 5, 1, 2, 2, 0), ("situations", 5, 3, 1, 1, 1),
    ("tracking", 6, 2, 2, 2, 1)]


def _contents(spark, folder):
    names = [(n, s) for n in TABLES for s in (season_jobs.CLEAN, season_jobs.QUARANTINED)]
    return {key: sorted(map(str, season_jobs.read_season(spark, folder, *key).collect())) for key in names} | {
        "report": sorted(map(str, spark.read.parquet(f"{folder}/match_report").collect()))}


def test_every_row_is_accounted_for_and_a_second_run_changes_nothing(spark, tmp_path):
    data, out = write_tables(spark, str(tmp_path / "data"), TABLES), str(tmp_path / "season")
    assert sorted(map(tuple, season_jobs.load_season(spark, data, out).collect())) == ACCOUNT
    first = _contents(spark, out)
    assert len(first["match_events", season_jobs.QUARANTINED]) == 2
    assert "stamina:null" in first["situations", season_jobs.QUARANTINED][0]
    assert first["report"] == sorted(map(str, event_jobs.match_report(spark, data).select(*event_jobs.REPORT_COLS).collect()))
    assert sorted(map(tuple, season_jobs.load_season(spark, data, out).collect())) == ACCOUNT
    assert _contents(spark, out) == first


def test_empty_tables_have_their_rows(spark, tmp_path):
    data, out = write_tables(spark, str(tmp_path / "none"), {}), str(tmp_path / "season")
    assert sorted(map(tuple, season_jobs.load_season(spark, data, out).collect())) == [(n, 0, 0, 0, 0, 0) for n in sorted(TABLES)]
    assert season_jobs.read_season(spark, out, "tracking").count() == 0
