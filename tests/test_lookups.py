"""Vaccination coverage against its reference SQL, and the lookup of named tracks on a few rows."""

import pytest

from quarry.plans import epidemic, music
from quarry.sources import load_table
from tests.compare import assert_matches_sql


def test_vaccination_coverage(spark, small_dir):
    assert_matches_sql(epidemic.vaccination_coverage_job(spark, small_dir), small_dir, epidemic.VACCINATION_COVERAGE_SQL)


def test_named_tracks(spark, small_dir):
    tracks = load_table(spark, small_dir, "tracks")
    title = tracks.where("bpm is not null").first()["track_name"]
    found = music.named_tracks(tracks, [title, title, "no such title"]).collect()
    assert len(found) == tracks.where(tracks.track_name == title).count()
    mean, deviation = tracks.selectExpr("avg(bpm)", "stddev(bpm)").first()
    for row in found:
        if row.bpm is not None:
            assert row.z_score_bpm == pytest.approx((row.bpm - mean) / deviation)
