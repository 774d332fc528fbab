"""Physical plans: JVM-only evaluation, no cartesian or nested-loop joins, pushed-down
filters and pruned scans."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import airline, epidemic, music, video

JOBS = [
    epidemic.country_rows_job, epidemic.global_totals_job, epidemic.vaccinated_percentage_job,
    epidemic.peak_infection_job, music.quartile_profile_job, music.track_stream_rank_job,
    music.feature_zscores_job, music.streams_kruskal_by_tempo_job, video.duration_rank_sums_job,
    video.views_kruskal_job, video.verified_any_engagement_job, video.sentiment_chi_square_job,
    video.transcript_sentiment_job, video.engagement_percentiles_job, airline.average_fare_job,
    airline.occupancy_job, airline.route_revenue_job, airline.flight_load_factors_job,
    airline.fare_class_mix_job, epidemic.case_waves_job, epidemic.reproduction_by_continent_job,
    music.release_year_profile_job, video.engagement_rate_by_length_job,
]
BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian_nodes(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not [name for name in BANNED if name in plan]


def test_filter_and_projection_reach_the_scan(spark, small_dir):
    plan = _plan(epidemic.global_totals_job(spark, small_dir))
    assert "PushedFilters: [IsNotNull(continent)]" in plan
    assert "ReadSchema: struct<continent:string,location:string,date:date,new_cases:bigint,new_deaths:string>" in plan


def test_legs_are_aggregated_before_the_join(spark, small_dir):
    plan = _plan(airline.average_fare_job(spark, small_dir))
    join_at = plan.find("Join")
    assert join_at > 0
    below = plan[join_at:]
    assert "partial_sum" in below and "ticket_flights" in below


def test_ordering_buckets_come_from_range_partitioning(spark):
    from quarry.operators.ordering import Key, row_positions

    df = spark.range(500).select("id", (F.col("id") % 37).alias("v"))
    plan = _plan(row_positions(df, [Key("v"), Key("id")], rows_per_bucket=50)[0])
    # The range-partitioned rows are pinned (read back as an existing RDD), the running sums are
    # a window partitioned by bucket, and the offsets are broadcast.
    assert "Scan ExistingRDD" in plan and "hashpartitioning(_bucket" in plan
    assert "BroadcastExchange" in plan


def test_tiles_do_not_move_rows(spark):
    from quarry.operators.ordering import Key, ntile

    plan = _plan(ntile(spark.range(500).select("id", (F.col("id") % 37).alias("v")), 4, [Key("v"), Key("id")]))
    assert "Exchange" not in plan and "Sort" not in plan and "ExistingRDD" not in plan


def test_chi_square_builds_no_grid(spark):
    from quarry.operators.contingency import chi_square

    df = spark.range(1000).select((F.col("id") % 3).alias("r"), (F.col("id") % 4).alias("c"))
    plan = _plan(chi_square(df, "r", "c"))
    assert "Generate" not in plan and "Join" not in plan
    assert not [name for name in BANNED if name in plan]
