import pytest

from quarry.plans import epidemic as E
from tests.compare import assert_matches_sql

CASES = [
    (E.panel_audit_job, E.PANEL_AUDIT_SQL),
    (E.daily_panel_job, E.DAILY_PANEL_SQL),
    (E.fatality_by_delay_job, E.FATALITY_BY_DELAY_SQL),
    (E.testing_positivity_job, E.TESTING_POSITIVITY_SQL),
    (E.reproduction_by_continent_job, E.REPRODUCTION_BY_CONTINENT_SQL),
    (E.case_waves_job, E.CASE_WAVES_SQL),
    (E.country_rows_job, E.COUNTRY_ROWS_SQL),
    (E.case_timeline_job, E.CASE_TIMELINE_SQL),
    (E.death_percentage_job, E.DEATH_PERCENTAGE_SQL),
    (E.infection_percentage_job, E.INFECTION_PERCENTAGE_SQL),
    (E.peak_infection_job, E.PEAK_INFECTION_SQL),
    (E.infection_timeline_job, E.INFECTION_TIMELINE_SQL),
    (E.deaths_by_country_job, E.DEATHS_BY_COUNTRY_SQL),
    (E.continent_peak_deaths_job, E.CONTINENT_PEAK_DEATHS_SQL),
    (E.global_totals_job, E.GLOBAL_TOTALS_SQL),
    (E.continent_total_deaths_job, E.CONTINENT_TOTAL_DEATHS_SQL),
    (E.rolling_vaccinations_job, E.ROLLING_VACCINATIONS_SQL),
    (E.vaccinated_percentage_job, E.VACCINATED_PERCENTAGE_SQL),
    (E.exploration_run_job, E.EXPLORATION_RUN_SQL),
    (E.dashboard_extract_job, E.DASHBOARD_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


def test_ordered_outputs(spark, small_dir):
    rows = E.country_rows_job(spark, small_dir).select("location", "date").collect()
    assert [tuple(r) for r in rows] == sorted(tuple(r) for r in rows)
    deaths = [r.total_death_count for r in E.deaths_by_country_job(spark, small_dir).collect()]
    present = [d for d in deaths if d is not None]
    assert present == sorted(present, reverse=True)
    assert deaths[len(present):] == [None] * (len(deaths) - len(present))
