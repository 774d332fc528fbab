"""Named Parquet tables in a folder, one ``<name>.parquet`` per table.

The study tables are read under declared schemas. A table that lacks a column which the studies
expect fails when it is first loaded, where Spark alone would read the column as NULL. The import
audits read the stored schema instead, since reporting it is their purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EPIDEMIC_TABLES = ("epi_cases", "epi_vaccinations")
MUSIC_TABLES = ("tracks",)
VIDEO_TABLES = ("videos", "word_valence")
AIRLINE_TABLES = (
    "bookings",
    "tickets",
    "flights",
    "ticket_flights",
    "boarding_passes",
    "aircraft_models",
    "seats",
)
STUDY_TABLES = EPIDEMIC_TABLES + MUSIC_TABLES + VIDEO_TABLES + AIRLINE_TABLES

# Column names and types of the study tables, in stored order.
DECLARED_SCHEMAS = {
    "epi_cases": "iso_code string, continent string, location string, date date, population bigint, "
    "total_cases bigint, new_cases bigint, total_deaths string, new_deaths string, reproduction_rate double",
    "epi_vaccinations": "iso_code string, continent string, location string, date date, new_tests string, "
    "total_tests bigint, positive_rate double, new_vaccinations string, total_vaccinations bigint, "
    "people_vaccinated bigint, people_fully_vaccinated bigint, stringency_index double",
    "tracks": "track_id bigint, track_name string, artist_name string, artist_count int, released_year int, "
    "released_month int, released_day int, in_playlists int, in_charts int, streams bigint, bpm int, "
    "musical_key string, mode string, danceability_percent int, valence_percent int, energy_percent int, "
    "acousticness_percent int, instrumentalness_percent int, liveness_percent int, speechiness_percent int",
    "videos": "video_id bigint, claim_status string, video_duration_sec int, video_transcription_text string, "
    "verified_status string, author_ban_status string, video_view_count bigint, video_like_count bigint, "
    "video_share_count bigint, video_download_count bigint, video_comment_count bigint, sentiment string",
    "word_valence": "token string, valence double, sd double, ratings array<int>",
    "bookings": "book_ref string, book_date string, total_amount decimal(12,2)",
    "tickets": "ticket_no string, book_ref string, passenger_id string, passenger_name string, contact_data string",
    "flights": "flight_id bigint, flight_no string, scheduled_departure string, scheduled_arrival string, "
    "departure_airport string, arrival_airport string, status string, aircraft_code string, "
    "actual_departure string, actual_arrival string",
    "ticket_flights": "ticket_no string, flight_id bigint, fare_conditions string, amount decimal(12,2)",
    "boarding_passes": "ticket_no string, flight_id bigint, boarding_no int, seat_no string",
    "aircraft_models": "aircraft_code string, model string, range int",
    "seats": "aircraft_code string, seat_no string, fare_conditions string",
}


# Tables whose stored columns were compared with the declared ones.
_complete: set[str] = set()


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str, *, declared: bool = True) -> DataFrame:
    """All rows and columns of a named table; projections and filters reach the scan.

    Study tables are read under their declared schema unless ``declared`` is false; other
    names are read with the schema stored in the files.
    """
    path = table_path(folder, name)
    if not declared or name not in DECLARED_SCHEMAS:
        return spark.read.parquet(path)
    table = spark.read.schema(DECLARED_SCHEMAS[name]).parquet(path)
    if path not in _complete:
        missing = set(table.columns) - set(spark.read.parquet(path).columns)
        if missing:
            raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
        _complete.add(path)
    return table


def load_tables(
    spark: SparkSession, folder: str, names=STUDY_TABLES, *, declared: bool = True
) -> dict[str, DataFrame]:
    """Mapping of table name to DataFrame for several tables of one folder."""
    return {name: load_table(spark, folder, name, declared=declared) for name in names}
