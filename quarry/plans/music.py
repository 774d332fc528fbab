"""Music chart study: streams against tempo and audio features.

Input is ``tracks``, one row per chart entry; repeated entries of a song are separate rows
and all count. Tempo bands have inclusive bounds and the first matching band wins.

Plans: whole-table statistics are a single aggregate attached as scalar subqueries; the
stream quartiles and ranks use the bucketed global ordering of ``quarry.operators.ordering``
instead of an unpartitioned window; per-artist figures pre-aggregate per (artist, band)
so an artist with very many entries is collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import band_order, percentage, range_bucket, strip_space
from quarry.operators.moments import correlations, zscores
from quarry.operators.neighbours import nearest_rows
from quarry.operators.ordering import Key, global_rank, ntile
from quarry.operators.ranktests import kruskal_wallis
from quarry.operators.regression import linear_regression
from quarry.operators.scalars import row_scalar
from quarry.operators.sketches import approx_percent_rank
from quarry.sources.staging import replace_tables
from quarry.sources.tables import load_table
from quarry.workspace import workspace

# Tempo bands: inclusive bpm bounds and labels, in sort order.
TEMPO_BANDS = [
    (60, 80, "60-80 bpm"),
    (81, 100, "80-100 bpm"),
    (101, 120, "100-120 bpm"),
    (121, 140, "120-140 bpm"),
    (141, 160, "140-160 bpm"),
    (161, None, "160+ bpm"),
]
TEMPO_LABELS = [label for _, _, label in TEMPO_BANDS]
CATCH_ALL = "160+ bpm"

# Quartile labels for tiles 1 to 4 of streams in descending order.
QUARTILE_PERCENTS = ("energy", "danceability", "valence", "acousticness", "liveness", "instrumentalness")
QUARTILE_LABELS = [
    "Upper Quartile",
    "Second Interquartile Range",
    "Third Interquartile Range",
    "Lower Quartile",
]

FEATURES = {
    "bpm_stream_correlation": "bpm",
    "energy_stream_correlation": "energy_percent",
    "danceability_stream_correlation": "danceability_percent",
    "valence_stream_correlation": "valence_percent",
    "acoustic_stream_correlation": "acousticness_percent",
    "liveness_stream_correlation": "liveness_percent",
    "instrumentalness_stream_correlation": "instrumentalness_percent",
}

ZSCORE_FEATURES = {
    "bpm_abs_zscore": "bpm",
    "energy_abs_zscore": "energy_percent",
    "danceability_abs_zscore": "danceability_percent",
    "valence_abs_zscore": "valence_percent",
    "instrumentalness_abs_zscore": "instrumentalness_percent",
    "liveness_abs_zscore": "liveness_percent",
    "speechiness_abs_zscore": "speechiness_percent",
}

# What a track sounds like: tempo and audio percentages.
SOUND = (
    "bpm", "energy_percent", "danceability_percent", "valence_percent", "instrumentalness_percent", "liveness_percent",
    "speechiness_percent",
)


def tempo_band(bpm: str = "bpm", *, catch_all: bool = False) -> F.Column:
    """Tempo band label. With ``catch_all`` every bpm outside 60-160 (NULL included) is
    ``160+ bpm``; otherwise only bpm above 160 is, and bpm below 60 or NULL has no band."""
    if catch_all:
        return range_bucket(bpm, TEMPO_BANDS[:-1], default=CATCH_ALL)
    return range_bucket(bpm, TEMPO_BANDS)


def streams_by_tempo(tracks: DataFrame) -> DataFrame:
    """Average streams per tempo band with the band's sort position."""
    banded = tracks.select(tempo_band(catch_all=True).alias("bpm_range"), "streams")
    return (
        banded.groupBy("bpm_range")
        .agg(F.avg("streams").alias("avg_streams"))
        .withColumn("sort_order", band_order("bpm_range", TEMPO_LABELS).cast("int"))
        .orderBy("sort_order")
    )


def feature_correlations(tracks: DataFrame) -> DataFrame:
    """One row: Pearson correlation of streams with bpm and six audio percentages."""
    return correlations(tracks, {out: ("streams", col) for out, col in FEATURES.items()})


def stream_regression(tracks: DataFrame) -> DataFrame:
    """How streams go with tempo and six audio percentages when all are considered together."""
    return linear_regression(tracks, "streams", list(FEATURES.values()))


def artist_credits(tracks: DataFrame) -> DataFrame:
    """Per credited artist: entries alone and with others, distinct partners, and the streams of either kind.

    Names are separated by commas and compared without case; every entry counts in full for each of its
    artists. Partners come from the pairs within single entries, so nothing grows with an artist's entries.
    """
    names = F.transform(F.split(F.lower("artist_name"), ","), strip_space)
    entries = tracks.select(F.array_distinct(F.filter(names, lambda x: x != "")).alias("_names"), "streams")
    credits = entries.select(F.explode("_names").alias("artist"), "_names", "streams", (F.size("_names") == 1).alias("_solo"))
    solo, joint = F.when(F.col("_solo"), F.col("streams")), F.when(~F.col("_solo"), F.col("streams"))
    totals = credits.groupBy("artist").agg(
        F.count_if("_solo").alias("solo_entries"),
        F.count_if(~F.col("_solo")).alias("joint_entries"),
        F.coalesce(F.sum(F.col("streams").cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)").alias("total_streams"),
        F.avg(solo).alias("avg_solo_streams"),
        F.avg(joint).alias("avg_joint_streams"),
    )
    pairs = credits.where(~F.col("_solo")).select("artist", F.explode("_names").alias("_other")).where("artist != _other").distinct()
    partners = pairs.groupBy("artist").agg(F.count(F.lit(1)).alias("partners"))
    return totals.join(partners, "artist", "left").select(
        "artist", "solo_entries", "joint_entries", F.coalesce("partners", F.lit(0)).alias("partners"),
        "total_streams", "avg_solo_streams", "avg_joint_streams",
    )


def quartile_profile(tracks: DataFrame, **ordering) -> DataFrame:
    """Mean features and streams per quartile of streams (descending, ties by track_id)."""
    tiled = ntile(
        tracks.select("track_id", "streams", "bpm", *[f"{name}_percent" for name in QUARTILE_PERCENTS]),
        4,
        [Key("streams", descending=True), Key("track_id")],
        out="tile",
        **ordering,
    )
    label = F.element_at(F.array(*[F.lit(x) for x in QUARTILE_LABELS]), F.col("tile"))
    means = tiled.groupBy("tile").agg(
        F.avg("bpm").alias("avg_bpm"),
        F.avg("energy_percent").alias("avg_energy"),
        F.avg("danceability_percent").alias("avg_danceability"),
        F.avg("valence_percent").alias("avg_valence"),
        F.avg("acousticness_percent").alias("avg_acousticness"),
        F.avg("liveness_percent").alias("avg_liveness"),
        F.avg("instrumentalness_percent").alias("avg_instrumentalness"),
        F.avg("streams").alias("avg_streams"),
    )
    return means.orderBy("tile").select(
        label.alias("stream_bucket"), *[c for c in means.columns if c != "tile"]
    )


def artist_band_counts(tracks: DataFrame) -> DataFrame:
    """Per exact artist_name: number of distinct tempo bands used and mean streams."""
    per_band = (
        tracks.select("artist_name", tempo_band().alias("band"), "streams")
        .groupBy("artist_name", "band")
        .agg(F.sum("streams").alias("_sum"), F.count("streams").alias("_n"))
    )
    return per_band.groupBy("artist_name").agg(
        F.count("band").alias("bpm_bucket_count"),
        F.when(F.sum("_n") > 0, F.sum("_sum").cast("double") / F.sum("_n")).alias(
            "artist_avg_streams"
        ),
    )


def artist_versatility(tracks: DataFrame) -> DataFrame:
    """Mean of artists' mean streams per number of distinct tempo bands they use."""
    return (
        artist_band_counts(tracks)
        .groupBy("bpm_bucket_count")
        .agg(F.avg("artist_avg_streams").alias("avg_streams"))
    )


def feature_zscores(tracks: DataFrame) -> DataFrame:
    """Absolute sample z-scores of seven features over complete-case tracks, by streams."""
    kept = tracks.dropna(subset=list(ZSCORE_FEATURES.values())).select(
        "track_id",
        "bpm",
        "streams",
        "energy_percent",
        "danceability_percent",
        "valence_percent",
        "instrumentalness_percent",
        "liveness_percent",
        "speechiness_percent",
        "track_name",
        "artist_name",
    )
    scored = zscores(kept, ZSCORE_FEATURES, absolute=True)
    return scored.orderBy(F.col("streams").asc_nulls_last(), "track_id")


def feature_outliers(tracks: DataFrame, threshold: float = 1.5) -> DataFrame:
    """Complete-case tracks with an absolute feature z-score above ``threshold``."""
    scored = feature_zscores(tracks)
    largest = F.greatest(*[F.col(c) for c in ZSCORE_FEATURES])
    return (
        scored.withColumn("max_abs_zscore", largest)
        .where(F.col("max_abs_zscore") > threshold)
        .select("track_id", "track_name", "artist_name", "bpm", "streams", "max_abs_zscore")
        .orderBy(F.col("max_abs_zscore").desc(), "track_id")
    )


def bpm_outlier_report(tracks: DataFrame, threshold: float = 1.5) -> DataFrame:
    """Tracks whose bpm z-score (sample, over all rows) exceeds ``threshold`` in absolute
    value, with the artist's tempo band count and signed z-scores of streams and bpm."""
    return _tempo_report(tracks, F.abs(F.col("z_score_bpm")) > threshold)


# Titles that the tempo study looks up by default.
NAMED_TITLES = (
    "Sugar", "Lemon", "Winter", "Cherry", "Midnight", "Ocean", "Gold", "Echo", "Paper", "Arrow", "Storm"
)


def named_tracks(tracks: DataFrame, titles: Sequence[str] = NAMED_TITLES) -> DataFrame:
    """Tracks with one of the exact ``titles``, with the columns of the outlier report."""
    return _tempo_report(tracks, F.col("track_name").isin(*titles))


def _tempo_report(tracks: DataFrame, chosen: Column) -> DataFrame:
    """Chosen tracks by bpm; z-scores are taken over all tracks."""
    scored = zscores(tracks, {"z_score_streams": "streams", "z_score_bpm": "bpm"})
    outliers = scored.where(chosen).select(
        "track_id", "artist_name", "track_name", "bpm", "streams", "z_score_streams", "z_score_bpm"
    )
    bands = artist_band_counts(tracks).select("artist_name", "bpm_bucket_count")
    return (
        outliers.join(bands, "artist_name", "left")
        .select(
            "track_id",
            "artist_name",
            "track_name",
            "bpm",
            "streams",
            "bpm_bucket_count",
            "z_score_streams",
            "z_score_bpm",
        )
        .orderBy(F.col("bpm").asc_nulls_last(), "track_id")
    )


def bpm_study_run(tracks: DataFrame, target: str, threshold: float = 1.5) -> DataFrame:
    """The tempo study end to end: writes each intermediate result under ``target`` and
    returns the bpm outlier report."""
    written = replace_tables(
        {
            "streams_by_tempo": streams_by_tempo(tracks),
            "feature_correlations": feature_correlations(tracks),
            "quartile_profile": quartile_profile(tracks),
            "artist_versatility": artist_versatility(tracks),
            "feature_zscores": feature_zscores(tracks),
            "bpm_outliers": bpm_outlier_report(tracks, threshold),
        },
        target,
    )
    return written["bpm_outliers"].orderBy(F.col("bpm").asc_nulls_last(), "track_id")


def streams_kruskal_by_tempo(tracks: DataFrame) -> DataFrame:
    """Kruskal-Wallis test of streams across tempo bands (average ranks, tie correction)."""
    banded = tracks.select(tempo_band().alias("band"), "streams")
    return kruskal_wallis(banded, "band", "streams", ties="average")


def track_stream_rank(tracks: DataFrame) -> DataFrame:
    """Table-wide rank of every track by streams, most streamed first, NULLs last."""
    ranked = global_rank(
        tracks.select("track_id", "streams"),
        "streams",
        descending=True,
        min_rank="stream_rank",
        avg_rank="stream_avg_rank",
    )
    return ranked.select(
        "track_id",
        "streams",
        F.col("stream_rank").cast("bigint").alias("stream_rank"),
        F.col("stream_avg_rank").cast("double").alias("stream_avg_rank"),
    )


def approx_track_stream_rank(tracks: DataFrame) -> DataFrame:
    """Estimated fraction of tracks with fewer streams, for very large catalogues."""
    return approx_percent_rank(tracks.select("track_id", "streams"), "streams")


# Jobs over a folder of tables -------------------------------------------------------------


def repeated_entries(tracks: DataFrame) -> DataFrame:
    """Songs that chart under more than one entry: per title and artist compared after
    trimming spaces and ignoring case, the number of entries, the lowest track id, exact total
    streams and the spread between the highest and lowest streams (NULL streams left out).

    One aggregation keyed by the normalised pair, partial per task, so an artist with many
    entries is collapsed before the shuffle; no list of ids is gathered per song.
    """
    keyed = tracks.select(
        F.lower(F.trim("track_name")).alias("title_key"),
        F.lower(F.trim("artist_name")).alias("artist_key"),
        "track_id",
        "streams",
    )
    grouped = keyed.groupBy("title_key", "artist_key").agg(
        F.count(F.lit(1)).alias("entries"),
        F.min("track_id").alias("first_track_id"),
        F.sum(F.col("streams").cast("decimal(38,0)")).alias("total_streams"),
        (F.max("streams") - F.min("streams")).alias("stream_spread"),
    )
    return grouped.where(F.col("entries") > 1).orderBy(
        F.col("entries").desc(), "title_key", "artist_key"
    )


def similar_tracks(tracks: DataFrame, k: int = 10) -> DataFrame:
    """Per track the ``k`` others that sound most like it, nearest first.

    Compares tempo and six audio percentages, each standardised over the tracks that have all of them; other
    tracks take no part. Entries of one song (title and artist compared after trimming spaces and ignoring
    case) never match each other.
    """
    complete = tracks.dropna(subset=list(SOUND))
    scaled = zscores(complete, {f"{c}_z": c for c in SOUND}, constant_as_zero=True)
    song = F.to_json(F.array(F.lower(F.trim("track_name")), F.lower(F.trim("artist_name"))))
    near = nearest_rows(scaled.withColumn("song", song), "track_id", [f"{c}_z" for c in SOUND], "song", k)
    return near.withColumnRenamed("neighbour", "similar_track_id")


def key_mode_profile(tracks: DataFrame) -> DataFrame:
    """Per musical key and mode (NULL key is a group of its own): chart entries and the means
    of streams, danceability, energy and valence over non-NULL values."""
    return tracks.groupBy("musical_key", "mode").agg(
        F.count(F.lit(1)).alias("track_count"),
        F.avg("streams").alias("avg_streams"),
        F.avg("danceability_percent").alias("avg_danceability"),
        F.avg("energy_percent").alias("avg_energy"),
        F.avg("valence_percent").alias("avg_valence"),
    ).orderBy(F.col("musical_key").asc_nulls_last(), "mode")


def release_year_profile(tracks: DataFrame) -> DataFrame:
    """Per release year: chart entries, mean and total streams, and the year's share of all
    streams in percent.

    Every row counts as stored (a song charting under several ids counts each time); NULL
    streams are left out of the mean and the sums. Totals are exact decimals. The share's
    denominator is summed from the per-year totals, one row per year, not from the tracks.
    """
    per_year = tracks.groupBy("released_year").agg(
        F.count(F.lit(1)).alias("track_count"),
        F.avg("streams").alias("avg_streams"),
        F.sum(F.col("streams").cast("decimal(38,0)")).alias("total_streams"),
    )
    everything = row_scalar(per_year.agg(F.sum("total_streams").alias("all")))["all"]
    return per_year.select(
        "released_year",
        "track_count",
        "avg_streams",
        "total_streams",
        percentage(F.col("total_streams"), everything).alias("stream_share_pct"),
    ).orderBy("released_year")


def _tracks(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "tracks")


def repeated_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_entries(_tracks(spark, folder))


def similar_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    return similar_tracks(_tracks(spark, folder))


def key_mode_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return key_mode_profile(_tracks(spark, folder))


def release_year_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return release_year_profile(_tracks(spark, folder))


def named_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    return named_tracks(load_table(spark, folder, "tracks"))


def streams_by_tempo_job(spark: SparkSession, folder: str) -> DataFrame:
    return streams_by_tempo(_tracks(spark, folder))


def feature_correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    return feature_correlations(_tracks(spark, folder))


def stream_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    return stream_regression(load_table(spark, folder, "tracks"))


def artist_credits_job(spark: SparkSession, folder: str) -> DataFrame:
    return artist_credits(_tracks(spark, folder))


def quartile_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return quartile_profile(_tracks(spark, folder))


def artist_versatility_job(spark: SparkSession, folder: str) -> DataFrame:
    return artist_versatility(_tracks(spark, folder))


def feature_zscores_job(spark: SparkSession, folder: str) -> DataFrame:
    return feature_zscores(_tracks(spark, folder))


def feature_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    return feature_outliers(_tracks(spark, folder))


def bpm_study_run_job(spark: SparkSession, folder: str) -> DataFrame:
    return bpm_study_run(_tracks(spark, folder), workspace(spark, "music_bpm_study", folder))


def streams_kruskal_by_tempo_job(spark: SparkSession, folder: str) -> DataFrame:
    return streams_kruskal_by_tempo(_tracks(spark, folder))


def track_stream_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return track_stream_rank(_tracks(spark, folder))


def approx_track_stream_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_track_stream_rank(_tracks(spark, folder))


# Reference SQL (DuckDB) --------------------------------------------------------------------


def _band_sql(catch_all: bool) -> str:
    arms = " ".join(
        f"WHEN bpm BETWEEN {lo} AND {hi} THEN '{label}'" for lo, hi, label in TEMPO_BANDS[:-1]
    )
    other = "'160+ bpm'" if catch_all else "CASE WHEN bpm > 160 THEN '160+ bpm' END"
    return f"CASE {arms} ELSE {other} END"


def chi2_tail_sql(stat: str, dof: str) -> str:
    """DuckDB expression for the chi-square upper tail by the series of P(a, z)."""
    return (
        f"CASE WHEN {dof} <= 0 OR {stat} <= 0 THEN 1.0 ELSE greatest(0.0, 1 - (SELECT "
        f"sum(exp(({dof} / 2.0 + j) * ln({stat} / 2.0) - {stat} / 2.0 - lgamma({dof} / 2.0 + j + 1))) "
        f"FROM range(0, 4000) t(j))) END"
    )


def kruskal_sql(source: str, ties: str) -> str:
    """DuckDB Kruskal-Wallis over ``source`` with columns g and v (non-NULL)."""
    rank = (
        "rank() OVER (ORDER BY v) + (count(*) OVER (PARTITION BY v) - 1) / 2.0"
        if ties == "average"
        else "rank() OVER (ORDER BY v)"
    )
    tie = (
        "(SELECT sum(pow(t, 3) - t) FROM (SELECT count(*)::DOUBLE AS t FROM src GROUP BY v))"
    )
    h_avg = (
        f"CASE WHEN n > 1 AND 1 - {tie} / (n * n * n - n) > 0 THEN "
        f"(12.0 / (n * (n + 1)) * s - 3 * (n + 1)) / (1 - {tie} / (n * n * n - n)) ELSE 0.0 END"
    )
    h_min = "CASE WHEN n > 0 THEN 12.0 / (n * (n + 1)) * s - 3 * (n + 1) END"
    h = h_avg if ties == "average" else h_min
    return f"""
WITH src AS ({source}),
ranked AS (SELECT g, {rank} AS r FROM src),
groups AS (SELECT g, sum(r) AS rs, count(*) AS m FROM ranked GROUP BY g),
agg AS (SELECT sum(m)::DOUBLE AS n, sum(rs * rs / m) AS s, CAST(count(*) - 1 AS INTEGER) AS dof FROM groups),
res AS (SELECT {h} AS h, dof, CAST(n AS BIGINT) AS n FROM agg)
SELECT h, dof, {chi2_tail_sql('h', 'dof')} AS p_value, n FROM res
"""


STREAMS_BY_TEMPO_SQL = f"""
SELECT bpm_range, avg(streams) AS avg_streams,
       CAST(CASE bpm_range WHEN '60-80 bpm' THEN 1 WHEN '80-100 bpm' THEN 2 WHEN '100-120 bpm' THEN 3
            WHEN '120-140 bpm' THEN 4 WHEN '140-160 bpm' THEN 5 ELSE 6 END AS INTEGER) AS sort_order
FROM (SELECT {_band_sql(True)} AS bpm_range, streams FROM tracks) b
GROUP BY bpm_range ORDER BY sort_order
"""

FEATURE_CORRELATIONS_SQL = "SELECT " + ", ".join(
    f"corr(streams, {col}) AS {out}" for out, col in FEATURES.items()
) + " FROM tracks"

QUARTILE_PROFILE_SQL = """
SELECT CASE tile WHEN 1 THEN 'Upper Quartile' WHEN 2 THEN 'Second Interquartile Range'
            WHEN 3 THEN 'Third Interquartile Range' ELSE 'Lower Quartile' END AS stream_bucket,
       avg(bpm) AS avg_bpm, avg(energy_percent) AS avg_energy,
       avg(danceability_percent) AS avg_danceability, avg(valence_percent) AS avg_valence,
       avg(acousticness_percent) AS avg_acousticness, avg(liveness_percent) AS avg_liveness,
       avg(instrumentalness_percent) AS avg_instrumentalness, avg(streams) AS avg_streams
FROM (SELECT *, ntile(4) OVER (ORDER BY streams DESC NULLS LAST, track_id) AS tile FROM tracks) t
GROUP BY tile ORDER BY tile
"""

ARTIST_VERSATILITY_SQL = f"""
SELECT bpm_bucket_count, avg(artist_avg) AS avg_streams FROM (
  SELECT artist_name, CAST(count(DISTINCT band) AS BIGINT) AS bpm_bucket_count,
         avg(streams) AS artist_avg
  FROM (SELECT artist_name, {_band_sql(False)} AS band, streams FROM tracks) b
  GROUP BY artist_name) a
GROUP BY bpm_bucket_count
"""

_COMPLETE = (
    "SELECT * FROM tracks WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in ZSCORE_FEATURES.values())
)
_Z = ", ".join(
    f"abs(({c} - avg({c}) OVER ()) / NULLIF(stddev_samp({c}) OVER (), 0)) AS {out}"
    for out, c in ZSCORE_FEATURES.items()
)

FEATURE_ZSCORES_SQL = f"""
SELECT track_id, bpm, streams, energy_percent, danceability_percent, valence_percent,
       instrumentalness_percent, liveness_percent, speechiness_percent, track_name, artist_name,
       {_Z}
FROM ({_COMPLETE}) k ORDER BY streams NULLS LAST, track_id
"""

FEATURE_OUTLIERS_SQL = f"""
SELECT track_id, track_name, artist_name, bpm, streams,
       greatest({', '.join(ZSCORE_FEATURES)}) AS max_abs_zscore
FROM ({FEATURE_ZSCORES_SQL}) z
WHERE greatest({', '.join(ZSCORE_FEATURES)}) > 1.5
ORDER BY max_abs_zscore DESC
"""

BPM_STUDY_RUN_SQL = f"""
WITH bands AS (
  SELECT artist_name, CAST(count(DISTINCT band) AS BIGINT) AS bpm_bucket_count
  FROM (SELECT artist_name, {_band_sql(False)} AS band FROM tracks) b GROUP BY artist_name),
z AS (
  SELECT track_id, artist_name, track_name, bpm, streams,
         (streams - avg(streams) OVER ()) / NULLIF(stddev_samp(streams) OVER (), 0) AS z_score_streams,
         (bpm - avg(bpm) OVER ()) / NULLIF(stddev_samp(bpm) OVER (), 0) AS z_score_bpm
  FROM tracks)
SELECT z.track_id, z.artist_name, z.track_name, z.bpm, z.streams, b.bpm_bucket_count,
       z.z_score_streams, z.z_score_bpm
FROM z LEFT JOIN bands b ON z.artist_name = b.artist_name
WHERE abs(z.z_score_bpm) > 1.5 ORDER BY z.bpm, z.track_id
"""

STREAMS_KRUSKAL_BY_TEMPO_SQL = kruskal_sql(
    f"SELECT {_band_sql(False)} AS g, streams AS v FROM tracks "
    f"WHERE {_band_sql(False)} IS NOT NULL AND streams IS NOT NULL",
    "average",
)

TRACK_STREAM_RANK_SQL = """
SELECT track_id, streams,
       CAST(rank() OVER (ORDER BY streams DESC NULLS LAST) AS BIGINT) AS stream_rank,
       rank() OVER (ORDER BY streams DESC NULLS LAST)
         + (count(*) OVER (PARTITION BY streams) - 1) / 2.0 AS stream_avg_rank
FROM tracks
"""

RELEASE_YEAR_PROFILE_SQL = """
WITH per_year AS (
    SELECT released_year, count(*) AS track_count, avg(streams) AS avg_streams,
           CAST(sum(streams) AS DECIMAL(38,0)) AS total_streams
    FROM tracks GROUP BY released_year
)
SELECT released_year, track_count, avg_streams, total_streams,
       CAST(total_streams AS DOUBLE) / NULLIF(CAST((SELECT sum(total_streams) FROM per_year) AS DOUBLE), 0) * 100
           AS stream_share_pct
FROM per_year ORDER BY released_year
"""

KEY_MODE_PROFILE_SQL = """
SELECT musical_key, mode, count(*) AS track_count, avg(streams) AS avg_streams,
       avg(danceability_percent) AS avg_danceability, avg(energy_percent) AS avg_energy,
       avg(valence_percent) AS avg_valence
FROM tracks GROUP BY musical_key, mode ORDER BY musical_key NULLS LAST, mode
"""

REPEATED_ENTRIES_SQL = """
SELECT lower(trim(track_name)) AS title_key, lower(trim(artist_name)) AS artist_key,
       count(*) AS entries, min(track_id) AS first_track_id,
       CAST(sum(streams) AS DECIMAL(38,0)) AS total_streams,
       max(streams) - min(streams) AS stream_spread
FROM tracks GROUP BY title_key, artist_key HAVING count(*) > 1
ORDER BY entries DESC, title_key, artist_key
"""

ARTIST_CREDITS_SQL = """
WITH entries AS (
    SELECT list_distinct(list_filter(list_transform(string_split(lower(artist_name), ','), lambda x: trim(x, chr(32) || chr(9) || chr(10))),
                                     lambda x: x <> '')) AS names, streams FROM tracks
), credits AS (SELECT unnest(names) AS artist, names, streams, len(names) = 1 AS solo FROM entries),
partners AS (
    SELECT artist, count(DISTINCT other) AS partners FROM (SELECT artist, unnest(names) AS other FROM credits) p
    WHERE other <> artist GROUP BY artist
)
SELECT c.artist, count(*) FILTER (WHERE solo) AS solo_entries, count(*) FILTER (WHERE NOT solo) AS joint_entries,
       coalesce(any_value(p.partners), 0) AS partners, CAST(coalesce(sum(streams), 0) AS DECIMAL(38,0)) AS total_streams,
       avg(streams) FILTER (WHERE solo) AS avg_solo_streams, avg(streams) FILTER (WHERE NOT solo) AS avg_joint_streams
FROM credits c LEFT JOIN partners p ON c.artist = p.artist GROUP BY c.artist
"""
