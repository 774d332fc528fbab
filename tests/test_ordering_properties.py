"""The distributed ordering operators agree with Spark's single-partition windows for any
input and any number of buckets."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.ordering import Key, exact_percentiles, global_rank, ntile

values = st.lists(st.one_of(st.none(), st.integers(-5, 30)), min_size=1, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(values, st.integers(1, 7), st.booleans())
def test_rank_matches_window(spark, vals, per_bucket, descending):
    df = spark.createDataFrame(list(enumerate(vals)), "id long, v long")
    ours = global_rank(df, "v", descending=descending, avg_rank="avg", rows_per_bucket=per_bucket)
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    ref = df.select("id", F.rank().over(Window.orderBy(order)).alias("ref"))
    got = {r.id: (r.rank, r.avg) for r in ours.collect()}
    want = {r.id: r.ref for r in ref.collect()}
    assert {k: v[0] for k, v in got.items()} == want
    assert sum(v[1] for v in got.values()) == len(vals) * (len(vals) + 1) / 2


@SETTINGS
@given(values, st.integers(1, 6), st.integers(1, 7))
def test_ntile_matches_window(spark, vals, tiles, per_bucket):
    df = spark.createDataFrame(list(enumerate(vals)), "id long, v long")
    order = [Key("v", descending=True), Key("id")]
    ours = ntile(df, tiles, order, most_values=per_bucket)
    ref = df.select("id", F.ntile(tiles).over(Window.orderBy(F.col("v").desc_nulls_last(), "id")).alias("ref"))
    assert {r.id: r.tile for r in ours.collect()} == {r.id: r.ref for r in ref.collect()}


@SETTINGS
@given(values, st.sampled_from([0.0, 0.25, 0.5, 0.75, 1.0]), st.integers(1, 7))
def test_percentile_matches_builtin(spark, vals, q, per_bucket):
    df = spark.createDataFrame([(v, None if v is None else v * 3) for v in vals], "a long, b long")
    ref = df.agg(F.percentile("a", q).alias("pa"), F.percentile("b", q).alias("pb")).first()
    for most in (per_bucket, 1000):
        ours = exact_percentiles(df, {"pa": "a", "pb": "b"}, q, most_values=most).first()
        for name in ("pa", "pb"):
            if ref[name] is None:
                assert ours[name] is None
            else:
                assert abs(ours[name] - ref[name]) < 1e-9


def test_thousands_of_buckets_match_windows(spark):
    # 30,000 rows in buckets of 20 rows: 1,500 range buckets, with many tied values.
    df = spark.range(30_000).select(
        F.col("id"), (F.col("id") * 7919 % 1201).alias("v")
    )
    tiles = ntile(df, 4, [Key("v", descending=True), Key("id")], most_values=20)
    ref = df.select(
        "id", F.ntile(4).over(Window.orderBy(F.col("v").desc_nulls_last(), "id")).alias("ref")
    )
    mismatched = tiles.join(ref, "id").where(F.col("tile") != F.col("ref")).count()
    assert mismatched == 0
    ranks = global_rank(df, "v", rows_per_bucket=1)
    ref_rank = df.select("id", F.rank().over(Window.orderBy("v")).alias("ref"))
    assert ranks.join(ref_rank, "id").where(F.col("rank") != F.col("ref")).count() == 0


def test_selection_from_many_values(spark):
    """Bounds are drawn closer several times; half of the rows hold one value."""
    skewed = F.when(F.col("id") % 2 == 0, 5_000.5).otherwise((F.col("id") * 7919 % 100_003) / 7)
    df = spark.range(100_000).select("id", skewed.alias("v"))
    for q in (0.1, 0.5, 0.75, 0.999):
        want = df.agg(F.percentile("v", q)).first()[0]
        assert exact_percentiles(df, {"p": "v"}, q, most_values=50).first().p == want


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 12)), min_size=1, max_size=50),
    st.integers(1, 5),
)
def test_rank_sums_match_brute_force(spark, rows, per_bucket):
    from quarry.operators.ranktests import rank_sums

    df = spark.createDataFrame(rows, "g string, v long")
    values = sorted(v for _, v in rows)
    avg_rank = {}
    for v in set(values):
        first = values.index(v) + 1
        avg_rank[v] = first + (values.count(v) - 1) / 2
    want = {}
    for g, v in rows:
        total, size = want.get(g, (0.0, 0))
        want[g] = (total + avg_rank[v], size + 1)
    sums, _ = rank_sums(df, "g", "v", ties="average", rows_per_bucket=per_bucket)
    got = {r.g: (float(r.sum_of_ranks), r.group_size) for r in sums.collect()}
    assert got == want


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.one_of(st.none(), st.integers(-5, 20))),
        min_size=1,
        max_size=60,
    ),
    st.sampled_from([0.0, 0.5, 0.75, 1.0]),
    st.integers(1, 6),
)
def test_grouped_percentile_matches_builtin(spark, rows, q, per_bucket):
    from quarry.operators.ordering import grouped_percentile

    df = spark.createDataFrame(rows, "g string, v long")
    ours = grouped_percentile(df, "g", "v", q, out="p", rows_per_bucket=per_bucket)
    ref = df.where(F.col("v").isNotNull()).groupBy("g").agg(F.percentile("v", q).alias("p"))
    got = {r.g: r.p for r in ours.collect()}
    want = {r.g: r.p for r in ref.collect()}
    assert set(got) == set(want)
    for g, p in want.items():
        assert abs(got[g] - p) < 1e-9
