"""Video-catalog jobs: hand-worked goldens, odd lines, partition invariance, reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.jobs import catalog as jobs
from quarry.plans import catalog, catalog_sql
from tests.conftest import assert_matches_sql, rows_match

SAMPLE = [
    "v1\talice\t100\tMusic\t200\t1000\t4.5",
    "v2\talice\t200\tMusic\t180\t3000\t5",
    "v3\tbob\t50\tPeople & Blogs\t60\t9000\t3.25",
    "v4",
    "v5\tbob\t0\tComedy\t30\t500\t4.0",
    "v6\tcarol\t10\tComedy\t45\t7\t0",
    "v7\tcarol\t20\tComedy\t45\t600\t2.5",
]

# Made-up odd lines: junk numbers, six fields, trailing tabs, a quoted uploader.
ODD = [
    "o1\tdan\t12\tMusic\t1\t12abc\t4.0",
    "o2\tdan\t12\tMusic\t1\t1,204\t4.0",
    "o3\t\"quoted\"\t1e3\tMusic \t1\t2.5e2",
    "o4\tdan\t10\tMusic\t5\t\t\t",
    "o5\tdan\t 10\tmusic\t5\t50\tNaN",
    "o6\tdan\t10\t\t5\t40\t4.5x\textra\tmore",
]


@pytest.fixture()
def sample(spark):
    return spark.createDataFrame([(s,) for s in SAMPLE], "value string")


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame([(s,) for s in SAMPLE + ODD], "value string")


def test_flagship_golden(sample):
    got = [tuple(r) for r in catalog.top_categories_by_avg_views(sample).collect()]
    assert got == [("People & Blogs", 9000.0), ("Music", 2000.0), ("Comedy", 200.0)]


def test_uploads_and_uploaders_golden(sample):
    assert [tuple(r) for r in catalog.uploads_by_category(sample).collect()] == [
        ("Comedy", 3),
        ("Music", 2),
        ("People & Blogs", 1),
    ]
    assert [tuple(r) for r in catalog.top_uploaders(sample).collect()] == [
        ("carol", 2),
        ("bob", 2),
        ("alice", 2),
    ]


def test_unguarded_golden(sample):
    got = {r.category: r.avg_views for r in catalog.category_avg_views_unguarded(sample).collect()}
    assert got == {"People & Blogs": 9000.0, "Music": 2000.0, "Comedy": 369.0}


def test_view_rates_and_ratings_golden(sample):
    rates = {r.video_id: r.view_rate for r in catalog.video_view_rates(sample).collect()}
    assert rates == {"v1": 10.0, "v2": 15.0, "v3": 180.0, "v5": None, "v6": None, "v7": 30.0}
    ratings = {r.video_id: r.rating for r in catalog.video_ratings(sample).collect()}
    assert ratings == {"v1": 4.5, "v2": None, "v3": 3.25, "v5": 4.0, "v6": None, "v7": 2.5}


def test_rejects_and_kept_cover_input(odd):
    rejected = {r.value: r.reason for r in catalog.rejected_video_rows(odd).collect()}
    assert rejected == {
        "v4": "short",
        "o1\tdan\t12\tMusic\t1\t12abc\t4.0": "bad_number",
        "o2\tdan\t12\tMusic\t1\t1,204\t4.0": "bad_number",
        "o4\tdan\t10\tMusic\t5\t\t\t": "short",
    }
    kept = catalog.kept_lines(odd).count()
    assert kept + len(rejected) == len(SAMPLE) + len(ODD)


def test_odd_fields_exact(odd):
    rows = {r.video_id: r for r in catalog.parse_video_rows(odd).collect()}
    assert rows["o3"].uploader == '"quoted"' and rows["o3"].category == "Music "
    assert rows["o3"].rating is None and rows["o3"].n_fields == 6
    assert rows["o6"].category == "" and rows["o6"].rating == "4.5x" and rows["o6"].n_fields == 9
    metrics = {r.video_id: (r.age, r.views) for r in catalog.guarded_video_metrics(odd).collect()}
    assert metrics["o3"] == (1000.0, 250.0)
    assert metrics["o5"] == (0.0, 0.0)  # leading space: the guard is not met


def test_mean_is_partition_invariant(spark):
    # The same category split over files: a mean of partial means would give 60.
    lines = [f"x{i}\tu\t10\tK\t1\t{v}\t1.0" for i, v in enumerate([10, 20, 30, 100])]
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    for parts in (1, 3, 7):
        got = catalog.category_avg_views(df.repartition(parts)).collect()
        assert [tuple(r) for r in got] == [("K", 40.0)]


def test_chart_lists_follow_rank(sample):
    row = catalog.avg_views_chart(sample).collect()[0]
    assert row.labels == ["People & Blogs", "Music", "Comedy"]
    assert row.data == [9000.0, 2000.0, 200.0]


@pytest.mark.parametrize(
    "name",
    [
        "top_categories_by_avg_views",
        "uploads_by_category",
        "top_uploaders",
        "category_report",
        "uploader_report",
        "top_videos_by_views",
        "top_viral_videos",
        "category_avg_rating",
        "uploader_avg_views",
        "top_uploaders_by_views",
        "parse_video_rows",
        "guarded_video_metrics",
        "video_view_rates",
        "rejected_video_rows",
        "category_avg_views_unguarded",
        "top_categories_by_avg_views_unguarded",
    ],
)
def test_matches_reference_sql(spark, sf01, duck, name):
    df = getattr(jobs, name)(spark, sf01)
    assert_matches_sql(df, duck, getattr(catalog_sql, name.upper() + "_SQL"))


def test_result_file_round_trip(spark, sf01, duck):
    df = jobs.avg_views_result_file(spark, sf01)
    assert_matches_sql(df, duck, catalog_sql.CATEGORY_AVG_VIEWS_SQL)


def test_approx_distinct_uploaders_within_bounds(spark, sf01):
    lines = jobs._lines(spark, sf01)
    approx = {r.category: r.approx_uploaders for r in catalog.approx_distinct_uploaders_by_category(lines).collect()}
    exact = {
        r.category: r.n
        for r in catalog.complete_rows(catalog.video_fields(lines))
        .groupBy("category")
        .agg(F.countDistinct("uploader").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for cat, n in exact.items():
        if n < 100:
            assert approx[cat] == n
        else:
            assert abs(approx[cat] - n) <= 0.05 * n


def test_approx_median_within_rank_error(spark, sf01):
    lines = jobs._lines(spark, sf01)
    got = catalog.approx_median_views_by_category(lines).collect()
    kept = catalog.kept_lines(lines).select("category", "views_d").collect()
    by_cat: dict[str, list[float]] = {}
    for r in kept:
        by_cat.setdefault(r.category, []).append(r.views_d)
    for r in got:
        values = sorted(by_cat[r.category])
        assert r.lines == len(values)
        target = -(-len(values) // 2)
        positions = [i + 1 for i, v in enumerate(values) if v == r.approx_median_views]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(values) + 1


def test_viral_equals_flagship(spark, sf01):
    a = jobs.viral_categories(spark, sf01).collect()
    b = jobs.top_categories_by_avg_views(spark, sf01).collect()
    assert rows_match(a, b)


def test_chart_matches_reference_sql(spark, sf01, duck):
    assert_matches_sql(jobs.avg_views_chart(spark, sf01), duck, catalog_sql.AVG_VIEWS_CHART_SQL)
