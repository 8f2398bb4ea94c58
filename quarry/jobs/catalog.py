"""Table-level entry points for the video-catalog jobs.

Each function takes ``(spark, tables_dir)``, reads the raw ``video_rows`` table from
that folder and returns the job's result DataFrame. The report jobs also perform
their side outputs: rejected lines with a reason, and the full per-key table as a
key-tab-value text folder, written under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs.common import lines_table
from quarry.operators.ranking import top_k
from quarry.plans import catalog
from quarry.session import run_folder
from quarry.sinks.chart import write_chart_json
from quarry.sinks.text import read_kv_folder, write_kv_text
from quarry.sinks.versions import write_version

TABLE = "video_rows"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_table(spark, tables_dir, TABLE)


def ranked_report(
    full_table: DataFrame, rejects: DataFrame, key: str, metric: str, out: str, k: int = catalog.REPORT_SIZE
) -> DataFrame:
    """Publish a top-k report under ``out``, where it replaces the one before.

    1. the lines that the report can't use go to ``<out>/rejects`` (value, reason);
    2. the full per-key table is written as sorted ``key<TAB>value`` lines to ``<out>/result``;
    3. the top k rows are ranked from that small written table.
    """
    spark = full_table.sparkSession
    write_version(rejects, f"{out}/rejects")
    value_type = dict(full_table.dtypes)[metric]
    folder = write_kv_text(full_table, key, metric, f"{out}/result")
    return top_k(read_kv_folder(spark, folder, key, metric, value_type), metric, key, k)


def _category_means_report(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Five categories by mean views. The raw lines are read and parsed once, into a narrow
    table that rejects and means are taken from."""
    parsed = write_version(catalog.checked_views(_lines(spark, tables_dir), "category"), f"{out}/checked")
    means = parsed.where("reason is null").groupBy("category").agg(F.avg("views_d").alias("avg_views"))
    rejects = parsed.where("reason is not null").select("value", "reason")
    return ranked_report(means, rejects, "category", "avg_views", out)


def top_categories_by_avg_views(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Flagship: the five categories with the highest mean views per line."""
    return _category_means_report(spark, tables_dir, root or run_folder(spark, "avg_views"))


def viral_categories(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The virality report: the same five categories by mean views."""
    return _category_means_report(spark, tables_dir, root or run_folder(spark, "viral"))


def uploads_by_category(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The five categories with the most lines."""
    lines = _lines(spark, tables_dir)
    return ranked_report(
        catalog.category_upload_counts(lines), catalog.short_video_rows(lines),
        "category", "uploads", root or run_folder(spark, "most_uploads"),
    )


def top_uploaders(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The five uploaders with the most lines."""
    lines = _lines(spark, tables_dir)
    return ranked_report(
        catalog.uploader_upload_counts(lines), catalog.short_video_rows(lines),
        "uploader", "uploads", root or run_folder(spark, "top_uploaders"),
    )


def avg_views_result_file(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every category's mean views written as a text result folder and read back."""
    means = catalog.category_avg_views(_lines(spark, tables_dir))
    folder = write_kv_text(
        means, "category", "avg_views", f"{root or run_folder(spark, 'avg_views_file')}/result"
    )
    return read_kv_folder(spark, folder, "category", "avg_views", "double")


def top_uploaders_by_avg_views(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The five uploaders with the highest mean views, among those with ten lines or more.

    The means of all of these are written as a result folder under ``root``.
    """
    means = catalog.steady_uploader_means(_lines(spark, tables_dir))
    out = root or run_folder(spark, "uploader_means")
    write_kv_text(means, "uploader", "avg_views", f"{out}/result")
    return means.orderBy(F.desc("avg_views"), F.desc("uploader")).limit(catalog.REPORT_SIZE)


def avg_views_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart series of the flagship report, also written as a JSON document."""
    chart = catalog.avg_views_chart(_lines(spark, tables_dir))
    path = write_chart_json(chart, f"{run_folder(spark, 'avg_views_chart')}/chart")
    return spark.read.schema("labels array<string>, data array<double>").json(path)


def _simple(plan):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return plan(_lines(spark, tables_dir))

    job.__name__ = plan.__name__
    job.__doc__ = plan.__doc__
    return job


parse_video_rows = _simple(catalog.parse_video_rows)
guarded_video_metrics = _simple(catalog.guarded_video_metrics)
rejected_video_rows = _simple(catalog.rejected_video_rows)
video_view_rates = _simple(catalog.video_view_rates)
video_ratings = _simple(catalog.video_ratings)
category_upload_counts = _simple(catalog.category_upload_counts)
uploader_upload_counts = _simple(catalog.uploader_upload_counts)
category_avg_views = _simple(catalog.category_avg_views)
category_avg_views_unguarded = _simple(catalog.category_avg_views_unguarded)
top_categories_by_avg_views_unguarded = _simple(catalog.top_categories_by_avg_views_unguarded)
category_avg_rating = _simple(catalog.category_avg_rating)
category_report = _simple(catalog.category_report)
uploader_report = _simple(catalog.uploader_report)
uploader_avg_views = _simple(catalog.uploader_avg_views)
top_uploaders_by_views = _simple(catalog.top_uploaders_by_views)
top_videos_by_views = _simple(catalog.top_videos_by_views)
top_viral_videos = _simple(catalog.top_viral_videos)
approx_distinct_uploaders_by_category = _simple(catalog.approx_distinct_uploaders_by_category)
approx_median_views_by_category = _simple(catalog.approx_median_views_by_category)
related_video_rank = _simple(catalog.related_video_rank)
clicks_from_top_videos = _simple(catalog.clicks_from_top_videos)
