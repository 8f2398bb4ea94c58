"""Video-catalog jobs: uploads, views and ratings by category and uploader.

Every job starts from raw catalog lines (column ``value``) and runs as one scan,
a projection of the few fields it needs, a partial aggregate, one shuffle by key
and a final aggregate; top-five reports finish with ``TakeOrderedAndProject``.
No Python runs on the executors.

Line rules shared by all jobs:

- a line is split on tabs after trailing tabs are removed; under six fields it is
  *short* and dropped (reported with reason ``short``);
- age (field 2) and views (field 5) are read only when both have two or more
  characters and start with a digit; then both must be decimal numerals, else the
  line is *bad* and dropped (reason ``bad_number``); otherwise both count as 0 and
  the line stays;
- a rating (field 6) is read under the same two-character guard, else it is null;
- repeated lines count again; means are true means (sum over count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.aggregates import count_by_key, mean_by_key
from quarry.operators.link_rank import link_rank
from quarry.operators.link_steps import link_steps
from quarry.operators.ranking import top_k
from quarry.sources.catalog import (
    complete_rows,
    field_count,
    is_short,
    rating_value,
    related_videos,
    video_fields,
    with_guarded_metrics,
    with_unguarded_views,
)

REPORT_SIZE = 5


def parse_video_rows(lines: DataFrame) -> DataFrame:
    """Typed positional fields of every line with at least six fields."""
    return complete_rows(video_fields(lines)).select(
        "video_id", "uploader", "age", "category", "length", "views", "rating", "n_fields"
    )


def kept_lines(lines: DataFrame) -> DataFrame:
    """Non-short lines whose numbers pass, with ``age_d`` and ``views_d`` as doubles."""
    return with_guarded_metrics(complete_rows(video_fields(lines))).where("numbers_ok")


def guarded_video_metrics(lines: DataFrame) -> DataFrame:
    return kept_lines(lines).select(
        "video_id",
        "uploader",
        "category",
        F.col("age_d").alias("age"),
        F.col("views_d").alias("views"),
    )


def checked_views(lines: DataFrame, key: str) -> DataFrame:
    """``<key>, views_d, reason, value`` of every line, ``value`` only where there is a
    reason not to use the line: ``short`` or ``bad_number``."""
    checked = with_guarded_metrics(video_fields(lines))
    reason = F.when(is_short(), F.lit("short")).when(~F.col("numbers_ok"), F.lit("bad_number"))
    return checked.select(
        key, "views_d", reason.alias("reason"), F.when(reason.isNotNull(), F.col("value")).alias("value")
    )


def rejected_video_rows(lines: DataFrame) -> DataFrame:
    """Lines the average-views job cannot use: ``short`` or ``bad_number``."""
    return checked_views(lines, "category").where(F.col("reason").isNotNull()).select("value", "reason")


def short_video_rows(lines: DataFrame) -> DataFrame:
    """Lines that the count reports cannot use; these read no numbers."""
    return lines.where(is_short(field_count("value"))).select("value", F.lit("short").alias("reason"))


def video_view_rates(lines: DataFrame) -> DataFrame:
    """Views per day of age per kept line; null when age is 0."""
    rate = F.when(F.col("age_d") != 0, F.col("views_d") / F.col("age_d"))
    return kept_lines(lines).select("video_id", rate.alias("view_rate"))


def video_ratings(lines: DataFrame) -> DataFrame:
    return complete_rows(video_fields(lines)).select(
        "video_id", "category", rating_value().alias("rating")
    )


# ---------------------------------------------------------------- by category


def category_upload_counts(lines: DataFrame) -> DataFrame:
    """Lines per category (numbers are not read)."""
    return count_by_key(complete_rows(video_fields(lines)).select("category"), "category", "uploads")


def uploads_by_category(lines: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    return top_k(category_upload_counts(lines), "uploads", "category", k)


def guarded_means(lines: DataFrame, key: str) -> DataFrame:
    """``key, lines, total_views, avg_views`` over kept lines, for keys with a kept line.

    The bad-number check is folded into the aggregate as a conditional sum and count.
    """
    checked = with_guarded_metrics(complete_rows(video_fields(lines)))
    ok = F.col("numbers_ok")
    sums = checked.groupBy(key).agg(
        F.count(F.when(ok, F.lit(1))).alias("lines"),
        F.sum(F.when(ok, F.col("views_d"))).alias("total_views"),
    )
    return sums.where(F.col("lines") > 0).select(
        key, "lines", "total_views", (F.col("total_views") / F.col("lines")).alias("avg_views")
    )


def category_avg_views(lines: DataFrame) -> DataFrame:
    """Mean views per line for every category under the two-character guard."""
    return guarded_means(lines, "category").select("category", "avg_views")


def top_categories_by_avg_views(lines: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """The k categories with the highest mean views; the flagship report."""
    return top_k(category_avg_views(lines), "avg_views", "category", k)


def viral_categories(lines: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """The report published as the virality ranking: the same rows as the flagship."""
    return top_categories_by_avg_views(lines, k)


def category_avg_views_unguarded(lines: DataFrame) -> DataFrame:
    """Mean views per category reading every numeric view count (age ignored)."""
    kept = with_unguarded_views(complete_rows(video_fields(lines))).where("numbers_ok")
    return mean_by_key(kept, "category", "views_d", "avg_views")


def top_categories_by_avg_views_unguarded(lines: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    return top_k(category_avg_views_unguarded(lines), "avg_views", "category", k)


def category_avg_rating(lines: DataFrame) -> DataFrame:
    rated = complete_rows(video_fields(lines)).select("category", rating_value().alias("r"))
    return rated.groupBy("category").agg(
        F.count("r").alias("rated"), F.avg("r").alias("avg_rating")
    )


def category_report(lines: DataFrame) -> DataFrame:
    """Per category: lines, usable lines, mean views over usable lines, mean rating."""
    checked = with_guarded_metrics(complete_rows(video_fields(lines)))
    ok = F.col("numbers_ok")
    return checked.groupBy("category").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count(F.when(ok, F.lit(1))).alias("kept"),
        F.avg(F.when(ok, F.col("views_d"))).alias("avg_views"),
        F.avg(rating_value()).alias("avg_rating"),
    )


def approx_distinct_uploaders_by_category(lines: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Distinct uploaders per category from a theta sketch.

    A theta sketch keeps every hash while the distinct count is below its nominal
    size (2^14 = 16384 here), so small categories are counted exactly; above that
    the relative standard error is about 1/sqrt(16384) < 1%. Sketches merge, so the
    aggregate is partial on the map side like any other.
    """
    # Sketches ignore empty strings, so an empty uploader name needs the prefix to count.
    rows = complete_rows(video_fields(lines)).select("category", F.concat(F.lit("@"), "uploader").alias("uploader"))
    return rows.groupBy("category").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("uploader", lg_nom_entries))
        .cast("double")
        .alias("approx_uploaders")
    )


def approx_median_views_by_category(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median views per category within a rank error of 1/accuracy of the line count.

    ``percentile_approx`` returns a value that occurs in the data and merges its
    summaries across partitions, so memory per category stays bounded.
    """
    return kept_lines(lines).groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("views_d", 0.5, accuracy).alias("approx_median_views"),
    )


def avg_views_chart(lines: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """One row: the flagship's labels and mean views as two parallel lists, in rank order."""
    top = top_categories_by_avg_views(lines, k)
    ranked = F.sort_array(
        F.collect_list(F.struct(F.col("avg_views"), F.col("category"))), asc=False
    )
    return top.agg(ranked.alias("_r")).select(
        F.transform("_r", lambda x: x["category"]).alias("labels"),
        F.transform("_r", lambda x: x["avg_views"]).alias("data"),
    )


# ---------------------------------------------------------------- by uploader


def uploader_upload_counts(lines: DataFrame) -> DataFrame:
    return count_by_key(complete_rows(video_fields(lines)).select("uploader"), "uploader", "uploads")


def top_uploaders(lines: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    return top_k(uploader_upload_counts(lines), "uploads", "uploader", k)


def uploader_avg_views(lines: DataFrame) -> DataFrame:
    return guarded_means(lines, "uploader").select("uploader", "lines", "avg_views")


def steady_uploader_means(lines: DataFrame, least_lines: int = 10) -> DataFrame:
    """Mean views of the uploaders with enough kept lines for a mean to say something."""
    return uploader_avg_views(lines).where(F.col("lines") >= least_lines)


def top_uploaders_by_views(lines: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    totals = guarded_means(lines, "uploader").select("uploader", "total_views")
    return top_k(totals, "total_views", "uploader", k)


def uploader_report(lines: DataFrame) -> DataFrame:
    checked = with_guarded_metrics(complete_rows(video_fields(lines)))
    ok = F.col("numbers_ok")
    return checked.groupBy("uploader").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.coalesce(F.sum(F.when(ok, F.col("views_d"))), F.lit(0.0)).alias("total_views"),
        F.avg(F.when(ok, F.col("views_d"))).alias("avg_views"),
        F.avg(rating_value()).alias("avg_rating"),
    )


# ---------------------------------------------------------------- by video


def top_videos_by_views(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k video ids with the greatest views (a repeated id takes its greatest)."""
    per_video = kept_lines(lines).groupBy("video_id").agg(F.max("views_d").alias("views"))
    return top_k(per_video, "views", "video_id", k)


def top_viral_videos(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k video ids with the greatest views per day of age (age 0 is undefined)."""
    rates = video_view_rates(lines).where(F.col("view_rate").isNotNull())
    per_video = rates.groupBy("video_id").agg(F.max("view_rate").alias("view_rate"))
    return top_k(per_video, "view_rate", "video_id", k)


def video_links(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The videos (``id``) and, for each line, its video and the ids that it names
    (``source, targets``)."""
    named = related_videos(lines).toDF("source", "targets")
    return named.select(F.col("source").alias("id")).distinct(), named


def related_video_rank(lines: DataFrame) -> DataFrame:
    """``video_id, links_in, rank`` of every video, ranked by the related-video links to it."""
    return link_rank(*video_links(lines)).withColumnRenamed("id", "video_id")


def clicks_from_top_videos(lines: DataFrame, k: int = 10) -> DataFrame:
    """``video_id, clicks``: how many related-video links lead to each video from the nearest of
    the k most viewed ones.

    Lines whose numbers can't be read count as 0 views here, so that every video can be ranked.
    """
    read = with_guarded_metrics(complete_rows(video_fields(lines)))
    views = F.when(F.col("numbers_ok"), F.col("views_d")).otherwise(0.0)
    per_video = read.groupBy(F.col("video_id").alias("id")).agg(F.max(views).alias("views"))
    videos, named = video_links(lines)
    return link_steps(videos, named, top_k(per_video, "views", "id", k)).toDF("video_id", "clicks")
