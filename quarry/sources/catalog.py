"""Reader for the video catalog: ragged tab-separated lines with positional fields.

Fields, counted from 0 after trailing tabs are removed:

    0 video_id, 1 uploader, 2 age (days), 3 category, 4 length (seconds),
    5 views, 6 rating, 7 ratings, 8 comments, 9+ ids of related videos

A line with fewer than six fields is short. Fields are taken exactly as written: no
trimming, no case folding, double quotes are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import guarded_numeral, meets_short_guard, numeral_or_null

FIELD_NAMES = ("video_id", "uploader", "age", "category", "length", "views", "rating")
MIN_FIELDS = 6
FIRST_RELATED = 9

# Most jobs read only the first seven fields; splitting with a limit keeps the
# related-id tail (which can be very long) in one unsplit remainder.
_SPLIT_LIMIT = len(FIELD_NAMES) + 1


def video_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Positional string fields of every line, plus ``n_fields`` and the raw line.

    Columns: value, n_fields, video_id, uploader, age, category, length, views, rating.
    Missing positions are null; ``rating`` is null for a six-field line.
    """
    parts = F.split(F.rtrim(F.col(value), F.lit("\t")), "\t", _SPLIT_LIMIT)
    fields = [F.get(F.col("_parts"), i).alias(name) for i, name in enumerate(FIELD_NAMES)]
    # Filters on the fields are not pushed below an explode, so that each line is split once.
    return lines.select(
        F.col(value).alias("value"), field_count(value).alias("n_fields"), F.explode(F.array(parts)).alias("_parts")
    ).select("value", "n_fields", *fields)


def related_videos(lines: DataFrame, value: str = "value") -> DataFrame:
    """``video_id`` and ``related``, the ids that the line names, of each line with at least six fields."""
    fields = F.split(F.rtrim(F.col(value), F.lit("\t")), "\t")
    split = lines.where(~is_short(field_count(value))).select(F.explode(F.array(fields)).alias("_parts"))
    named = F.filter("_parts", lambda _, i: i >= FIRST_RELATED)
    return split.select(F.get("_parts", F.lit(0)).alias("video_id"), named.alias("related"))


def field_count(value: Column | str = "value") -> Column:
    """Number of fields of a line, from its tabs alone."""
    trimmed = F.rtrim(F.col(value) if isinstance(value, str) else value, F.lit("\t"))
    tabs = F.length(trimmed) - F.length(F.replace(trimmed, F.lit("\t"), F.lit("")))
    return (tabs + 1).cast("int")


def is_short(n_fields: Column | str = "n_fields") -> Column:
    col = F.col(n_fields) if isinstance(n_fields, str) else n_fields
    return col < MIN_FIELDS


def complete_rows(fields: DataFrame) -> DataFrame:
    """Lines with at least six fields."""
    return fields.where(~is_short())


def with_guarded_metrics(fields: DataFrame) -> DataFrame:
    """Add ``guard_met``, ``numbers_ok``, ``age_d`` and ``views_d`` (doubles).

    When age and views both have two or more characters and start with a digit,
    both must be decimal numerals (``numbers_ok`` false otherwise: the line is bad).
    When either falls short of the guard, both read as 0 and the line stays.
    """
    guard = meets_short_guard("age") & meets_short_guard("views")
    age_d = guarded_numeral("age")
    views_d = guarded_numeral("views")
    ok = ~guard | (age_d.isNotNull() & views_d.isNotNull())
    return fields.select(
        "*",
        guard.alias("guard_met"),
        ok.alias("numbers_ok"),
        F.when(guard, age_d).otherwise(F.lit(0.0)).alias("age_d"),
        F.when(guard, views_d).otherwise(F.lit(0.0)).alias("views_d"),
    )


def with_unguarded_views(fields: DataFrame) -> DataFrame:
    """Add ``numbers_ok`` and ``views_d`` reading every numeric view count.

    A views field starting with a digit must be a decimal numeral (else the line is
    bad); one that does not start with a digit reads as 0.
    """
    starts_digit = F.coalesce(F.col("views").rlike("^[0-9]"), F.lit(False))
    parsed = numeral_or_null("views")
    return fields.select(
        "*",
        (~starts_digit | parsed.isNotNull()).alias("numbers_ok"),
        F.when(starts_digit, parsed).otherwise(F.lit(0.0)).alias("views_d"),
    )


def rating_value(rating: Column | str = "rating") -> Column:
    """Rating as a double when it passes the guard and is a decimal numeral, else null."""
    return guarded_numeral(rating)
