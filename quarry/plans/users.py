"""Q&A-site user dump jobs: the top-ten reputation board and its building blocks.

A user row is *valid* when no attribute repeats and ``Id`` and ``Reputation`` are
both present and are an optional sign plus ASCII digits within 64 bits (after
entity decoding and trimming). Every valid line is a record: repeated lines, users
listed twice and the housekeeping account ``Id="-1"`` included.

The top ten keeps one record per distinct reputation, the greatest id winning,
which does not depend on line order or partitioning. Spark plans it as a partial
aggregate by reputation, one shuffle of at most one row per reputation per
partition, and ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import int64_or_null
from quarry.operators.aggregates import one_row_per_score
from quarry.operators.ranking import top_k
from quarry.sources.xml_rows import parse_rows

BOARD_SIZE = 10
#: A band holds 2 to this many neighbouring reputations.
BAND_BITS = 12
KEY_ATTRIBUTES = ("Id", "Reputation")
ALL_ATTRIBUTES = (
    "Id",
    "Reputation",
    "CreationDate",
    "DisplayName",
    "LastAccessDate",
    "Location",
    "AboutMe",
    "Views",
    "UpVotes",
    "DownVotes",
    "AccountId",
)
BOARD_SCHEMA = "reputation bigint, info struct<id: bigint, rep: bigint>"


def checked_user_rows(lines: DataFrame) -> DataFrame:
    """Row-element lines with parsed ``id``/``reputation`` and a rejection ``reason``."""
    rows = parse_rows(lines, KEY_ATTRIBUTES)
    id_ = int64_or_null("Id")
    rep = int64_or_null("Reputation")
    reason = (
        F.when(F.col("repeated"), F.lit("repeated_attribute"))
        .when(F.col("Id").isNull(), F.lit("missing_id"))
        .when(F.col("Reputation").isNull(), F.lit("missing_reputation"))
        .when(id_.isNull(), F.lit("bad_id"))
        .when(rep.isNull(), F.lit("bad_reputation"))
    )
    return rows.select("value", id_.alias("id"), rep.alias("reputation"), reason.alias("reason"))


def parse_user_rows(lines: DataFrame) -> DataFrame:
    """One ``(id, reputation)`` record per valid line occurrence."""
    return checked_user_rows(lines).where(F.col("reason").isNull()).select("id", "reputation")


def rejected_user_rows(lines: DataFrame) -> DataFrame:
    return checked_user_rows(lines).where(F.col("reason").isNotNull()).select("value", "reason")


def one_user_per_reputation(lines: DataFrame) -> DataFrame:
    """One row per distinct reputation: the greatest id holding it."""
    return one_row_per_score(parse_user_rows(lines), "reputation", "id").select("reputation", "id")


def top_k_distinct(records: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """From ``(id, reputation)`` records: the k highest distinct reputations, greatest id each."""
    return top_k(one_row_per_score(records, "reputation", "id").select("reputation", "id"), "reputation", "id", k)


def top_users_by_reputation(lines: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """The k highest distinct reputations, one user (the greatest id) each."""
    return top_k_distinct(parse_user_rows(lines), k)


def top_users_all_rows(lines: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """The k best distinct (id, reputation) records, tied users each taking a place."""
    records = parse_user_rows(lines).select("reputation", "id").distinct()
    return top_k(records, "reputation", "id", k)


def reputation_histogram(lines: DataFrame) -> DataFrame:
    """Distinct users per reputation (two-phase distinct: by (reputation, id), then count)."""
    pairs = parse_user_rows(lines).select("reputation", "id").distinct()
    return pairs.groupBy("reputation").agg(F.count(F.lit(1)).alias("users"))


def reputation_percentiles(lines: DataFrame) -> DataFrame:
    """``percent, users, reputation, share`` for the top 1, 2, ... 100 percent of the users.

    A user has the greatest reputation of their rows. ``share`` is the part of all reputation
    that the first ``users`` users hold; it is null if all reputation together isn't positive.

    Users are counted per reputation, and running sums are taken in bands of neighbouring
    reputations, then over the bands, so no task sorts all users.
    """
    people = parse_user_rows(lines).groupBy("id").agg(F.max("reputation").alias("reputation"))
    scores = people.groupBy("reputation").agg(F.count(F.lit(1)).alias("n"))
    held = F.col("reputation").cast("decimal(19,0)") * F.col("n").cast("decimal(18,0)")
    scores = scores.withColumns({"held": held, "band": F.shiftright("reputation", BAND_BITS)})
    bands = scores.groupBy("band").agg(F.sum("n").alias("n"), F.sum("held").alias("held"))
    order = Window.orderBy(F.desc("band"))
    higher = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = bands.select(
        "band",
        F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("n_higher"),
        F.coalesce(F.sum("held").over(higher), F.lit(0)).alias("held_higher"),
        F.sum("n").over(whole).alias("n_all"),
        F.sum("held").over(whole).alias("held_all"),
    )
    above = Window.partitionBy("band").orderBy(F.desc("reputation")).rowsBetween(Window.unboundedPreceding, -1)
    placed = scores.join(bands, "band").withColumns(
        {
            "n_above": F.col("n_higher") + F.coalesce(F.sum("n").over(above), F.lit(0)),
            "held_above": F.col("held_higher") + F.coalesce(F.sum("held").over(above), F.lit(0)),
        }
    )
    # The percentages whose last user has this reputation.
    first, last = F.expr("100 * n_above div n_all + 1"), F.expr("100 * (n_above + n) div n_all")
    reached = placed.where(first <= last).withColumn("percent", F.explode(F.sequence(first, last)))
    reached = reached.withColumn("users", F.expr("(percent * n_all + 99) div 100"))
    top = F.col("held_above") + (F.col("users") - F.col("n_above")) * F.col("reputation").cast("decimal(19,0)")
    share = F.when(F.col("held_all") > 0, top.cast("double") / F.col("held_all").cast("double"))
    return reached.select(F.col("percent").cast("int").alias("percent"), "users", "reputation", share.alias("share"))


def board_rows(top: DataFrame) -> DataFrame:
    """Top-ten rows in the board's layout: key ``reputation``, family ``info``."""
    return top.select(
        "reputation",
        F.struct(F.col("id").alias("id"), F.col("reputation").alias("rep")).alias("info"),
    )


def utc_time(name: str) -> Column:
    """An attribute written like ``2012-01-31T10:20:30.456`` as a time, else null."""
    return F.try_to_timestamp(F.concat(F.col(name), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))


def signup_cohorts(lines: DataFrame) -> DataFrame:
    """Per month of sign-up: new users, and how many were seen 30 and 365 days later or more.

    A user listed several times takes the earliest creation and the latest access.
    """
    rows = parse_rows(lines, ("Id", "CreationDate", "LastAccessDate")).where(~F.col("repeated"))
    seen = rows.select(
        int64_or_null("Id").alias("id"),
        utc_time("CreationDate").alias("created"),
        utc_time("LastAccessDate").alias("accessed"),
    ).where(F.col("id").isNotNull() & F.col("created").isNotNull())
    people = seen.groupBy("id").agg(F.min("created").alias("created"), F.max("accessed").alias("accessed"))
    stayed = F.unix_micros("accessed") - F.unix_micros("created")
    day = 24 * 3600 * 1_000_000
    month = F.date_format(F.to_utc_timestamp("created", F.current_timezone()), "yyyy-MM")
    return people.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(stayed >= 30 * day).alias("active_month"),
        F.count_if(stayed >= 365 * day).alias("active_year"),
    )


def user_attributes(lines: DataFrame) -> DataFrame:
    """Every row-element line without a repeated attribute, as a typed table."""
    rows = parse_rows(lines, ALL_ATTRIBUTES).where(~F.col("repeated"))
    return rows.select(
        int64_or_null("Id").alias("id"),
        int64_or_null("Reputation").alias("reputation"),
        F.col("DisplayName").alias("display_name"),
        utc_time("CreationDate").alias("creation_date"),
        F.col("Location").alias("location"),
        F.col("AboutMe").alias("about_me"),
        int64_or_null("Views").alias("views"),
        int64_or_null("UpVotes").alias("up_votes"),
        int64_or_null("DownVotes").alias("down_votes"),
        int64_or_null("AccountId").alias("account_id"),
    )
