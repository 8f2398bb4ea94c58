"""Message jobs in batch form: tokens, pairs, per-batch counts and their folds.

Input is the subscribed topic with each ``(partition, offset)`` once (columns
``partition, offset, ts, value``). A message's tokens are its space-separated
pieces (see ``quarry.functions.text.message_tokens``). A token with a comma is a
*pair*: the key is the text before the first comma and the value the text after it
up to the next comma, which must be a 32-bit integer.

The streaming jobs are checked against these batch forms and reuse the same
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import int32_or_null
from quarry.functions.text import message_tokens as tokens_of
from quarry.operators.fold import halving_fold
from quarry.sources.topic import batch_of, slice_of


def message_tokens(messages: DataFrame) -> DataFrame:
    """One row per token: partition, offset, pos (0-based), word."""
    return messages.select(
        "partition", "offset", F.posexplode(tokens_of("value")).alias("pos", "word")
    ).select("partition", "offset", F.col("pos").cast("int").alias("pos"), "word")


def pair_parts(word: Column | str = "word") -> tuple[Column, Column, Column]:
    """``(has_comma, key, value)`` of a token."""
    col = F.col(word) if isinstance(word, str) else word
    has_comma = F.instr(col, ",") > 0
    key = F.substring_index(col, ",", 1)
    after = F.substring(col, F.instr(col, ",") + 1, F.lit(2**31 - 1))
    value = F.when(has_comma, int32_or_null(F.substring_index(after, ",", 1)))
    return has_comma, key, value


def checked_pairs(tokens: DataFrame) -> DataFrame:
    has_comma, key, value = pair_parts()
    reason = F.when(~has_comma, F.lit("no_comma")).when(value.isNull(), F.lit("bad_value"))
    return tokens.select("*", key.alias("key"), value.alias("v"), reason.alias("reason"))


def message_pairs(messages: DataFrame) -> DataFrame:
    return (
        checked_pairs(message_tokens(messages))
        .where(F.col("reason").isNull())
        .select("partition", "offset", "pos", "key", "v")
    )


def rejected_message_pairs(messages: DataFrame) -> DataFrame:
    return (
        checked_pairs(message_tokens(messages))
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "pos", "word", "reason")
    )


def batch_token_counts(messages: DataFrame) -> DataFrame:
    """Occurrences of each token within each 2-second batch."""
    rows = messages.select(batch_of("ts").alias("batch_id"), F.explode(tokens_of("value")).alias("word"))
    return rows.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("n"))


def smoothed_counts(batch_counts: DataFrame) -> DataFrame:
    """Per token: fold its per-batch counts by halving, batches in increasing id."""
    return halving_fold(batch_counts, "word", "batch_id", "n", slice_of("batch_id"), out="count")


def smoothed_counts_batch(messages: DataFrame) -> DataFrame:
    return smoothed_counts(batch_token_counts(messages))


def running_mean_by_key(messages: DataFrame) -> DataFrame:
    """Per pair key: number of pairs and the mean of their values."""
    return message_pairs(messages).groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("v").cast("double")).alias("mean")
    )


ARRIVAL = ("ts", "partition", "offset", "pos")


def arrived_pairs(messages: DataFrame) -> DataFrame:
    """One row per pair with the place it arrived at: ts, partition, offset, pos, key, v."""
    _, key, value = pair_parts()
    return (
        messages.select("partition", "offset", "ts", F.posexplode(tokens_of("value")).alias("pos", "word"))
        .select(*ARRIVAL, key.alias("key"), value.alias("v"))
        .where(F.col("v").isNotNull())
    )


def halving_mean_by_key(messages: DataFrame) -> DataFrame:
    """Per pair key: values folded by halving in arrival order (ts, partition, offset, pos)."""
    return halving_fold(arrived_pairs(messages), "key", ARRIVAL, "v", slice_of(batch_of("ts")))


def value_pair_means(messages: DataFrame) -> DataFrame:
    """Per key: the mean of the pair each whole message value spells (``key,v``).

    Messages that are not a pair (no comma, or a value that is not a 32-bit integer)
    give nothing.
    """
    _, key, value = pair_parts("value")
    pairs = messages.select(key.alias("key"), value.alias("v")).where(F.col("v").isNotNull())
    return pairs.groupBy("key").agg(F.avg(F.col("v").cast("double")).alias("mean"))


def bursts(counts: DataFrame, parts: DataFrame) -> DataFrame:
    """``batch_id, word, n, expected`` of the batches that hold a token more than three times as
    often as its smoothed count just before them.

    ``counts`` (slice, batch_id, word, n) has whole slices of the tokens' batches; ``parts``
    are the halving parts of all their slices up to the last of these. A token's first batch
    is no burst.
    """
    history = parts.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("slice", "values", "first", "folded"))).alias("parts"))
    earlier = F.filter("parts", lambda p: p["slice"] < F.col("slice"))
    state = F.aggregate(
        earlier,
        F.lit(None).cast("double"),
        lambda s, p: F.coalesce(s, p["first"]) * F.pow(F.lit(2.0), -p["values"]) + p["folded"],
    )
    starts = counts.select("slice", "word").distinct().join(history, "word").select("slice", "word", state.alias("start"))
    order = Window.partitionBy("slice", "word").orderBy("batch_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # After k batches of a slice, the state is (start + sum of n_i * 2^(i-1)) / 2^k.
    place = counts.withColumn("place", F.row_number().over(order) - 1)
    weighted = F.coalesce(F.sum(F.col("n") * F.pow(F.lit(2.0), F.col("place"))).over(before), F.lit(0.0))
    summed = place.withColumns({"summed": weighted, "oldest": F.first("n").over(before).cast("double")}).join(starts, ["slice", "word"])
    expected = (F.coalesce("start", "oldest") + F.col("summed")) * F.pow(F.lit(2.0), -F.col("place"))
    return summed.select("batch_id", "word", "n", expected.alias("expected")).where("n > 3 * expected + 0.000001")


def minute_parts(pairs: DataFrame, *keys: str) -> DataFrame:
    """What :func:`arrived_pairs` amount to per minute and key, in parts that can be joined."""
    place = F.struct(*ARRIVAL, "v")
    return pairs.groupBy(*keys, F.date_trunc("minute", "ts").alias("minute"), "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("v").cast("bigint")).alias("total"),
        F.min("v").alias("min_v"),
        F.max("v").alias("max_v"),
        F.min(place).alias("first"),
        F.max(place).alias("last"),
    )


def join_minute_parts(parts: DataFrame, *keys: str) -> DataFrame:
    """One part for each minute and key of several."""
    return parts.groupBy(*keys, "minute", "key").agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.min("min_v").alias("min_v"),
        F.max("max_v").alias("max_v"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def minute_rows(parts: DataFrame) -> DataFrame:
    """``minute, key, n, first_v, last_v, min_v, max_v, mean`` of whole minutes."""
    return parts.select(
        "minute", "key", "n", F.col("first.v").alias("first_v"), F.col("last.v").alias("last_v"), "min_v", "max_v",
        (F.col("total") / F.col("n")).alias("mean"),
    )


def missing_offset_ranges(records: DataFrame, block_bits: int = 20) -> DataFrame:
    """Runs of offsets that no record has, between two that one has, per topic and partition.

    Columns: topic, partition, first_offset, last_offset, missing, before_ts, after_ts (the times
    of the records on either side). Repeated deliveries change nothing.

    Offsets are compared within blocks of ``2 ** block_bits``, so a partition that holds most
    records is spread over many tasks. Only the records beside a gap and at the ends of the
    blocks go on to be compared across blocks.
    """
    source = ["topic", "partition"]
    place = F.struct("offset", "ts")
    inside = Window.partitionBy(*source, "block").orderBy("offset")
    rows = records.select(*source, "offset", "ts", F.shiftright("offset", block_bits).alias("block"))
    rows = rows.withColumns({"before": F.lag(place).over(inside), "after": F.lead("offset").over(inside)})
    gap = F.col("offset") > F.col("before.offset") + 1
    rows = rows.where(F.col("before").isNull() | F.col("after").isNull() | gap)
    # Of repeated records at the start of a block, the one without a record before it comes first.
    across = Window.partitionBy(*source).orderBy("offset", F.col("before").isNotNull())
    rows = rows.withColumn("before", F.coalesce("before", F.lag(place).over(across))).where(gap)
    first, last = F.col("before.offset") + 1, F.col("offset") - 1
    return rows.select(
        *source, first.alias("first_offset"), last.alias("last_offset"), (last - first + 1).alias("missing"),
        F.col("before.ts").alias("before_ts"), F.col("ts").alias("after_ts"),
    )
