"""Text-corpus jobs: word counts, leaderboards and sketches.

Words are maximal runs of characters other than space, tab, line feed, carriage
return and form feed; case and punctuation are kept. Counting is
``explode`` + partial aggregate + one shuffle by word, so frequent words are
combined on the map side and the shuffle carries one row per distinct word per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import words
from quarry.operators.ranking import top_k

LEADERBOARD_SIZE = 10
KEYWORDS = 10
COLLOCATIONS = 100
APPROX_TOP = 20
# Items tracked by the frequent-items sketch; the count error is at most about
# 3.5 / (this rounded up to a power of two) of the total word count.
APPROX_TOP_TRACKED = 20000
DISTINCT_LG_ENTRIES = 16
# Sketches of the partitions are merged in this many groups first, then into one.
SKETCH_GROUPS = 64


def word_rows(lines: DataFrame, text: str = "value") -> DataFrame:
    """One row per word occurrence (column ``word``)."""
    return lines.select(F.explode(words(text)).alias("word"))


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per word occurrence with its 0-based position in the line."""
    return lines.select(
        "path", "line_no", F.posexplode(words("value")).alias("pos", "word")
    ).select("path", "line_no", F.col("pos").cast("int").alias("pos"), "word")


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    return word_rows(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_per_file(lines: DataFrame) -> DataFrame:
    rows = lines.select("path", F.explode(words("value")).alias("word"))
    return rows.groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))


def file_keywords(lines: DataFrame, k: int = KEYWORDS) -> DataFrame:
    """The k words of each file with the highest ``n * ln(files / files holding the word)``.

    Words that every file holds are left out. Ties go to the greater word.
    """
    counts = word_count_per_file(lines)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    scored = (
        counts.join(spread, "word")
        .withColumn("_files", lines.agg(F.count_distinct("path")).scalar())
        .where(F.col("_df") < F.col("_files"))
        .withColumn("score", F.col("n") * F.log(F.col("_files") / F.col("_df")))
    )
    best_first = Window.partitionBy("path").orderBy(F.round("score", 6).desc(), F.col("word").desc())
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("path", "rank", "word", "n", "score")


def top_words(lines: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    return top_k(word_count(lines), "n", "word", k)


def approx_top_words(
    lines: DataFrame, k: int = APPROX_TOP, tracked: int = APPROX_TOP_TRACKED
) -> DataFrame:
    """Approximate top-k words from a mergeable frequent-items sketch.

    Each partition builds a bounded sketch and the sketches are merged, so no
    per-word shuffle happens; the count error is bounded by a small fraction of the
    total number of words.
    """
    groups = word_rows(lines).groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("_group"))
    parts = groups.agg(F.expr(f"approx_top_k_accumulate(word, {int(tracked)})").alias("s"))
    sketch = parts.agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(s), {int(k)})").alias("top"))
    return sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("approx_n")
    )


def approx_distinct_words(lines: DataFrame, lg_nom_entries: int = DISTINCT_LG_ENTRIES) -> DataFrame:
    """Vocabulary size from a theta sketch (exact below 2^16 distinct words,
    about 0.4% relative standard error above)."""
    groups = word_rows(lines).groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("_group"))
    parts = groups.agg(F.theta_sketch_agg("word", lg_nom_entries).alias("s"))
    return parts.agg(
        F.theta_sketch_estimate(F.theta_union_agg("s", lg_nom_entries)).cast("double").alias("approx_words")
    )


def word_pairs(lines: DataFrame, text: str = "value") -> DataFrame:
    """``first, second, n``: how often two words stand side by side in a line, in this order."""
    # The explode keeps the split from being repeated for both words.
    split = lines.select(F.explode(F.array(words(text))).alias("_words"))
    next_words = F.slice("_words", 2, F.size("_words"))
    pairs = F.zip_with("_words", next_words, lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    rows = split.select(F.inline(pairs)).where(F.col("second").isNotNull())
    return rows.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


def word_collocations(pairs: DataFrame, k: int = COLLOCATIONS, least: int = 5) -> DataFrame:
    """The k pairs of :func:`word_pairs` that chance explains worst, by log-likelihood ratio.

    Each pair's occurrences are set against those of its first word with other words, of other
    words with its second, and of all others. Only pairs that occur ``least`` times or more, and
    more often than expected, take part. Ties go to the greater words.
    """
    firsts = pairs.groupBy("first").agg(F.sum("n").cast("double").alias("_first"))
    seconds = pairs.groupBy("second").agg(F.sum("n").cast("double").alias("_second"))
    frequent = pairs.where(F.col("n") >= least).join(firsts, "first").join(seconds, "second")
    counted = frequent.withColumn("_all", pairs.agg(F.sum("n").cast("double")).scalar())
    n, a, b, total = map(F.col, ("n", "_first", "_second", "_all"))

    def cell(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0)

    cells = cell(n, a, b) + cell(a - n, a, total - b) + cell(b - n, total - a, b)
    score = 2 * (cells + cell(total - a - b + n, total - a, total - b))
    scored = counted.where(n * total > a * b).select("first", "second", "n", score.alias("score"))
    return scored.orderBy(F.round("score", 3).desc(), F.desc("first"), F.desc("second")).limit(k)
