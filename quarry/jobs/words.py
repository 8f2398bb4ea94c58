"""Table-level entry points for the text-corpus jobs (``text_lines``, ``documents``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.jobs.common import table_path
from quarry.plans import words
from quarry.session import run_folder
from quarry.sinks.text import read_kv_folder, write_kv_text
from quarry.sinks.versions import write_version
from quarry.sources.lines import read_text_files

TABLE = "text_lines"
DOCUMENTS = "documents"


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema("path string, line_no bigint, value string").parquet(
        table_path(tables_dir, TABLE)
    )


def run_word_count(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """The word-count job: write sorted ``word<TAB>n`` lines and read them back."""
    folder = write_kv_text(words.word_count(lines), "word", "n", f"{out}/result")
    return read_kv_folder(spark, folder, "word", "n", "bigint")


def word_count(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Case-sensitive word frequencies over every corpus line, written as a result folder."""
    return run_word_count(spark, corpus(spark, tables_dir), root or run_folder(spark, "word_count"))


def word_count_result_file(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The word count's text result folder, read back over all its part files."""
    return run_word_count(spark, corpus(spark, tables_dir), root or run_folder(spark, "word_count_file"))


def word_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.schema("doc_id bigint, text string").parquet(table_path(tables_dir, DOCUMENTS))
    return words.word_count(docs, text="text")


def _simple(plan):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return plan(corpus(spark, tables_dir))

    job.__name__ = plan.__name__
    job.__doc__ = plan.__doc__
    return job


line_tokens = _simple(words.line_tokens)
top_words = _simple(words.top_words)
word_count_per_file = _simple(words.word_count_per_file)
approx_top_words = _simple(words.approx_top_words)
approx_distinct_words = _simple(words.approx_distinct_words)


def file_keywords(spark: SparkSession, tables_dir: str, text_folder: str | None = None) -> DataFrame:
    """The ten words that set each corpus file apart; with ``text_folder``, of the plain text
    files in it."""
    return words.file_keywords(corpus(spark, tables_dir) if text_folder is None else read_text_files(spark, text_folder))


def word_collocations(
    spark: SparkSession, tables_dir: str, root: str | None = None, text_folder: str | None = None
) -> DataFrame:
    """The hundred word pairs that stand side by side far more often than chance explains; with
    ``text_folder``, those of the plain text files in it.

    Pairs are counted once, into a table under ``root`` that totals and scores are taken from.
    """
    lines = corpus(spark, tables_dir) if text_folder is None else read_text_files(spark, text_folder)
    out = root or run_folder(spark, "word_collocations")
    return words.word_collocations(write_version(words.word_pairs(lines), f"{out}/pairs"))
