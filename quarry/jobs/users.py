"""Table-level entry points for the user-dump jobs (``user_rows``, ``rep_board``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs.common import lines_table, table_path
from quarry.plans import users
from quarry.session import run_folder
from quarry.sinks.keyed import KeyedTable
from quarry.sinks.versions import write_version

TABLE = "user_rows"
BOARD = "rep_board"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_table(spark, tables_dir, TABLE)


def board_table(spark: SparkSession, tables_dir: str, root: str, view: str | None = None) -> KeyedTable:
    """The board as a keyed table at ``root``, created from the current board rows
    in ``tables_dir`` when it does not exist yet; with ``view``, SQL reads it under that name."""
    table = KeyedTable(spark, root, users.BOARD_SCHEMA, "reputation", view=view)
    table.create_if_missing(spark.read.schema(users.BOARD_SCHEMA).parquet(table_path(tables_dir, BOARD)))
    return table


def run_top_ten(spark: SparkSession, lines: DataFrame, board: KeyedTable, out: str) -> tuple[DataFrame, DataFrame]:
    """The top-ten job: report rejects, rank, upsert the board.

    The dump is parsed once: every row-element line is written under ``<out>/checked``
    as ``(id, reputation, reason)``, keeping the raw line only for rejected rows, and
    both the rejects and the ranking read that small table. The ten rows are written
    once under ``<out>/top`` for the upsert and the returned DataFrame.
    Returns ``(top_ten, new_board)``.
    """
    checked = users.checked_user_rows(lines).select(
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "id", "reputation", "reason"
    )
    parsed = write_version(checked, f"{out}/checked")
    write_version(parsed.where(F.col("reason").isNotNull()).select("value", "reason"), f"{out}/rejects")
    records = parsed.where(F.col("reason").isNull()).select("id", "reputation")
    top = write_version(users.top_k_distinct(records), f"{out}/top")
    new_board = board.upsert(users.board_rows(top))
    return top, new_board


def top_users_by_reputation(
    spark: SparkSession, tables_dir: str, root: str | None = None, view: str | None = None
) -> DataFrame:
    """Ten highest distinct reputations, one user each, also upserted into the board."""
    out = root or run_folder(spark, "top_ten")
    board = board_table(spark, tables_dir, f"{out}/board", view)
    top, _ = run_top_ten(spark, _lines(spark, tables_dir), board, out)
    return top.orderBy(top.reputation.desc())


def upsert_rep_board(
    spark: SparkSession, tables_dir: str, root: str | None = None, view: str | None = None
) -> DataFrame:
    """State of the board after the top-ten job upserts its rows."""
    out = root or run_folder(spark, "rep_board")
    board = board_table(spark, tables_dir, f"{out}/board", view)
    _, new_board = run_top_ten(spark, _lines(spark, tables_dir), board, out)
    return new_board


def _simple(plan):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return plan(_lines(spark, tables_dir))

    job.__name__ = plan.__name__
    job.__doc__ = plan.__doc__
    return job


parse_user_rows = _simple(users.parse_user_rows)
rejected_user_rows = _simple(users.rejected_user_rows)
one_user_per_reputation = _simple(users.one_user_per_reputation)
top_users_all_rows = _simple(users.top_users_all_rows)
reputation_histogram = _simple(users.reputation_histogram)
reputation_percentiles = _simple(users.reputation_percentiles)
user_attributes = _simple(users.user_attributes)
signup_cohorts = _simple(users.signup_cohorts)
