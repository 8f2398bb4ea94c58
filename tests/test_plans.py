"""Plan shape: top-k as TakeOrderedAndProject, no Python in batch plans, bounded
fold tails limited before the shuffle, partial aggregates and pruned scans."""

from __future__ import annotations

import pytest

from quarry.jobs import catalog, messages, receipts, users, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        catalog.top_uploaders_by_views,
        catalog.top_videos_by_views,
        users.top_users_all_rows,
        words.top_words,
    ],
)
def test_top_k_is_take_ordered(spark, sf01, job):
    assert "TakeOrderedAndProject" in _plan(job(spark, sf01))


@pytest.mark.parametrize(
    "job",
    [
        catalog.category_report,
        users.parse_user_rows,
        receipts.valid_receipt_amounts,
        words.word_count_per_file,
        messages.smoothed_counts_batch,
        messages.halving_mean_by_key,
    ],
)
def test_no_python_in_batch_plans(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_fold_drops_no_value_of_a_key(spark, sf01):
    plan = _plan(messages.halving_mean_by_key(spark, sf01))
    assert "WindowGroupLimit" not in plan and "collect_list" not in plan


def test_aggregates_are_partial(spark, sf01):
    assert "partial_count" in _plan(catalog.category_upload_counts(spark, sf01))


def test_cell_scan_reads_only_its_family(spark, sf01):
    plan = _plan(receipts.scan_receipt_family(spark, sf01))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "cf" in read_schema and "meta" not in read_schema


@pytest.mark.parametrize("job", [catalog.guarded_video_metrics, catalog.rejected_video_rows])
def test_a_line_is_split_once(spark, sf01, job):
    assert _plan(job(spark, sf01)).count("split(") == 1


@pytest.mark.parametrize("job", [users.parse_user_rows, users.rejected_user_rows])
def test_a_row_is_parsed_once(spark, sf01, job):
    assert _plan(job(spark, sf01)).count("from_xml") == 1


@pytest.mark.parametrize("job", [words.approx_top_words, words.approx_distinct_words])
def test_sketches_merge_in_groups(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert "hashpartitioning(_group" in plan and "SinglePartition" in plan
