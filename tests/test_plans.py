"""Physical plans: no Python outside user code, broadcast stop list, filters reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from tally.operators import words as W
from tally.plans import log_jobs, table_jobs, text_jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    text_jobs.text_lines, text_jobs.whitespace_tokens, text_jobs.per_file_word_counts,
    text_jobs.top_words_excluding_stop_list, text_jobs.saved_search_counts, text_jobs.approx_top_words,
    text_jobs.approx_distinct_words, text_jobs.repeated_text_lines, log_jobs.parsed_access_log,
    log_jobs.duplicate_log_lines, log_jobs.lines_per_user_name, log_jobs.arrival_delay_bands,
    table_jobs.load_reject_summary, table_jobs.table_diff, table_jobs.unmatched_removals,
], ids=lambda j: j.__name__)
def test_no_python_in_core_plans(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_stop_list_is_a_broadcast_anti_join_below_the_count(spark, sf001):
    blocks = spark.read.parquet(f"{sf001}/text_blocks.parquet")
    stops = spark.read.parquet(f"{sf001}/stop_words.parquet")
    counts = W.count_words(W.exclude_stop_words(W.explode_tokens(blocks, "body"), stops))
    plan = plan_of(counts)
    assert "BroadcastHashJoin LeftAnti" in plan
    tree = plan.split("\n\n")[0]
    assert tree.index("BroadcastHashJoin") > tree.index("Exchange")


def test_loading_pushes_target_and_batch_to_the_scan(spark, sf001):
    plan = plan_of(table_jobs.int_predicate_filter(spark, sf001))
    assert "EqualTo(target,loans)" in plan and "EqualTo(batch,1)" in plan
    assert "Exchange" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(text_jobs.per_file_word_counts(spark, sf001))
    assert "ReadSchema: struct<file_name:string,body:string>" in plan


def test_counts_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_of(W.word_count(spark.read.parquet(f"{sf001}/text_blocks.parquet"), "body"))
    tree = plan.split("\n\n")[0]
    assert tree.count("HashAggregate") == 2


def test_saved_searches_go_to_the_words(spark, sf001):
    tree = plan_of(text_jobs.saved_search_counts(spark, sf001)).split("\n\n")[0].splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in tree]
    sent = [k for k, line in enumerate(tree) if "BroadcastExchange" in line]
    assert sent
    for k in sent:
        below = next((j for j in range(k + 1, len(tree)) if depth[j] <= depth[k]), len(tree))
        assert not any("Generate" in line for line in tree[k:below])  # what is sent to every task holds no words
