"""The command line lists every job and runs one."""

from __future__ import annotations

from tally.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    assert "sorted_word_count_job" in names and "streaming_word_count_job" in names
    assert "loaded" not in names and "blocks" not in names
    assert len(names) >= 60


def test_run_writes_to_the_given_folder(spark, sf001, scratch):
    assert main(["run", "term_search_count_job", sf001, "--param", "term=the", "--out", f"{scratch}/job"]) == 0
    lines = [r["value"] for r in spark.read.text(f"{scratch}/job/output").collect()]
    assert lines and all(line.startswith("the\t") for line in lines)
