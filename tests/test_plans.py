"""Physical plan shapes: shuffles, Python evaluation and pruned scans."""

from __future__ import annotations

from quarry.plans import messages as MJ
from quarry.plans import passengers as PJ
from quarry.plans import text as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.collect()
    return _plan(df)


def test_word_count_is_one_scan_and_one_shuffle_in_the_jvm(spark, small):
    from quarry.operators import words as W

    plan = _plan(W.word_count(T.text_lines(spark, small).select("value")))
    assert plan.count("Exchange") == 1
    assert "PythonEval" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<value:string>" in plan
    assert plan.count("FileScan parquet") == 1


def test_late_record_report_reads_and_shuffles_the_log_once(spark, medium):
    plan = _final_plan(MJ.late_record_report(spark, medium))
    assert plan.count("ReusedExchange") >= 1


def test_training_scan_reads_three_columns_and_pushes_the_folder_filter(spark, small):
    plan = _plan(PJ.training_rows(spark, small))
    assert "StringContains(path,passengers/train/)" in plan
    assert "ReadSchema: struct<path:string,value:string>" in plan


def _counts_in_moderate_tasks(lines_of_counts) -> bool:
    return "REBALANCE_PARTITIONS_BY_COL" in _plan(lines_of_counts)


def test_document_frequency_counts_in_tasks_of_moderate_size(spark, small):
    assert _counts_in_moderate_tasks(T.word_document_frequency(spark, small))


def test_counts_by_file_are_made_in_tasks_of_moderate_size(spark, small):
    assert _counts_in_moderate_tasks(T.word_count_by_file(spark, small))


def test_search_index_is_counted_in_tasks_of_moderate_size(spark, small):
    from quarry.operators import words as W

    assert _counts_in_moderate_tasks(W.normalized_word_count(T.text_lines(spark, small).select("path", "value"), by=("path",)))
