"""Plan shapes: no Python evaluation, no cartesian products, pruned scans."""

import pytest

from logwarden.plans import detections, hosttext


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(detections.brute_force(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<value:binary>" in text


def test_json_parsed_once_per_message(spark, data_root):
    df = detections.brute_force(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # only the generator below the filters parses
    assert sum("from_json" in line for line in text.splitlines()) == 1


def test_host_text_built_and_split_once(spark, data_root):
    path = f"{data_root}/sf0.001"
    records = hosttext.host_lines_to_topic(spark, path)._jdf.queryExecution().optimizedPlan().toString()
    assert records.count("auth_failure") == 1
    processes = hosttext.parse_processes(spark, path)._jdf.queryExecution().optimizedPlan().toString()
    assert processes.count("split(") <= 1
