"""Test the physical plan properties that the core queries rely on for performance at scale."""

import re

import pytest

from faultline.plans import errors, logs, monitoring


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain(query) -> str:
        query(spark, sample_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (logs.parse_access_logs, 0),
        (errors.entity_error_stats, 1),
        (monitoring.alert_payloads, 1),
        (errors.top_error_offenders, 2),
    ],
)
def test_log_is_scanned_once_without_joins_or_python_udfs(plan_of, query, shuffles):
    node_names = nodes(plan_of(query))
    assert (node_names.count("Scan"), node_names.count("Exchange")) == (1, shuffles)
    assert not [
        name for name in node_names if re.search("Join|Cartesian|Python|Pandas", name)
    ]


def test_error_stats_reads_one_column_runs_three_regexes_and_aggregates_before_shuffle(
    plan_of,
):
    plan = plan_of(errors.entity_error_stats)
    assert "ReadSchema: struct<record_value:binary>" in plan
    assert plan.count("regexp_extract") == 3
    node_names = nodes(plan)
    assert node_names[node_names.index("Exchange") - 1] == "HashAggregate"


def test_top_offenders_applies_group_limit_before_shuffle(plan_of):
    assert "WindowGroupLimit Exchange" in " ".join(
        nodes(plan_of(errors.top_error_offenders))
    )
