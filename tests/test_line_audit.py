"""Repeated log lines are counted on short keys. All lines are made up for the test."""

import re

from footfall.operators.audits import duplicate_line_audit
from footfall.sources.access_log import LOG_SCHEMA


def test_only_equal_lines_repeat_and_whole_lines_are_not_shuffled(spark, capsys):
    rest = [None] * (len(LOG_SCHEMA) - 3)
    lines = [
        ("a", "bc", None, *rest, "log20170101.csv"),
        ("ab", "c", None, *rest, "log20170101.csv"),
        ("ab", "c", "", *rest, "log20170101.csv"),
        ("ab", "c", "-", *rest, "log20170101.csv"),
        ("ab", None, "c", *rest, "log20170101.csv"),
        *[("é:1", "0:", None, *rest, "log20170102.csv")] * 3,
        ("é:1", "0:", "", *rest, "log20170102.csv"),
    ]
    columns = ", ".join(f"`{name}` STRING" for name in (*LOG_SCHEMA.names, "file_name"))
    audit = duplicate_line_audit(spark.createDataFrame(lines, columns))
    assert [tuple(row) for row in audit.collect()] == [("log20170102.csv", 4, 2, 1)]
    audit.explain()
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    assert keys and all("browser" not in key for key in keys)
