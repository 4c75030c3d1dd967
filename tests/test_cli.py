"""The command-line runner writes a report to a new folder."""

import os

import pytest

from postwatch.__main__ import RUNNABLE, main


def test_runs_a_report(spark, sf0001, scratch):
    out = os.path.join(scratch, "engagement")
    assert main(["engagement_totals", sf0001, out], spark=spark) == 0
    rows = spark.read.parquet(out).collect()
    assert {r.entity for r in rows} and all(r.total_comments >= 0 for r in rows)


def test_refuses_an_existing_output(spark, sf0001, scratch):
    with pytest.raises(Exception):
        main(["engagement_totals", sf0001, scratch], spark=spark)


def test_lists_reports(capsys):
    assert main(["--list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(RUNNABLE)
