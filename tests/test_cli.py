"""The command-line runner finds every job and writes results."""

import tempfile

import pytest

from logwarden.__main__ import main, run


def test_run_writes_result(spark, data_root):
    out = tempfile.mkdtemp(prefix="cli-") + "/alerts"
    run(spark, "high_cpu", f"{data_root}/sf0.01", out)
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        run(spark, "high_cpu", f"{data_root}/sf0.01", out)


def test_list(capsys):
    assert main(["--list"]) == 0
    assert "brute_force" in capsys.readouterr().out
