"""Command line: job listing and a run that writes its result."""

from __future__ import annotations

import os
import tempfile

from demandkit import cli


def test_run_writes_result(spark, tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "gaps")
    assert cli.main(["district_slot_gap", "--tables", tiny, "--out", out], spark=spark) == 0
    written = spark.read.parquet(out)
    assert written.count() == cli.jobs()["district_slot_gap"](spark, tiny).count()


def test_list_prints_every_job(capsys):
    assert cli.main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(cli.jobs()) and any(line.startswith("district_slot_gap") for line in lines)


def test_unknown_job_is_rejected():
    import pytest
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "--tables", "/nonexistent"])
