"""The command-line runner writes a job's result as Parquet."""

import pandas as pd

from fleetlake.__main__ import main


def test_runs_a_job_by_name(spark, sf001, workdir):
    out = f"{workdir}/top"
    assert main(["exploration.top_lines", sf001, out]) == 0
    top = pd.read_parquet(out)
    assert len(top) == 10 and list(top.columns) == ["linha", "total"]


def test_rejects_unknown_jobs():
    assert main(["exploration.no_such_job", "/x", "/y"]) == 2
    assert main(["exploration.COUNT_BY_LINE_SQL", "/x", "/y"]) == 2
