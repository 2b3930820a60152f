"""The command-line jobs, run in-process against the small landed tables."""

import json

from marketlens.__main__ import main


def run(capsys, *args):
    assert main(list(args)) == 0
    return json.loads(capsys.readouterr().out.strip().splitlines()[-1])


def test_indicator_load_appends_and_reports(spark, sf001, scratch, capsys):
    args = ["indicator-load", "--responses", f"{sf001}/indicator_responses.parquet",
            "--target", f"{scratch}/indicators", "--failures", f"{scratch}/failures",
            "--countries", f"{sf001}/countries.parquet", "--codes", f"{sf001}/indicator_codes.parquet"]
    first = run(capsys, *args)
    second = run(capsys, *args)
    assert second["table_rows"] == 2 * first["table_rows"] > 0
    outcomes = {r.outcome for r in spark.read.parquet(f"{scratch}/failures").collect()}
    assert outcomes <= {"failed", "missing"} and outcomes
    latest = run(capsys, "indicator-load", "--repeatable", "--responses",
                 f"{sf001}/indicator_responses.parquet", "--target", f"{scratch}/latest")
    again = run(capsys, "indicator-load", "--repeatable", "--responses",
                f"{sf001}/indicator_responses.parquet", "--target", f"{scratch}/latest")
    assert latest["table_rows"] == again["table_rows"] > 0
