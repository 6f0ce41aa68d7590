import os

from tessera.__main__ import main


def test_cli_runs_a_job(spark, sf0001, tmp_path):
    out = str(tmp_path / "weekly")
    assert main(["tessera", "weekly_payment_totals", sf0001, out]) == 0
    assert os.path.isdir(out) and spark.read.parquet(out).count() > 0


def test_cli_rejects_unknown_job(capsys):
    assert main(["tessera", "no_such_job", "a", "b"]) == 2
