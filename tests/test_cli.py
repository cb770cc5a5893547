"""The command line lists reports and writes one to a new folder."""

from __future__ import annotations

from orderlens.__main__ import main


def test_list_names_reports(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "state_monthly_revenue" in names and "seller_risk_matrix" in names


def test_report_writes_parquet(spark, small_dir, tmp_path):
    out = tmp_path / "risk"
    assert main(["report", "route_risk", small_dir, "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0
