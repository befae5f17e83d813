"""The command-line launcher and the configured session."""

import glob

from shelfspark.__main__ import main
from shelfspark.session import DEFAULTS, build_session


def test_session_defaults(spark):
    s = build_session()
    assert s is spark or s.sparkContext is spark.sparkContext
    assert "spark.sql.session.timeZone" in DEFAULTS


def test_report_command_exports_csv(spark, data_dir, scratch):
    out = f"{scratch}/band_summary"
    assert main(["report", "band_summary", "--tables", f"{data_dir}/sf0.001", "--out", out]) == 0
    files = glob.glob(f"{out}/*.csv")
    assert files
    with open(files[0], encoding="utf-8") as h:
        assert h.readline().strip() == "rating_band,total_books,avg_price,in_stock_count"
