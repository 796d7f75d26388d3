"""The command line runs the whole job and the single layers."""

from __future__ import annotations

import os

from cardlake.__main__ import main
from cardlake.plans import etl
from cardlake.sources import files
from cardlake.sources.tables import read_table


def test_cli_run_then_layers(spark, sf0001, scratch):
    source = os.path.join(scratch, "source")
    for name in etl.SOURCES:
        read_table(spark, sf0001, name).write.parquet(os.path.join(source, name))
    assert main(["run", "--source", source, "--work", os.path.join(scratch, "work"), "--members", "10"]) == 0
    assert read_table(spark, source, "associado").count() == read_table(spark, sf0001, "associado").count() + 10
    bronze = os.path.join(scratch, "bronze")
    assert main(["bronze", "--source", source, "--bronze", bronze, "--unstamped"]) == 0
    out = os.path.join(scratch, "silver")
    assert main(["silver", "--bronze", bronze, "--out", out, "--distinct"]) == 0
    assert len(files.data_files(spark, out, ".csv")) == 1
