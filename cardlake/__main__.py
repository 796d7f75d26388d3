"""Command line: run the whole job, or one layer, over folders of Parquet tables.

    python -m cardlake run    --source SRC --work OUT [--members 100] [--seed 0] [--as-of 2026-07-01]
    python -m cardlake bronze --source SRC --bronze OUT [--unstamped]
    python -m cardlake silver --bronze SRC --out OUT [--distinct] [--lossless]

The Spark session comes from the environment (spark-submit or a local
default); set ``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from cardlake.model import SOURCE_TABLES
from cardlake.operators import lookups
from cardlake.plans import bronze as bronze_plans
from cardlake.plans import etl
from cardlake.plans.silver import export_silver
from cardlake.session import apply_recommended_conf
from cardlake.sources.tables import read_table


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cardlake")
    sub = p.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="ensure tables, append a generated batch, Bronze, Silver CSV")
    run.add_argument("--source", required=True)
    run.add_argument("--work", required=True)
    run.add_argument("--members", type=int, default=100)
    run.add_argument("--seed", type=int, default=0)
    run.add_argument("--as-of", type=dt.datetime.fromisoformat, default=etl.AS_OF)
    b = sub.add_parser("bronze", help="snapshot the four source tables into Bronze")
    b.add_argument("--source", required=True)
    b.add_argument("--bronze", required=True)
    b.add_argument("--unstamped", action="store_true")
    s = sub.add_parser("silver", help="build Silver from Bronze and export one CSV file")
    s.add_argument("--bronze", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--distinct", action="store_true")
    s.add_argument("--lossless", action="store_true")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"cardlake-{args.command}").getOrCreate()
    apply_recommended_conf(spark)
    if args.command == "run":
        report = etl.run_pipeline(spark, args.source, args.work, args.members, args.seed, args.as_of)
        report.show(truncate=False)
    elif args.command == "bronze":
        sources = {s.name: read_table(spark, args.source, s.name) for s in SOURCE_TABLES}
        bronze_plans.bronze_ingest(sources, args.bronze, stamp=not args.unstamped)
    else:
        t = {s.name: bronze_plans.read_bronze(spark, args.bronze, s.name) for s in SOURCE_TABLES}
        build = lookups.silver_flat_distinct if args.distinct else lookups.silver_flat
        silver = build(t["movimento"], t["cartao"], t["conta"], t["associado"])
        print(export_silver(spark, silver, args.out, lossless=args.lossless).count(), "rows exported")
    return 0


if __name__ == "__main__":
    sys.exit(main())
