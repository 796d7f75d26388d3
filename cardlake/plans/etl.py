"""The whole job and the generator jobs.

``run_pipeline`` is the entry point of a full run over a writable source
folder: it makes sure the four source tables exist, appends a generated
batch (members, then accounts, cards and transactions, with ids above the
old maxima), snapshots Bronze and rebuilds and exports Silver.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.model import SOURCE_TABLES, TableSpec
from cardlake.operators import generate, lookups
from cardlake.plans.bronze import bronze_ingest, read_bronze
from cardlake.session import join_path, run_dir
from cardlake.sources import files
from cardlake.sources.tables import read_table

AS_OF = dt.datetime(2026, 7, 1)
SOURCES = tuple(s.name for s in SOURCE_TABLES)


def _source_path(spark: SparkSession, source_root: str, name: str) -> str:
    """A source table is the folder ``<root>/<name>.parquet`` if present, else ``<root>/<name>``."""
    suffixed = join_path(source_root, f"{name}.parquet")
    return suffixed if files.path_exists(spark, suffixed) else join_path(source_root, name)


def ensure_tables(spark: SparkSession, source_root: str, specs: tuple[TableSpec, ...] = SOURCE_TABLES) -> list[str]:
    """Creates each missing table as an empty typed table (a Parquet folder);
    existing ones are left untouched. Returns the names created."""
    created = []
    for spec in specs:
        path = _source_path(spark, source_root, spec.name)
        if not files.path_exists(spark, path):
            spark.createDataFrame([], spec.schema).write.mode("errorifexists").parquet(path)
            created.append(spec.name)
    return created


def _source(spark: SparkSession, source_root: str, name: str) -> DataFrame:
    spec = {s.name: s for s in SOURCE_TABLES}[name]
    return spark.read.schema(spec.schema).parquet(_source_path(spark, source_root, name))


def _next_id(df: DataFrame) -> int:
    top = df.agg(F.max("id")).first()[0]
    return (top or 0) + 1


# The source keeps a log of its generated batches: a row when one begins, with its
# parameters and the first id that it takes in each table, and one when it is complete.
BATCHES = "generated_batches"
BATCH_SCHEMA = (
    "number int, complete boolean, n int, seed int, as_of timestamp_ntz, "
    + ", ".join(f"{name} bigint" for name in SOURCES)
)


def _batches(spark: SparkSession, source_root: str) -> DataFrame:
    path = join_path(source_root, BATCHES)
    if not files.path_exists(spark, path):
        return spark.createDataFrame([], BATCH_SCHEMA)
    return spark.read.schema(BATCH_SCHEMA).parquet(path)


def append_generated_batch(
    spark: SparkSession, source_root: str, n: int, seed: int, as_of: dt.datetime
) -> None:
    """Appends n members with one account and card each and 3 to 8
    transactions per card, parents before children.

    If an earlier run stopped between the four tables, its batch is finished instead of
    adding another one: every batch is logged before its first write, and the tables that
    already hold its ids are left as they are.
    """
    if n <= 0:
        return
    log = join_path(source_root, BATCHES)
    last = _batches(spark, source_root).orderBy(F.desc("number"), F.desc("complete")).first()
    if last is not None and not last["complete"]:
        batch = last
    else:
        firsts = [_next_id(_source(spark, source_root, name)) for name in SOURCES]
        begun = spark.createDataFrame([(last["number"] + 1 if last else 1, False, n, seed, as_of, *firsts)], BATCH_SCHEMA)
        batch = begun.first()
        begun.write.mode("append").parquet(log)
    n, seed, as_of = batch["n"], batch["seed"], batch["as_of"]
    members = generate.generate_members(spark, n, seed, first_id=batch["associado"])
    accounts = generate.generate_accounts(members, as_of, seed, first_id=batch["conta"])
    cards = generate.generate_cards(accounts, members, seed, first_id=batch["cartao"])
    txns = generate.generate_transactions(cards, as_of, seed, first_id=batch["movimento"])
    for name, df in (("associado", members), ("conta", accounts), ("cartao", cards), ("movimento", txns)):
        if _next_id(_source(spark, source_root, name)) == batch[name]:
            df.write.mode("append").parquet(_source_path(spark, source_root, name))
    done = batch.asDict() | {"complete": True}
    spark.createDataFrame([tuple(done.values())], BATCH_SCHEMA).write.mode("append").parquet(log)


def _counts(spark: SparkSession, source_root: str) -> dict[str, int]:
    return {n: _source(spark, source_root, n).count() for n in SOURCES}


def run_pipeline(
    spark: SparkSession,
    source_root: str,
    work_root: str,
    n: int = 100,
    seed: int = 0,
    as_of: dt.datetime = AS_OF,
) -> DataFrame:
    """Runs every stage in order and reports rows before and after per table.

    A failing stage stops the run with an error naming it; stages before it
    keep their committed output. A rerun finishes a batch that was stopped half-way
    instead of adding another one, and rebuilds Bronze and Silver.
    """
    from cardlake.plans.silver import export_silver

    bronze_root = join_path(work_root, "bronze")
    with _stage("ensure source tables"):
        ensure_tables(spark, source_root)
        before = _counts(spark, source_root)
    with _stage("append generated batch"):
        append_generated_batch(spark, source_root, n, seed, as_of)
    with _stage("bronze snapshot"):
        bronze_ingest({name: _source(spark, source_root, name) for name in SOURCES}, bronze_root, stamp=True)
    with _stage("silver export"):
        b = {name: read_bronze(spark, bronze_root, name) for name in SOURCES}
        silver = lookups.silver_flat(b["movimento"], b["cartao"], b["conta"], b["associado"])
        exported = export_silver(spark, silver, join_path(work_root, "silver"))
    after = _counts(spark, source_root)
    rows = [(name, before[name], after[name]) for name in SOURCES] + [("silver", 0, exported.count())]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


class StageFailed(RuntimeError):
    """A stage of the full run failed; the message names it."""


@contextmanager
def _stage(name: str):
    try:
        yield
    except StageFailed:
        raise
    except Exception as exc:
        raise StageFailed(f"stage '{name}' failed: {exc}") from exc


def full_etl_run(spark: SparkSession, root: str) -> DataFrame:
    """A full run whose source starts as a copy of the given tables."""
    base = run_dir(spark, "full_etl_run")
    source_root = join_path(base, "source")
    for name in SOURCES:
        files.parquet_snapshot(read_table(spark, root, name), join_path(source_root, name))
    return run_pipeline(spark, source_root, join_path(base, "work"))


def generate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """One synthetic account per member of the given table."""
    return generate.generate_accounts(read_table(spark, root, "associado"), AS_OF, seed=0)


def generate_cards(spark: SparkSession, root: str) -> DataFrame:
    """One synthetic card per account of the given table."""
    return generate.generate_cards(read_table(spark, root, "conta"), read_table(spark, root, "associado"), seed=0)


def generate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """3 to 8 synthetic transactions per card of the given table."""
    return generate.generate_transactions(read_table(spark, root, "cartao"), AS_OF, seed=0)
