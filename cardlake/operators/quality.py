"""Data-quality checks the source database would enforce, and profiles.

Parquet tables carry no constraints, so the checks a database applies on
insert (unique non-null keys, references to existing parents, declared types
and text widths) become queries. Key checks aggregate by key with map-side
combining, so a key repeated on a third of all rows is still one small group
per task before the shuffle; reference checks are anti or outer joins whose
skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.render import as_text
from cardlake.functions.text import has_blank_edges, may_change_under_nfc, nfc, trim_ws
from cardlake.model import AMOUNT_LIMIT, INT_MAX, INT_MIN, MAX_AGE, MIN_AGE, SPECS, TableSpec
from cardlake.operators.lookups import missing_ids
from cardlake.session import stored


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def primary_key_violations(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Key values that are null (one row for all nulls) or held by several rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    bad = counts.where(F.col(key).isNull() | (F.col("copies") > 1))
    return bad.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), "copies")


def all_primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([primary_key_violations(tables[n], n) for n in ("associado", "conta", "cartao", "movimento")])


def member_age_violations(members: DataFrame) -> DataFrame:
    problem = (
        F.when(F.col("idade").isNull(), "missing")
        .when(F.col("idade") < MIN_AGE, "too_young")
        .when(F.col("idade") > MAX_AGE, "too_old")
    )
    return members.select("id", "idade", problem.alias("problem")).where(F.col("problem").isNotNull())


def _problems(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose condition holds (nulls dropped)."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())


def not_nfc_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` differs from its NFC form. Only values a JVM-side
    check cannot clear (combining marks, jamo, characters NFC replaces) go
    through the Python normalizer."""
    candidates = df.where(F.col(col).isNotNull() & may_change_under_nfc(F.col(col)))
    return candidates.withColumn("_nfc", nfc(F.col(col))).where(F.col(col) != F.col("_nfc")).drop("_nfc")


def member_text_anomalies(members: DataFrame) -> DataFrame:
    """Stray blanks, non-NFC text, excess length and upper-case e-mails."""
    widths = SPECS["associado"].widths
    parts = []
    for col in ("nome", "sobrenome", "email"):
        v = F.col(col)
        checks = [
            ("blank_edges", has_blank_edges(v)),
            ("too_long", F.length(v) > widths[col]),
        ]
        if col == "email":
            checks.append(("email_case", v != F.lower(v)))
        rows = members.where(v.isNotNull()).select(
            "id", F.lit(col).alias("column_name"), F.explode(_problems(checks)).alias("problem"), v.alias("value")
        )
        parts.append(rows)
        parts.append(
            not_nfc_rows(members.select("id", col), col).select(
                "id", F.lit(col).alias("column_name"), F.lit("not_nfc").alias("problem"), v.alias("value")
            )
        )
    return union_all(parts)


def printed_form(first: Column, last: Column) -> Column:
    """How the source prints a holder's name, before NFC: trimmed parts, one space, upper case."""
    return F.upper(F.concat_ws(" ", trim_ws(first), trim_ws(last)))


def printed_name_mismatches(cards: DataFrame, members: DataFrame) -> DataFrame:
    """Cards whose printed name differs from the holder's name beyond case, blanks and form.

    Both sides are compared in NFC. Pairs where neither text can change under
    NFC are compared JVM-side; only the rest go through the Python normalizer.
    """
    m = members.select(F.col("id").alias("id_associado"), "nome", "sobrenome").where(
        F.col("nome").isNotNull() & F.col("sobrenome").isNotNull()
    )
    c = cards.select("id", "id_associado", "nom_impresso").where(F.col("nom_impresso").isNotNull())
    j = c.join(m, "id_associado").select(
        "id",
        "id_associado",
        "nom_impresso",
        printed_form(F.col("nome"), F.col("sobrenome")).alias("_expected"),
        trim_ws(F.col("nom_impresso")).alias("_printed"),
    )
    unstable = may_change_under_nfc(F.col("_expected")) | may_change_under_nfc(F.col("_printed"))
    plain = j.where(~unstable).where(F.col("_printed") != F.col("_expected")).select(
        "id", "id_associado", "nom_impresso", F.col("_expected").alias("expected_name")
    )
    composed = (
        j.where(unstable)
        .withColumn("expected_name", nfc(F.col("_expected")))
        .withColumn("_printed_nfc", nfc(F.col("_printed")))
        .where(F.col("_printed_nfc") != F.col("expected_name"))
        .select("id", "id_associado", "nom_impresso", "expected_name")
    )
    return plain.unionByName(composed)


def limit_checks(spec: TableSpec) -> list[tuple[str, Column, Column, Column | None]]:
    """(column, breaks-limit condition, reason, length) for each declared limit."""
    checks = []
    for col, width in spec.widths.items():
        n = F.length(F.col(col))
        checks.append((col, n > width, F.lit("too_long"), n))
    fields = {f.name: f.dataType.simpleString() for f in spec.schema.fields}
    if "vlr_transacao" in fields:
        limit = F.lit(AMOUNT_LIMIT).cast("decimal(10,2)")
        bad = F.abs("vlr_transacao") > limit
        checks.append(("vlr_transacao", bad, F.lit("out_of_range"), None))
    if "idade" in fields:
        v = F.col("idade").cast("bigint")
        checks.append(("idade", (v < INT_MIN) | (v > INT_MAX), F.lit("out_of_range"), None))
    return checks


def conform_types(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Splits rows into those within every declared limit, in the declared types,
    and the others as they are, with the ``violations`` they have: an entry per
    column that breaks its limit. Nulls break no limit. ``df`` may store wider
    types than declared."""
    checks = limit_checks(spec)
    entries = F.filter(
        F.array(
            *[
                F.when(
                    cond,
                    F.struct(
                        F.lit(col).alias("column_name"),
                        reason.alias("reason"),
                        (length if length is not None else F.lit(None)).cast("int").alias("length"),
                    ),
                )
                for col, cond, reason, length in checks
            ]
        ),
        lambda x: x.isNotNull(),
    )
    flagged = df.withColumn("violations", entries)
    accepted = flagged.where(F.size("violations") == 0).select(
        *(F.col(f.name).cast(f.dataType) for f in spec.schema.fields)
    )
    return accepted, flagged.where(F.size("violations") > 0)


def type_violations(rejected: dict[str, DataFrame]) -> DataFrame:
    """One row per row and column of the given tables' ``rejected`` rows that breaks a limit."""
    return union_all(
        [df.select(F.lit(name).alias("table_name"), F.col("id"), F.inline("violations")) for name, df in rejected.items()]
    )


def _flag_rows(df: DataFrame, spec: TableSpec, tables: dict[str, DataFrame]) -> DataFrame:
    """Each row of ``df`` with key, reference and limit flags."""
    # Only repeated ids are joined back: usually a handful, so the table is
    # not reshuffled by id just to learn that its keys are unique.
    repeated = stored(
        df.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("_kid"))
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select("_kid", F.lit(True).alias("_repeated")),
        "repeated-ids",
    )
    out = df.join(repeated, F.col("id") == F.col("_kid"), "left").drop("_kid")
    out = out.withColumn("_key_bad", F.col("id").isNull() | F.col("_repeated").isNotNull()).drop("_repeated")
    fk_flags = []
    for i, ref in enumerate(spec.references):
        # Only the missing ids are joined, usually a handful as well.
        missing = missing_ids(df, ref.column, tables[ref.parent]).withColumnRenamed("missing_id", f"_missing{i}")
        out = out.join(missing, F.col(ref.column) == F.col(f"_missing{i}"), "left")
        fk_flags.append(F.col(f"_missing{i}").isNotNull())
    out = out.withColumn("_fk_bad", reduce(lambda a, b: a | b, fk_flags, F.lit(False)))
    limits = [cond for _, cond, _, _ in limit_checks(spec)]
    out = out.withColumn("_limit_bad", F.coalesce(reduce(lambda a, b: a | b, limits, F.lit(False)), F.lit(False)))
    return out


def quality_scorecard(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name in ("associado", "conta", "cartao", "movimento"):
        f = _flag_rows(tables[name], SPECS[name], tables)
        key_bad = F.coalesce(F.col("_key_bad"), F.lit(False))
        limit_bad = F.coalesce(F.col("_limit_bad"), F.lit(False))
        parts.append(
            f.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count(F.when(key_bad, 1)).alias("key_violations"),
                F.count(F.when(F.col("_fk_bad"), 1)).alias("fk_violations"),
                F.count(F.when(limit_bad, 1)).alias("limit_violations"),
                F.count(F.when(~key_bad & ~F.col("_fk_bad") & ~limit_bad, 1)).alias("clean_rows"),
            )
        )
    return union_all(parts)


def _slot(dtype: str) -> str:
    """The value slot of a column type: integers share one, every decimal type
    and every other type has its own, so values render in their own form."""
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return "integral"
    return "".join(ch if ch.isalnum() else "_" for ch in dtype)


def all_column_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, exact distinct values and range of every column of every
    table, in two scans per table and one shared pair of aggregations.

    Each row is stacked into one (table, column, value) entry per column, with
    the value in a slot of its own type so ranges keep the column's own order.
    Entries are counted per distinct value (combined map-side, so the shuffle
    carries distinct values, not rows), and each column's profile is read off
    those counts: rows are the sum, nulls the count of the null value,
    distinct values the non-null keys. Ranges come from one ungrouped aggregate
    per table, since grouping by column would sort all distinct texts.
    """
    slot_type: dict[str, str] = {}
    for df in tables.values():
        for _, t in df.dtypes:
            slot_type.setdefault(_slot(t), "bigint" if _slot(t) == "integral" else t)
    slots = sorted(slot_type)
    value_cols = [f"v_{k}" for k in slots]

    def stacked(df: DataFrame, table: str) -> DataFrame:
        types = dict(df.dtypes)
        entries = []
        for c in df.columns:
            fields = [F.lit(table).alias("table_name"), F.lit(c).alias("column_name")]
            for k in slots:
                v = F.col(c) if _slot(types[c]) == k else F.lit(None)
                fields.append(v.cast(slot_type[k]).alias(f"v_{k}"))
            entries.append(F.struct(*fields))
        return df.select(F.inline(F.array(*entries)))

    everything = union_all([stacked(df, name) for name, df in tables.items()])
    counts = everything.groupBy("table_name", "column_name", *value_cols).agg(F.count(F.lit(1)).alias("n"))
    present = reduce(lambda a, b: a | b, [F.col(v).isNotNull() for v in value_cols])
    prof = counts.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("null_count"),
        F.count(F.when(present, 1)).alias("distinct_count"),
    )

    def ranges(df: DataFrame, table: str) -> DataFrame:
        """A row for every column, also of an empty table."""
        entries = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                as_text(F.min(c)).alias("min_value"),
                as_text(F.max(c)).alias("max_value"),
            )
            for c in df.columns
        ]
        return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))

    return union_all([ranges(df, name) for name, df in tables.items()]).join(prof, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col("null_count"), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
        "min_value",
        "max_value",
    )


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """The profile of one table's columns (see all_column_profiles)."""
    return all_column_profiles({table: df})


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count (nulls and repeats included)."""
    return union_all(
        [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    )
