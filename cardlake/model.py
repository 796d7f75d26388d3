"""The card data model, described as data.

Each source table has a declared schema, a primary key, the text widths the
source database enforces and its references to parent tables. The Silver
mapping lists the ten exported columns in order with the table column each is
taken from. Table and column names are the source's own, because they are the
output contract of the Bronze and Silver layers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Reference:
    """A nullable many-to-one reference ``table.column -> parent.id``."""

    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str = "id"
    widths: dict[str, int] = field(default_factory=dict)
    references: tuple[Reference, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AMOUNT = T.DecimalType(10, 2)
# Sums of amounts: wide enough for any realistic number of transactions.
TOTAL = T.DecimalType(20, 2)

ASSOCIADO = TableSpec(
    "associado",
    _schema(
        ("id", T.LongType()),
        ("nome", T.StringType()),
        ("sobrenome", T.StringType()),
        ("idade", T.IntegerType()),
        ("email", T.StringType()),
    ),
    # Declared text widths of the source database, in characters.
    widths={"nome": 100, "sobrenome": 100, "email": 200},
)

CONTA = TableSpec(
    "conta",
    _schema(
        ("id", T.LongType()),
        ("tipo", T.StringType()),
        ("data_criacao", T.TimestampNTZType()),
        ("id_associado", T.LongType()),
    ),
    widths={"tipo": 20},
    references=(Reference("id_associado", "associado"),),
)

CARTAO = TableSpec(
    "cartao",
    _schema(
        ("id", T.LongType()),
        ("num_cartao", T.LongType()),
        ("nom_impresso", T.StringType()),
        ("id_conta", T.LongType()),
        ("id_associado", T.LongType()),
    ),
    widths={"nom_impresso": 200},
    references=(Reference("id_conta", "conta"), Reference("id_associado", "associado")),
)

MOVIMENTO = TableSpec(
    "movimento",
    _schema(
        ("id", T.LongType()),
        ("vlr_transacao", AMOUNT),
        ("des_transacao", T.StringType()),
        ("data_movimento", T.TimestampNTZType()),
        ("id_cartao", T.LongType()),
    ),
    widths={"des_transacao": 200},
    references=(Reference("id_cartao", "cartao"),),
)

MOVIMENTO_LOG = TableSpec(
    "movimento_log",
    _schema(
        ("seq", T.LongType()),
        ("op", T.StringType()),
        ("id", T.LongType()),
        ("vlr_transacao", AMOUNT),
        ("des_transacao", T.StringType()),
        ("data_movimento", T.TimestampNTZType()),
        ("id_cartao", T.LongType()),
        ("capturado_em", T.TimestampNTZType()),
    ),
    key="seq",
)

# Source tables in load order: parents before children.
SOURCE_TABLES: tuple[TableSpec, ...] = (ASSOCIADO, CONTA, CARTAO, MOVIMENTO)
ALL_TABLES: tuple[TableSpec, ...] = SOURCE_TABLES + (MOVIMENTO_LOG,)
SPECS: dict[str, TableSpec] = {s.name: s for s in ALL_TABLES}

# Numeric limits of the declared source types.
AMOUNT_LIMIT = "99999999.99"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# The ten Silver columns in export order: (output name, source table, source column).
SILVER_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("nome_associado", "associado", "nome"),
    ("sobrenome_associado", "associado", "sobrenome"),
    ("idade_associado", "associado", "idade"),
    ("vlr_transacao_movimento", "movimento", "vlr_transacao"),
    ("des_transacao_movimento", "movimento", "des_transacao"),
    ("data_movimento", "movimento", "data_movimento"),
    ("numero_cartao", "cartao", "num_cartao"),
    ("nome_impresso_cartao", "cartao", "nom_impresso"),
    ("tipo_conta", "conta", "tipo"),
    ("data_criacao_conta", "conta", "data_criacao"),
)
SILVER_NAMES: list[str] = [c[0] for c in SILVER_COLUMNS]
SILVER_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in SILVER_NAMES])

# Transaction categories of the source application, and the reversal label.
CATEGORIES = ("Supermercado", "Restaurante", "Farmácia", "Combustível", "Online")
REVERSAL = "Estorno"
# Account types: checking and savings.
ACCOUNT_TYPES = ("CORRENTE", "POUPANCA")
# The source's rule for member ages.
MIN_AGE, MAX_AGE = 18, 75
