"""Generated tables against a plain-Python rebuild of the same draws.

The draws are 64-bit xxHash values of (seed, draw name, keys), chained the
way Spark's ``xxhash64`` chains its inputs (seed 42, each value hashed with
the previous hash as its seed); this file recomputes every value row by row.
"""

from __future__ import annotations

import datetime as dt
import struct
from decimal import Decimal

import xxhash

from cardlake.model import ACCOUNT_TYPES, CATEGORIES
from cardlake.operators import generate
from cardlake.sources.tables import read_table

AS_OF = dt.datetime(2026, 7, 1)
SEED = 5


def _hash(*parts) -> int:
    h = 42
    for v in parts:
        if isinstance(v, str):
            data = v.encode("utf-8")
        elif -(2**31) <= v < 2**31 and isinstance(v, _Int):
            data = struct.pack("<i", int(v))
        else:
            data = struct.pack("<q", int(v))
        h = xxhash.xxh64_intdigest(data, seed=h & 0xFFFFFFFFFFFFFFFF)
        if h >= 2**63:
            h -= 2**64
    return h


class _Int(int):
    """An integer hashed as a 32-bit value (a small literal), not as 64 bits."""


def _draw(name: str, *keys: int, low: int, high: int) -> int:
    return low + _hash(_Int(SEED), name, *keys) % (high - low + 1)


def _before(name: str, days: int, *keys: int) -> dt.datetime:
    back = _draw(name, *keys, low=0, high=days * 86_400_000_000)
    return AS_OF - dt.timedelta(microseconds=back)


def test_accounts_match_python(spark, sf0001):
    members = read_table(spark, sf0001, "associado")
    got = sorted(tuple(r) for r in generate.generate_accounts(members, AS_OF, seed=SEED, first_id=7).collect())
    ids = sorted(r.id for r in members.collect())
    want = sorted(
        (7 + k, ACCOUNT_TYPES[_draw("tipo", m, low=1, high=2) - 1], _before("data_criacao", 1095, m), m)
        for k, m in enumerate(ids)
    )
    assert got == want


def test_cards_and_transactions_match_python(spark, sf0001):
    accounts = read_table(spark, sf0001, "conta")
    members = {r.id: (r.nome, r.sobrenome) for r in read_table(spark, sf0001, "associado").collect()}
    got_cards = sorted(tuple(r) for r in generate.generate_cards(
        accounts, read_table(spark, sf0001, "associado"), seed=SEED).collect())
    want_cards = []
    for k, a in enumerate(sorted(accounts.collect(), key=lambda r: r.id)):
        first, last = members.get(a.id_associado, (None, None))
        parts = [p for p in (first, last) if p is not None]
        name = " ".join(parts).upper() if parts else None
        number = _draw("num_cartao", a.id, low=0, high=10**16 - 1)
        want_cards.append((1 + k, number, name, a.id, a.id_associado))
    assert got_cards == sorted(want_cards)

    cards = read_table(spark, sf0001, "cartao")
    got = sorted(tuple(r) for r in generate.generate_transactions(cards, AS_OF, seed=SEED, first_id=1).collect())
    want, next_id = [], 1
    for card in sorted(r.id for r in cards.collect()):
        for d in range(1, _draw("count", card, low=3, high=8) + 1):
            cents = _draw("cents", card, d, low=1000, high=150000)
            want.append((
                next_id,
                Decimal(cents) / 100,
                CATEGORIES[_draw("des_transacao", card, d, low=1, high=5) - 1],
                _before("data_movimento", 365, card, d),
                card,
            ))
            next_id += 1
    assert got == sorted(want)
