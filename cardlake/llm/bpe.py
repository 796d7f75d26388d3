"""Byte-level BPE encoding and decoding with a given vocabulary.

Some pairs of neighbouring bytes occur inside no token of the vocabulary. No merge
can ever join them, so each such pair is a certain cut: a whole text is cut at all of
them, the fragments are encoded by themselves and their ids are put one after another.
Fragments repeat, so their ids are remembered.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.texts import map_column

# How byte-level BPE vocabularies of this kind part a text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# White space of more than one byte.
_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
SHORT = 100


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, as a map back to the byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe(dict):
    """A byte-level BPE tokenizer read from the JSON text of a tokenizer file.

    As a dict it maps fragments to their ids, up to a bound."""

    def __init__(self, definition: str, remembered: int = 150_000):
        spec = json.loads(definition)
        byte = _byte_characters()
        raw = lambda token: bytes(byte[c] for c in token)
        token_ids = {raw(token): i for token, i in spec["model"]["vocab"].items() if all(c in byte for c in token)}
        self.special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        self.tokens = {i: token for token, i in token_ids.items()} | {i: x.encode() for x, i in self.special.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        made = [token_ids[raw(a + b)] for a, b in merges]
        if made != sorted(made):
            raise ValueError("the ids of the vocabulary do not follow the order of its merges")
        ranks = {token: i for token, i in token_ids.items() if i not in self.special.values()}
        self.merge = tiktoken.Encoding("fragments", pat_str=".+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece
        joined = {pair for token in token_ids for pair in zip(token, token[1:])}
        self.cuts = np.ones((256, 256), bool)
        self.cuts[tuple(np.array(sorted(joined), int).reshape(-1, 2).T)] = False
        # How words part depends on what follows white space and on what stands before an apostrophe,
        # so these stay together, as do the bytes of one character.
        self.cuts[list(b" \t\n\v\f\r")] = False
        self.cuts[:, [ord("'"), *range(0x80, 0xC0)]] = False
        names = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self.split_special = re.compile(f"({names})").split if names else lambda text: [text]
        self.remembered = remembered

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; the names of special tokens in it become those tokens."""
        found = []
        for i, part in enumerate(self.split_special(text)):
            if i % 2:
                found.append(np.int32(self.special[part]).tobytes())
            else:
                found += map(self.__getitem__, self.fragments(part))
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a list of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")

    def fragments(self, text: str) -> list[bytes]:
        """Cuts a text between every two bytes that no token holds side by side."""
        raw = text.encode()
        codes = np.frombuffer(raw, np.uint8)
        cut = self.cuts[codes[:-1], codes[1:]]
        if len(raw) > len(text):
            start = size = 0
            for space in _WIDE_SPACE.finditer(text):
                size += len(text[start : space.end()].encode())
                start = space.end()
                cut[size - 1 : size] = False
        at = [0, *(np.flatnonzero(cut) + 1).tolist(), len(raw)]
        return [raw[a:b] for a, b in zip(at, at[1:])]

    def __missing__(self, fragment: bytes) -> bytes:
        words = WORDS.findall(fragment.decode())
        ids = self.merge(fragment) if len(words) == 1 else [i for word in words for i in self.merge(word.encode())]
        ids = array("i", ids).tobytes()
        if len(fragment) < SHORT:
            if len(self) >= self.remembered:
                self.clear()
            self[fragment] = ids
        return ids


@lru_cache(maxsize=1)
def tokenizer(definition: str) -> ByteBpe:
    """The tokenizer of a definition, built once per Python worker."""
    return ByteBpe(definition)


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row of ``docs(doc_id, text)``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer file. Whole texts
    are encoded, without special tokens around them; null and empty texts have no
    ids. Other columns are ignored, repeated rows stay, an empty table gives no rows.
    """
    return map_column(
        docs.select("doc_id", "text"), lambda: lambda text: (tokenizer(definition).encode(text or ""),), "ids array<int>"
    )


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Adds the ``text`` of ``ids``, the last column of ``encoded``, special tokens included; null ids give an empty text."""
    return map_column(
        encoded.withColumn("of", F.col("ids")), lambda: lambda ids: (tokenizer(definition).decode(() if ids is None else ids.tolist()),), "text string"
    )
