"""Alignment of the tokens of two tokenizers over the same text.

Tokens are intervals of bytes. All tokens of both tokenizers are sorted by where they
start, with a running maximum of their ends: where a token starts at that maximum, both
tokenizers end a token, and a new group begins. Within a group, every token is paired
with those of the other tokenizer that it overlaps; pairs that end together are links.

Of two tokens that end together the shorter one is the end of the longer one, so the two
vocabularies alone bound the pairs that can ever be linked. They are numbered once, and
the counts of a whole corpus are one short array.

No token of either tokenizer reaches across a space that follows another character.
Texts are cut there, and what is known about a fragment is remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.bpe import WORDS, tokenizer
from cardlake.llm.texts import map_batches, map_column, slices

# Spaces with what follows them, up to a space after another character.
FRAGMENT = re.compile(r" +[^ ]*(?:(?<=\s) +[^ ]*)*")
SPACE = "▁"


class Vocabularies:
    """The tokens of a byte-level BPE tokenizer (A) and a sentencepiece model (B), and the pairs that can be linked.

    ``pairs`` holds A and B ids in the order of their numbers."""

    def __init__(self, definition: str, model: bytes):
        self.a_tokens = tokenizer(definition).tokens
        ranks = {token: i for i, token in self.a_tokens.items() if i not in tokenizer(definition).special.values()}
        self.encode_a = tiktoken.Encoding("texts", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        raw = lambda i, piece: bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
        self.b_tokens = [raw(i, piece) for i, piece in enumerate(pieces)]
        # A model whose pieces hold a space after another character has to see whole texts.
        self.fragments = (lambda text: [text]) if any(SPACE in p.lstrip(SPACE) for p in pieces) else FRAGMENT.findall

        a_ids, b_ids = _ids_by_token(self.a_tokens.items()), _ids_by_token(enumerate(self.b_tokens))
        ends = ((i, j) for token, ids in a_ids.items() for k in range(len(token)) for j in b_ids.get(token[k:], ()) for i in ids)
        starts = ((i, j) for token, ids in b_ids.items() for k in range(len(token)) for i in a_ids.get(token[k:], ()) for j in ids)
        self.codes = np.unique(np.fromiter((i << 32 | j for i, j in chain(ends, starts)), np.int64))
        self.pairs = np.column_stack([self.codes >> 32, self.codes & 0xFFFFFFFF])
        self.a_length = np.zeros(max(self.a_tokens) + 1, np.int64)
        for i, token in self.a_tokens.items():
            self.a_length[i] = len(token)
        # Ids as text, before another token of their group, the group's B tokens and the next group.
        self.names = np.array([[f"{i}{mark}" for i in range(max(len(self.a_length), len(pieces)))] for mark in ",|;"], object)
        self.b_length = np.array([len(token) for token in self.b_tokens])

    def encode(self, fragments: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """A ids of texts that start with a space, and B ids of the same texts without it, as B adds it.

        A text that the tokens of B don't give back has no ids."""
        a = list(map(self.encode_a, fragments))
        b = self.b.encode([text[1:] for text in fragments], num_threads=1)
        b = [ids or [self.b.piece_to_id(SPACE)] for ids in b]  # B adds no space to an empty text
        if b"".join([self.b_tokens[i] for i in chain.from_iterable(b)]) != "".join(fragments).encode():
            for k, text in enumerate(fragments):
                if b"".join([self.b_tokens[i] for i in b[k]]) != text.encode():
                    a[k], b[k] = [], []
        return a, b


def _ids_by_token(tokens) -> dict[bytes, list[int]]:
    found: dict[bytes, list[int]] = {}
    for i, token in tokens:
        found.setdefault(token, []).append(i)
    return found


@lru_cache(maxsize=1)
def vocabularies(definition: str, model: bytes) -> Vocabularies:
    """The two vocabularies, read once per Python worker."""
    return Vocabularies(definition, model)


def coalesce(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups the tokens of two tokenizers that cover the same bytes, given where they end.

    Returns the group of every A token and of every B token, then all pairs of tokens that overlap."""
    a_starts, b_starts = (np.append(0, ends)[:-1] for ends in (a_ends, b_ends))
    start, end = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    group = np.zeros(len(order), np.int64)
    group[order[1:]] = np.cumsum(start[order[1:]] >= reached[:-1])
    first = np.searchsorted(b_ends, a_starts, "right")
    count = np.searchsorted(b_starts, a_ends, "left") - first
    a = np.repeat(np.arange(len(a_ends)), count)
    b = np.arange(len(a)) - np.repeat(np.cumsum(count) - count - first, count)
    return group[: len(a_ends)], group[len(a_ends) :], a, b


class Aligner(dict):
    """Aligns texts; as a dict it numbers the fragments it remembers."""

    def __init__(self, both: Vocabularies, remembered: int = 300_000, size: int = 10_000_000):
        super().__init__()
        self.both, self.remembered, self.size = both, remembered, size
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.characters = 0
        self.groups: list[str] = []
        # Per fragment: A tokens, B tokens, groups, and whether it has no tokens.
        self.counts = np.zeros((0, 4), np.int64)
        # The links of all fragments, one fragment after another.
        self.links = np.zeros(0, np.int32)

    def __missing__(self, fragment: str) -> int:
        self[fragment] = number = len(self)
        self.new.append(fragment)
        return number

    def _learn(self) -> None:
        """Aligns all new fragments at once."""
        self.characters += sum(map(len, self.new))
        a, b = self.both.encode(self.new)
        counts = np.array([[len(x), len(y)] for x, y in zip(a, b)]).reshape(-1, 2)
        a_ids, b_ids = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        a_ends, b_ends = np.cumsum(self.both.a_length[a_ids]), np.cumsum(self.both.b_length[b_ids])
        a_group, b_group, a_of, b_of = coalesce(a_ends, b_ends)
        together = a_ends[a_of] == b_ends[b_of]
        linked = a_ids[a_of[together]] << 32 | b_ids[b_of[together]]
        # Fragments end where both tokenizers end a token, so a group never reaches across.
        last = np.append(0, a_group + 1)[np.cumsum(counts[:, 0])]
        first = np.append(0, last[:-1])
        self.groups += self._written(a_ids, b_ids, a_group, b_group, np.cumsum(counts.sum(axis=1)))
        self.counts = np.concatenate([self.counts, np.column_stack([counts, last - first, counts[:, 0] == 0])])
        self.links = np.concatenate([self.links, np.searchsorted(self.both.codes, linked).astype(np.int32)])
        self.new = []

    def _written(self, a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, stops: np.ndarray) -> list[str]:
        """The groups of each fragment as text; ``stops`` counts the tokens up to the end of each."""
        names = np.empty(len(a_ids) + len(b_ids), object)
        for ids, group, other, side, end in ((a_ids, a_group, b_group, "left", 1), (b_ids, b_group, a_group, "right", 2)):
            ends = np.append(group[1:] != group[:-1], True)[: len(ids)]
            names[np.arange(len(ids)) + np.searchsorted(other, group, side)] = self.both.names[np.where(ends, end, 0), ids]
        names, stops = names.tolist(), stops.tolist()
        return ["".join(names[i:j])[:-1] for i, j in zip([0, *stops], stops)]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], list[np.ndarray]]:
        """Per text the numbers of A tokens, B tokens and groups, the groups as text, and the numbers of the linked pairs."""
        if len(self) > self.remembered or self.characters > self.size:
            self.forget()
        parts = [self.both.fragments(" " + text) if text else [] for text in texts]
        stops = np.cumsum([0, *map(len, parts)])
        at = np.fromiter(map(self.__getitem__, chain.from_iterable(parts)), np.int64, stops[-1])
        if self.new:
            self._learn()
        sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.counts[at], axis=0)])
        counts = sums[stops[1:]] - sums[stops[:-1]]
        # Every group ends with one link.
        starts = np.cumsum(self.counts[:, 2]) - self.counts[:, 2]
        size = self.counts[at, 2]
        links = self.links[np.arange(size.sum()) + np.repeat(starts[at] - (np.cumsum(size) - size), size)]
        groups, found = [], []
        for k, (i, j) in enumerate(zip(stops.tolist(), stops[1:].tolist())):
            whole = counts[k, 3] == 0
            groups.append(";".join([self.groups[n] for n in at[i:j].tolist()]) if whole else "")
            found.append(links[sums[i, 2] : sums[j, 2]] if whole else links[:0])
        counts[counts[:, 3] > 0] = 0
        return counts[:, :3], groups, found


def align(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Aligns the tokens of every text of ``docs(doc_id, text)``.

    A is the byte-level BPE tokenizer of ``definition``, given the text after a space, and
    B the sentencepiece ``model``, which adds the space itself. Names of special tokens in
    texts are plain text. Returns one row per row of ``docs``: ``doc_id``; ``n_a``, ``n_b``
    and ``n_groups``; ``groups``, the A and B ids of each group as ``a,a|b;a|b,b``; and
    ``links``, the numbers of the linked pairs in ``Vocabularies.pairs``. Texts that are
    null or empty, or that the tokens of B don't give back, have no tokens. Other columns
    are ignored, repeated rows stay, an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabularies(definition, model))
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                counts, groups, links = aligner.align(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, counts.T.copy()), pa.array(groups, pa.string()), pa.array(links, pa.list_(pa.int32()))],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"],
                )

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<int>"
    )


def rate_links(aligned: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Tells how common the links of each row of ``aligned`` are in all of its rows.

    ``links`` must be the last column and is replaced by ``n_links``; ``n_best``, the links
    whose count is the highest that their B token has with any A token; and ``count_sum``,
    the sum of their counts. ``aligned`` is read twice and should be a written table.
    """
    pairs = vocabularies(definition, model).pairs

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(pairs), np.int64)
        for batch in batches:
            found += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(found))
        pair = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(found[pair])], ["pair", "times"])

    # At most one row for each pair that the vocabularies allow.
    counted = map_batches(aligned.select("links"), count, "pair long, times long")
    totals = counted.groupBy("pair").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(len(pairs), np.int64)
    counts[totals["pair"].to_numpy()] = totals["times"].to_numpy()
    most = np.zeros(pairs[:, 1].max() + 1, np.int64)
    np.maximum.at(most, pairs[:, 1], counts)
    best = counts == most[pairs[:, 1]]

    def rate(links: np.ndarray) -> tuple:
        return len(links), int(best[links].sum()), int(counts[links].sum())

    return map_column(aligned, lambda: rate, "n_links long, n_best long, count_sum long")
