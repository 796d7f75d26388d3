"""Token alignment against the tokenizer libraries and a plain version, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cardlake.llm import jobs, token_alignment
from cardlake.llm.bpe import _byte_characters

PARTS = [
    *" \t\n\r'\"!?#.,-|019abqzxstévmÉ\x00\x1c\x85\xa0 　àßж中😀²́‍", "'re", "\n\n", "  ", " word", " thing", " Über",
    " <|endoftext|>", " <s>", " <0x41>", " and other",
]


@pytest.fixture(scope="module")
def plain():
    """Groups and links of a text, from the libraries' tokens and the places where both end one."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = _byte_characters()

    def piece(i: int) -> bytes:
        name = b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b.is_byte(i) else name.replace("▁", " ").encode()

    def align(text: str | None) -> tuple[list, list]:
        if not text:
            return [], []
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        a_raw, b_raw = [bytes(byte[c] for c in a.id_to_token(i)) for i in a_ids], [piece(i) for i in b_ids]
        if not b"".join(a_raw) == b"".join(b_raw) == (" " + text).encode():
            return [], []
        groups, links, i, j = [], [], 0, 0
        while i < len(a_ids):
            x, y = [a_ids[i]], [b_ids[j]]
            p, q = len(a_raw[i]), len(b_raw[j])
            while p != q:
                if p < q:
                    i += 1
                    x.append(a_ids[i])
                    p += len(a_raw[i])
                else:
                    j += 1
                    y.append(b_ids[j])
                    q += len(b_raw[j])
            groups.append((x, y))
            links.append((x[-1], y[-1]))
            i, j = i + 1, j + 1
        return groups, links

    return align


def _written(groups: list) -> str:
    return ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)


def test_random_texts_align_like_whole_encodings(plain):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        both = token_alignment.vocabularies(jobs.tokenizer_definition(), file.read())
    draw = random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 14))) for _ in range(4000)] + [None, "", "a ▁b", " ", "x" * 30_000]
    aligner = token_alignment.Aligner(both, remembered=500)
    for start in range(0, len(texts), 100):
        part = texts[start : start + 100]
        counts, written, links = aligner.align(part)
        for text, (n_a, n_b, n_groups), groups, linked in zip(part, counts.tolist(), written, links):
            expected, pairs = plain(text)
            assert groups == _written(expected), repr(text)
            assert (n_a, n_b, n_groups) == (sum(len(x) for x, _ in expected), sum(len(y) for _, y in expected), len(expected))
            assert list(map(tuple, both.pairs[linked].tolist())) == pairs


def test_overlapping_tokens_are_paired_within_groups():
    # A ends tokens after bytes 2, 3 and 6, B after 1, 3, 5 and 6.
    a_group, b_group, a, b = token_alignment.coalesce(*map(np.array, ([2, 3, 6], [1, 3, 5, 6])))
    assert (a_group.tolist(), b_group.tolist()) == ([0, 0, 1], [0, 0, 1, 1])
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (0, 1), (1, 1), (2, 2), (2, 3)]


def test_job_over_a_table(spark, sf0001, plain):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect()
    found = {r["doc_id"]: r for r in jobs.aligned_tokens(spark, sf0001).collect()}
    aligned = {r["doc_id"]: plain(r["text"]) for r in docs}
    counts = Counter(pair for _, links in aligned.values() for pair in links)
    most: dict[int, int] = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    for i, (groups, links) in aligned.items():
        row = found[i]
        assert row["groups_sha256"] == (hashlib.sha256(_written(groups).encode()).hexdigest() if groups else "")
        assert (row["n_groups"], row["n_links"], row["count_sum"]) == (len(groups), len(links), sum(counts[p] for p in links))
        assert row["n_best"] == sum(counts[p] == most[p[1]] for p in links)


def test_odd_rows(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        definition, model = jobs.tokenizer_definition(), file.read()
    docs = spark.createDataFrame([(1, None, 1), (None, "a b", 1), (2, "", 1), (2, "a b", 1), (2, "a b", 1)], "doc_id long, text string, n_a int")
    rated = token_alignment.rate_links(token_alignment.align(docs, definition, model), definition, model).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["n_best"], r["count_sum"]) for r in rated) == [(0, 2, 2, 6), (1, 0, 0, 0), (2, 0, 0, 0), (2, 2, 2, 6), (2, 2, 2, 6)]
    empty = token_alignment.align(docs.limit(0), definition, model)
    assert token_alignment.rate_links(empty, definition, model).collect() == []
