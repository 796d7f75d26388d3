"""Document operators against plain versions, on small rows with nulls, repeats, ties, long texts and clashing columns."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardlake.llm import (
    bpe,
    exact_duplicates,
    jobs,
    language,
    line_quality_rules,
    mixing,
    near_duplicates,
    personal_data,
    quality_trees,
)
from cardlake.llm.line_quality_rules import line_hash
from cardlake.llm.samples import remainder

SCHEMA = "doc_id long, text string, source string, lang string, size long, kept boolean, ids string, score double"
PROSE = " ".join(f"word{i} and{i % 7} more{i % 11}" for i in range(120))
# Made up for the test, the addresses and numbers included.
TEXTS = [
    (1, "a b\tc", "x"), (2, "ab c ", "x"), (3, None, "x"), (4, "", None), (5, " \n", "y"), (6, PROSE, "y"),
    (7, PROSE + " end", "z"), (8, PROSE.upper(), "z"), (9, "a b\tc", "x"), (9, "a b\tc", "x"), (10, "é" * 30_000, "z"),
    (11, "mail me.now@mail.example.com or +1 (017) 555-7713, 10.0.0.300, 4111111111111111", "z"),
    (12, PROSE.replace("word5 ", "other "), "z"), (13, "x\x1cy <|endoftext|>  z\x00", None), (None, "no id", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, s, "en", -1, None, "i", 0.5) for i, t, s in TEXTS], SCHEMA)


def _operators(spark):
    definition = jobs.tokenizer_definition()
    return {
        "exact": exact_duplicates.exact_duplicates,
        "near": near_duplicates.near_duplicates,
        "mix": mixing.mix,
        "encode": lambda d: bpe.encode(d, definition),
        "language": lambda d: language.identify(d, language.train(d)),
        "lines": lambda d: line_quality_rules.judge(d, line_quality_rules.train(d, d.selectExpr("doc_id", "1 label"))),
        "trees": lambda d: quality_trees.score(d, quality_trees.train(d, d.selectExpr("doc_id", "doc_id % 2 label"))),
        "personal": personal_data.find,
    }


@pytest.mark.parametrize("name", ["exact", "near", "mix", "encode", "language", "lines", "trees", "personal"])
def test_every_row_comes_back_and_empty_tables_stay_empty(spark, docs, name):
    operator = _operators(spark)[name]
    ids = sorted(str(r["doc_id"]) for r in operator(docs).collect())
    assert ids == sorted(str(i) for i, _, _ in TEXTS)
    assert operator(docs.limit(0)).collect() == []


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, t, _ in TEXTS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    for growth in (2, 64):
        rows = exact_duplicates.exact_duplicates(docs, first_digit=2, growth=growth).collect()
        found = {r["doc_id"]: r for r in rows}
        for text, members in groups.items():
            for _, i in members:
                assert (found[i]["keep_id"], found[i]["group_size"]) == (min(members)[1], len(members))
                assert found[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert sum(r["kept"] for r in rows) == len(groups)


def _linked(texts: dict[int, str], width: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    return root


@pytest.mark.parametrize("limits", [{}, {"node_size": 2, "part_size": 300}])
def test_near_duplicates_match_all_pairs(spark, limits):
    words = PROSE.split()
    texts = {i: " ".join(words[: 330 - 6 * i] + [f"new{i}"] * 2) for i in range(30)} | {90: None, 91: "", 92: "a", 93: "A"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_duplicates.near_duplicates(docs, width=3, percent=85, **limits).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == _linked(texts, 3, 85)


def test_near_duplicates_in_a_large_family_are_found(spark):
    common = [f"common{i}" for i in range(80)]
    rows = []
    for pair in range(150):  # 89 of 111 words are the same within a pair, 80 of 120 in the whole family
        both = common + [f"both{pair}x{i}" for i in range(9)]
        rows += [(2 * pair + k, " ".join(both + [f"own{pair}x{k}x{i}" for i in range(11)])) for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, width=1, percent=80, node_size=10).collect()
    assert [r["doc_id"] for r in found if r["component_id"] != r["doc_id"] // 2 * 2] == []


def test_mix_meets_every_target(docs):
    rows = mixing.mix(docs.where("doc_id is not null")).collect()
    again = mixing.mix(docs.where("doc_id is not null").repartition(5)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    taken, target = defaultdict(int), {}
    source = {i: s for i, _, s in TEXTS}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - t) <= 0.5 for s, t in target.items())
    total = sum(r["size"] for r in rows)
    assert abs(sum(target.values()) - 1.5 * total) < 1e-6


def test_targets_share_out_what_small_sources_cannot_take(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 100)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()}
    # 465 words: a stops at 20, null (weight 5) at 200, and b and c divide 245 by 2 to 1.
    assert found == pytest.approx({"a": 20, None: 200, "b": 245 * 2 / 3, "c": 245 / 3})


def test_encoding_equals_the_tokenizers_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, definition = Tokenizer.from_file(path), jobs.tokenizer_definition(path)
    encoded = bpe.encode(docs, definition)
    texts = {i: t or "" for i, t, _ in TEXTS}
    for r in bpe.decode(encoded, definition).collect():
        assert r["ids"] == library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["text"] == texts[r["doc_id"]]


def test_cuts_change_no_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, ours = Tokenizer.from_file(path), bpe.ByteBpe(jobs.tokenizer_definition(path))
    assert [x.decode() for x in ours.fragments("it's so, qzé\n\n#1")] == ["it's", " so", ",", " q", "z", "é", "\n\n#", "1"]
    draw = random.Random(3)
    parts = [*" \t\n\r'\"!?%#.,-=|019abqzxstrvmldSTÉ\x00\x1c\x85\xa0\u2003\u3000éàßΩж中日😀²½\u0301\u200d", "'re", "'ll", "\n\n", "  ", "word"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        assert ours.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_personal_data_rules_and_field():
    text = TEXTS[11][1]
    assert [(k, text[a:b]) for k, a, b in personal_data.rule_spans(text)] == [
        ("email", "me.now@mail.example.com"), ("card", "4111111111111111"), ("phone", "+1 (017) 555-7713"),
    ]
    # Made-up sentences that the field has not seen.
    field, unseen = personal_data.default_field(), personal_data.made_up_examples(200, seed=77)
    assert sum(field.spans(t) == spans for t, spans in unseen) >= 190


def test_frequent_languages_push_out_no_rare_one(spark):
    rows = [(i, " ".join(f"the{chr(97 + k % 26)}{chr(97 + i % 26)}" for k in range(60)), "en") for i in range(300)]
    rows += [(1000 + i, "el perro come una manzana en la casa", "es") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for limits in ({"max_words": 50}, {"max_documents": 10}):
        model = language.train(docs, **limits)
        assert model.languages == ["en", "es"]
        assert language.Scorer(model)("la manzana en una casa")[0] == "es"


def test_rule_counts():
    hashes = line_quality_rules.WordHashes()
    block = "a b c d e f g h"
    found = line_quality_rules.rules(f"{block} # {block}\n\nx y\nx y", hashes)
    assert found == (21, 21, 1, 1, 16, True)


def test_lines_that_recur_between_different_lines_are_boilerplate(spark):
    draw = random.Random(5)
    # Made-up lines; the last two are on every page of a site, and one text is copied as a whole 60 times.
    own = lambda: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(12)) + "."
    site = ["Read all our news every day in the app.", "All rights reserved by the daily paper."]
    texts, planted = {}, {}
    for i in range(120):
        lines = [own() for _ in range(draw.randint(3, 90))]
        for line in site:
            lines.insert(draw.randint(0, len(lines)), line)
        texts[i] = "\n".join(lines)
        planted[i] = [line not in site for line in lines]
    copied = "\n".join(own() for _ in range(5))
    texts |= {1000 + i: copied for i in range(60)} | {2000 + i: "\n".join("$$$ " + own() for _ in range(4)) for i in range(40)}
    docs = spark.createDataFrame([*texts.items(), (3000, None), (3001, "")], "doc_id long, text string")
    assert line_quality_rules.recurring_lines(docs) == {line_hash(x.encode()) for x in site}
    field = line_quality_rules.train(docs, docs.selectExpr("doc_id", "int(doc_id < 2000) label"))
    labels = {i: field.labels(line_quality_rules.lines_of(t)).tolist() for i, t in texts.items()}
    right = [got == want for i, wanted in planted.items() for got, want in zip(labels[i], wanted)]
    assert sum(right) >= 0.98 * len(right)
    assert not any(got for i, wanted in planted.items() for got, want in zip(labels[i], wanted) if not want)
    assert all(labels[1000]) and not any(labels[2000])
    found = {r["doc_id"]: r["content_share"] for r in line_quality_rules.judge(docs, field).collect()}
    for i, text in texts.items():
        words = [len(x.split()) for x in text.split("\n")]
        assert found[i] == pytest.approx(sum(n for n, label in zip(words, labels[i]) if label) / sum(words))
    assert found[3000] == found[3001] == 0


def test_most_likely_labels_equal_trying_all():
    draw = np.random.default_rng(4)
    for n in (1, 2, 7):
        field = line_quality_rules.LineField(draw.normal(size=(3, 2)), draw.normal(size=(2, 2)))
        x = draw.normal(size=(n, 3))
        score = lambda y: sum((x @ field.emit)[range(n), y]) + sum(field.move[a, b] for a, b in zip(y, y[1:]))
        assert tuple(field.decode(x)) == max(itertools.product((0, 1), repeat=n), key=score)


def test_models_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    spoken = jobs.document_languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right = [r["lang"] == r["lang_pred"] for r in spoken.where("lang is not null").collect()]
    assert sum(right) >= 0.95 * len(right)
    rated = jobs.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in rated) >= 0.9 * len(rated)
    kept = jobs.line_quality(spark, sf001).join(labels, "doc_id").where(remainder(5) == 0).where("not base_failed").collect()
    assert sum(r["kept"] == bool(r["quality"]) for r in kept) >= 0.9 * len(kept)
