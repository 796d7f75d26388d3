"""Language identification by word-first backoff.

A known word counts with its log frequency in each language. A word never seen in
training counts with its longest known character n-grams instead: five characters,
then four, down to single ones. The language with the highest sum wins.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.samples import sample_evenly, uniform, with_texts
from cardlake.llm.texts import map_column, whole_text
from cardlake.session import join_path, run_dir

LONGEST = 5
UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")


class LanguageModel:
    """Log frequencies of words and n-grams by language, from counts of ``(language, word)``."""

    def __init__(self, counts: dict[tuple[str, str], int]):
        self.languages = sorted({language for language, _ in counts})
        at = {language: i for i, language in enumerate(self.languages)}
        self.words: dict[str, int] = {}
        self.grams: dict[str, int] = {}
        words, grams = array("q"), array("q")
        for (language, word), n in counts.items():
            words.extend((self.words.setdefault(word, len(self.words)), at[language], n))
            for length in range(1, LONGEST + 1):
                for gram in _grams(word, length):
                    grams.extend((self.grams.setdefault(gram, len(self.grams)), at[language], n))
        self.word_scores = self._log_shares(words, np.zeros(len(self.words), int))
        self.gram_scores = self._log_shares(grams, np.fromiter(map(len, self.grams), int, len(self.grams)))

    def _log_shares(self, entries: array, kind: np.ndarray, smoothing: float = 0.5) -> np.ndarray:
        """Each row's log share of its language's counts within its kind. ``entries`` holds row, language and count in turn."""
        table = np.full((len(kind), len(self.languages)), smoothing)
        if entries:
            row, column, n = np.frombuffer(entries, np.int64).reshape(-1, 3).T
            np.add.at(table, (row, column), n)
        for k in np.unique(kind):
            table[kind == k] /= table[kind == k].sum(axis=0)
        return np.log(table)

    def word(self, word: str) -> np.ndarray:
        """Scores of one lower-case word by language."""
        known = self.words.get(word)
        if known is not None:
            return self.word_scores[known]
        for length in range(min(LONGEST, len(word) + 2), 0, -1):
            found = [self.grams[g] for g in _grams(word, length) if g in self.grams]
            if found:
                return self.gram_scores[found].mean(axis=0)
        return np.zeros(len(self.languages))


def _grams(word: str, length: int) -> list[str]:
    marked = f" {word} " if length > 1 else word
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


class Scorer(dict):
    """Predicts the languages of texts. Maps words to rows of their scores, which are remembered up to a bound."""

    def __init__(self, model: LanguageModel, remembered: int = 300_000):
        self.model = model
        self.remembered = remembered
        self.scores = np.zeros((2 * remembered, len(model.languages)))

    def __missing__(self, word: str) -> int:
        if not any(map(str.isalpha, word)):
            return 0  # the row of numerals such as a half, which say nothing
        row = self[word] = len(self) + 1
        self.scores[row] = self.model.word(word)
        return row

    def __call__(self, text: str | None) -> tuple[str, float]:
        words = _LETTERS.findall((text or "").lower())
        total, letters = np.zeros(len(self.model.languages)), False
        for start in range(0, len(words), self.remembered - 1):
            if len(self) >= self.remembered:
                self.clear()
            rows = np.fromiter(map(self.__getitem__, words[start : start + self.remembered - 1]), np.int64)
            letters = letters or rows.any()
            total += self.scores[rows].sum(axis=0)
        if not letters or not self.model.languages:
            return UNKNOWN, 0.0
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def train(docs: DataFrame, max_documents: int = 20_000, max_words: int = 30_000) -> LanguageModel:
    """Learns from the whole texts of at most ``max_documents`` rows of ``docs(doc_id, text, lang)``
    whose language is not null, keeping about ``max_words`` most frequent words of each language.

    Every language gets an equal part of the documents, or all it has, so frequent ones push out no rare one."""
    rows = sample_evenly(docs.where("lang is not null").select("doc_id", "lang"), max_documents, "lang")
    words = with_texts(rows, docs).select(
        "lang", F.explode(F.split(F.lower(whole_text()), r"[^\p{L}]+")).alias("word")
    )
    path = join_path(run_dir(docs.sparkSession, "languages"), "words")
    words.where("word != ''").groupBy("lang", "word").count().write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    # Words of equal counts share a range of places, so no language has to be sorted as a whole.
    above = Window.partitionBy("lang").orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.groupBy("lang", "count").agg(F.count(F.lit(1)).alias("ties"))
    places = places.withColumn("above", F.coalesce(F.sum("ties").over(above), F.lit(0)))
    top = counts.join(F.broadcast(places), ["lang", "count"]).where(F.col("above") + uniform("word") * F.col("ties") < max_words)
    return LanguageModel({(r["lang"], r["word"]): r["count"] for r in top.collect()})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the winner's share, 0 to 1) of every row of ``docs(doc_id, text)``.

    Only the text is read. Null texts, texts without a letter and models without a
    language give ``und`` and 0; ties go to the first language by name. Repeated
    rows stay, an empty table gives no rows.
    """
    return map_column(docs.select("doc_id", "text"), lambda: Scorer(model), "lang_pred string, score double")
