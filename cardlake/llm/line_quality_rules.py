"""Quality rules for documents, and a linear-chain conditional random field over their lines.

Plain rules drop documents that are too short or repeat themselves. For the rest,
the field labels every line as content or boilerplate from how the line looks, whether
many documents hold it and what its neighbours are (Viterbi decoding), and the share of
words in content lines decides whether the document stays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.samples import sample, with_texts
from cardlake.llm.texts import WordHashes, map_column, window_hashes

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\x0b\x0c\r"
BOILERPLATE, CONTENT = 0, 1
RULES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def _count(raw: bytes, characters: bytes) -> int:
    return sum(raw.count(characters[i : i + 1]) for i in range(len(characters)))


def repeated_words(words: np.ndarray, width: int = 8) -> int:
    """How many of a text's words (given as hashes) lie in a window of ``width`` words that occurs twice or more."""
    windows = window_hashes(words, width)
    if len(windows) < 2:
        return 0
    order = np.sort(windows)
    again = order[1:][order[1:] == order[:-1]]
    if len(again) == 0:
        return 0
    at = np.flatnonzero(np.isin(windows, again))
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + width, -1)
    return int((covered.cumsum() > 0).sum())


def rules(text: str, hashes: WordHashes) -> tuple[int, int, int, int, int, bool]:
    """The counts that the plain rules look at, and whether one of them fails; see ``judge``."""
    raw = text.encode()
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    repeated = repeated_words(hashes.of(words))
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return len(words), len(text) - _count(raw, SPACE), _count(raw, SYMBOLS), len(lines) - len(set(lines)), repeated, failed


def lines_of(text: str) -> list[bytes]:
    """The lines that hold a word."""
    return [x for x in text.encode().split(b"\n") if x.strip()]


def line_hash(line: bytes) -> int:
    return xxhash.xxh3_64_intdigest(line.strip()) >> 1


def recurring_lines(docs: DataFrame, share: float = 0.001, least: int = 10) -> frozenset[int]:
    """Hashes of the lines that recur in at least ``share`` of ``docs(text)``, and at least ``least`` times.

    A line counts once for each pair of lines around it. So what a site puts on all its
    pages recurs, but the lines of a text that was copied as a whole do not. There are at
    most ``1 / share`` times as many such lines as a document has on average.
    """

    def places(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        lines = np.array([0, *map(line_hash, lines_of(text or "")), 0], np.int64)
        return lines[1:-1], 3 * lines[:-2] + 5 * lines[2:]

    seen = map_column(docs.select("text"), lambda: places, "line array<long>, around array<long>")
    counts = seen.select(F.inline(F.arrays_zip("line", "around"))).distinct().groupBy("line").count()
    often = counts.where(F.col("count") >= max(least, share * docs.count())).select("line")
    return frozenset(often.toArrow().column(0).to_pylist())


def describe(lines: list[bytes], recurring: frozenset[int] = frozenset()) -> np.ndarray:
    """One row of features per line: what it is made of, how long it is, and whether it stood before or recurs elsewhere."""
    rows, seen = [], set()
    for line in lines:
        n = len(line)
        words = line.split()
        upper = n - len(line.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        digits = n - len(line.translate(None, b"0123456789"))
        symbols = n - len(line.translate(None, SYMBOLS))
        marks = n - len(line.translate(None, b"!?"))
        rows.append(
            (
                1.0,
                min(1.0, len(words) / 20),
                float(len(words) < 5),
                min(1.0, 4 * upper / n),
                min(1.0, 4 * digits / n),
                min(1.0, 10 * symbols / n),
                min(1.0, 10 * marks / n),
                1 - len(set(words)) / len(words),
                float(line in seen),
                float(words[-1][-1:] in b".?!:;"),
                float(line_hash(line) in recurring),
            )
        )
        seen.add(line)
    return np.array(rows).reshape(len(lines), -1)


@dataclass
class LineField:
    """Weights of the field, ``emit[feature, label]`` and ``move[label, next label]``, and the lines known to recur."""

    emit: np.ndarray
    move: np.ndarray
    recurring: frozenset[int] = frozenset()

    def labels(self, lines: list[bytes]) -> np.ndarray:
        return self.decode(describe(lines, self.recurring))

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely label of every line of one document (Viterbi)."""
        scores = features @ self.emit
        if len(scores) == 0:
            return np.zeros(0, np.int64)
        (aa, ab), (ba, bb) = self.move.tolist()
        a, b = scores[0].tolist()
        back = []
        for x, y in scores[1:].tolist():
            back.append((int(b + ba > a + aa), int(b + bb >= a + ab)))
            a, b = max(a + aa, b + ba) + x, max(a + ab, b + bb) + y
        labels = [int(b >= a)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1])


def fit(sequences: list[tuple[np.ndarray, np.ndarray]], rounds: int = 100, rate: float = 0.1, decay: float = 1e-3) -> LineField:
    """Maximises the likelihood of labelled line sequences ``(features, labels)`` with forward-backward sums."""
    if not sequences:
        return LineField(np.zeros((describe([b"x"]).shape[1], 2)), np.zeros((2, 2)))
    longest, count = max(len(y) for _, y in sequences), len(sequences)
    x = np.zeros((count, longest, sequences[0][0].shape[1]))
    gold = np.zeros((count, longest, 2))
    there = np.zeros((count, longest, 1))
    for i, (features, labels) in enumerate(sequences):
        x[i, : len(labels)], there[i, : len(labels)] = features, 1
        gold[i, np.arange(len(labels)), labels] = 1
    gold_moves = np.einsum("sta,stb->ab", gold[:, :-1], gold[:, 1:])
    lines = there.sum()
    parameters = np.zeros((x.shape[2] + 2, 2))
    speed, size = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, rounds + 1):
        emit, move = parameters[:-2], parameters[-2:]
        scores = x @ emit
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            ahead = np.logaddexp.reduce(forward[:, t - 1, :, None] + move, axis=1) + scores[:, t]
            forward[:, t] = np.where(there[:, t] > 0, ahead, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            behind = np.logaddexp.reduce(move + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(there[:, t + 1] > 0, behind, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        single = np.exp(forward + backward - total[:, None, None]) * there
        pairs = forward[:, :-1, :, None] + move + (scores[:, 1:] + backward[:, 1:])[:, :, None, :]
        pairs = np.exp(pairs - total[:, None, None, None]) * there[:, 1:, :, None]
        gradient = np.concatenate([np.einsum("stf,stl->fl", x, gold - single), gold_moves - pairs.sum(axis=(0, 1))])
        gradient = gradient / lines - decay * parameters
        speed = 0.9 * speed + 0.1 * gradient
        size = 0.99 * size + 0.01 * gradient**2
        parameters = parameters + rate * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return LineField(parameters[:-2], parameters[-2:])


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 600, max_lines: int = 60) -> LineField:
    """Learns from at most ``max_documents`` rows of ``labels(doc_id, label)`` and the lines of their texts.

    Lines that recur in many of all ``docs`` are boilerplate, and so are all lines of bad
    documents (0); the other lines of good documents (1) are content. A document of
    more than ``max_lines`` lines takes part with that many consecutive ones, from a place
    that depends on its text.
    """
    recurring = recurring_lines(docs)
    rows = sample(labels.where("label in (0, 1)").select("doc_id", "label"), max_documents)

    def features(text: str | None) -> tuple[np.ndarray]:
        if not (lines := lines_of(text or "")):
            return ([],)
        start = line_hash(b"\n".join(lines)) % max(1, len(lines) - max_lines + 1)
        return (describe(lines, recurring)[start : start + max_lines].ravel(),)

    found = map_column(with_texts(rows, docs).select("doc_id", "label", "text"), lambda: features, "x array<double>")
    width = describe([b"x"]).shape[1]
    data = sorted((r["doc_id"], r["label"], r["x"]) for r in found.where("size(x) > 0").collect())
    sequences = [(x := np.array(values).reshape(-1, width), np.where(x[:, -1] > 0, BOILERPLATE, label)) for _, label, values in data]
    field = fit(sequences)
    return LineField(field.emit, field.move, recurring)


def judge(docs: DataFrame, field: LineField, least_content: float = 0.5) -> DataFrame:
    """Rule counts and verdict for every row of ``docs(doc_id, text)``.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` lines equal to an earlier one,
    ``n_repeat_words`` words in eight-word windows that occur twice or more.
    ``base_failed`` is true below 20 words or above 30% repeated words;
    ``content_share`` is the share of words in content lines, and ``kept`` asks for
    ``least_content`` of it unless a rule failed. Null and empty texts have no words
    and fail. Repeated rows stay, an empty table gives no rows.
    """

    def make():
        hashes = WordHashes()

        def one(text: str | None) -> tuple:
            text = text or ""
            found = rules(text, hashes)
            lines = lines_of(text)
            words = np.array([len(x.split()) for x in lines])
            share = float(words[field.labels(lines) == CONTENT].sum() / words.sum()) if lines else 0.0
            return *found, share, not found[-1] and share >= least_content

        return one

    return map_column(docs.select("doc_id", "text"), make, f"{RULES}, content_share double, kept boolean")
