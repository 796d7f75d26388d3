"""Personal data in texts: fixed rules, and a semi-Markov conditional random field beside them.

The rules find e-mail addresses, IP addresses, payment cards and phone numbers of
strict form. The field finds what they miss, such as a phone number without a
country code or a card number with a mistyped digit. It scores whole candidate
segments by features of the segment as one, and a dynamic program over segments of
bounded length chooses boundaries and types together.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from cardlake.llm.texts import map_column

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# Possessive repeats give the same matches as plain ones here, but never retry a long run.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every ``@`` with the longest name before it and domain after it, from left to right."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def rule_spans(text: str) -> list[Span]:
    """What the fixed rules find, by kind and then by place; spans of one kind never overlap."""
    found: list[Span] = [("email", *x) for x in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(x) <= 3 and int(x) <= 255 for x in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() < 40 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


# --- the field ---

MOST_TOKENS, REACH = 12, 80
_TOKENS = re.compile(r"[^\W_]+|[^\s]")
_ANCHOR = re.compile(r"[0-9@]")


def _features(text: str, start: int, end: int) -> list[float]:
    """What a whole candidate segment looks like, and what touches it."""
    part = text[start:end]
    digits = _digits(part)
    n = len(digits)
    letters = any(map(str.isalpha, part))
    groups = re.findall("[0-9]+", part)
    quad = bool(re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", part)) and all(int(g) <= 255 for g in groups)
    address = bool(re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+", part))
    before, after = text[start - 1 : start], text[end : end + 1]
    return [
        1.0,
        address,
        "@" in part and not address,
        quad,
        letters and "@" not in part,
        not letters and n < 7,
        not letters and 7 <= n < 9,
        not letters and 9 <= n < 12 and not quad,
        not letters and n == 12 and not quad,
        not letters and 13 <= n < 17,
        not letters and 17 <= n < 20,
        n >= 13 and not letters and luhn(digits),
        len(groups) == 1,
        2 <= len(groups) < 6,
        len(groups) >= 6,
        max(map(len, groups), default=0) > 5,
        part[0] == "+",
        part[0] == "(" and ")" in part,
        part.count("(") != part.count(")"),
        "." in part and "@" not in part and not quad,
        "-" in part or " " in part,
        not re.fullmatch(r"[\w@.%+() -]+", part),
        part[-1] in "+(.- )%@",
        bool(before) and (before.isalnum() or before in "@.+_%-("),
        bool(after) and (after.isalnum() or after in "@_"),
        bool(re.match(r"[ .-]?[0-9]", text[end : end + 2])),
        bool(re.search(r"[0-9][ .-]?$", text[max(0, start - 2) : start])),
        bool(re.match(r"[.-]\w", text[end : end + 2])),
    ]


def _segments(text: str) -> tuple[int, list[tuple[int, int, int, int]]]:
    """The number of tokens and the candidate segments ``(first token, next token, start, end)``: those with ``@`` or 4 to 19 digits."""
    tokens = [m.span() for m in _TOKENS.finditer(text)]
    digits, signs = [0], [0]
    for a, b in tokens:
        digits.append(digits[-1] + len(_digits(text[a:b])))
        signs.append(signs[-1] + (text[a] == "@"))
    found = []
    for i, (start, _) in enumerate(tokens):
        if not (text[start].isalnum() or text[start] in "+("):
            continue
        for j in range(i + 1, min(i + MOST_TOKENS, len(tokens)) + 1):
            end = tokens[j - 1][1]
            if end - start > REACH or text.find("\n", tokens[j - 2][1], end) >= 0 and j > i + 1:
                break
            if text[end - 1].isalnum() and (signs[j] > signs[i] or 4 <= digits[j] - digits[i] < 20):
                found.append((i, j, start, end))
    return len(tokens), found


class SegmentField:
    """Weights of segment features by kind; tokens outside all segments weigh nothing."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def spans(self, text: str) -> list[Span]:
        """The best division of a text into segments and other tokens, for the parts of it near digits and ``@``.

        A segment has at most twelve tokens and eighty characters, and digits or an ``@`` among
        them, so everything further from these is certain to lie outside of segments."""
        found, anchor = [], _ANCHOR.search(text)
        while anchor:
            first = last = anchor.start()
            while anchor and anchor.start() - last <= 2 * REACH:
                last = anchor.start()
                anchor = _ANCHOR.search(text, last + 1)
            start, end = max(0, first - REACH - 1), last + REACH + 1
            found += [(kind, start + a, start + b) for kind, a, b in self._decode(text[start:end])]
        return found

    def _decode(self, text: str) -> list[Span]:
        count, segments = _segments(text)
        if not segments:
            return []
        scores = np.array([_features(text, a, b) for _, _, a, b in segments], float) @ self.weights
        kinds, tops = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
        ending: dict[int, list[int]] = {}
        for k, (_, j, _, _) in enumerate(segments):
            if tops[k] > 0:
                ending.setdefault(j, []).append(k)
        best, back = [0.0] * (count + 1), [-1] * (count + 1)
        for j in range(1, count + 1):
            best[j] = best[j - 1]
            for k in ending.get(j, ()):
                if (total := best[segments[k][0]] + tops[k]) > best[j]:
                    best[j], back[j] = total, k
        spans, j = [], count
        while j:
            if back[j] < 0:
                j -= 1
            else:
                k = back[j]
                spans.append((KINDS[kinds[k]], segments[k][2], segments[k][3]))
                j = segments[k][0]
        return spans[::-1]


def fit(examples: list[tuple[str, list[Span]]], rounds: int = 150, rate: float = 0.15, decay: float = 1e-3) -> SegmentField:
    """Maximises the likelihood of texts with known spans, summing over all divisions into segments."""
    rows, gold, at = [], [], []
    longest = 0
    for e, (text, spans) in enumerate(examples):
        count, segments = _segments(text)
        longest = max(longest, count)
        known = {(a, b): KINDS.index(kind) for kind, a, b in spans}
        for i, j, a, b in segments:
            rows.append(_features(text, a, b))
            gold.append(known.get((a, b), -1))
            at.append((e, i, j))
    x, gold, at = np.array(rows, float), np.array(gold), np.array(at)
    right = np.zeros((len(x), len(KINDS)))
    right[gold >= 0, gold[gold >= 0]] = 1
    by_end = [np.flatnonzero(at[:, 2] == j) for j in range(longest + 1)]
    by_start = [np.flatnonzero(at[:, 1] == i) for i in range(longest + 1)]
    weights = np.zeros((x.shape[1], len(KINDS)))
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        scores = x @ weights
        whole = np.logaddexp.reduce(scores, axis=1)
        forward = np.zeros((len(examples), longest + 1))
        for j in range(1, longest + 1):
            forward[:, j] = forward[:, j - 1]
            k = by_end[j]
            np.logaddexp.at(forward[:, j], at[k, 0], forward[at[k, 0], at[k, 1]] + whole[k])
        backward = np.zeros_like(forward)
        for i in range(longest - 1, -1, -1):
            backward[:, i] = backward[:, i + 1]
            k = by_start[i]
            np.logaddexp.at(backward[:, i], at[k, 0], backward[at[k, 0], at[k, 2]] + whole[k])
        outside = forward[at[:, 0], at[:, 1]] + backward[at[:, 0], at[:, 2]] - forward[at[:, 0], -1]
        gradient = x.T @ (right - np.exp(scores + outside[:, None])) / len(examples) - decay * weights
        speed = 0.9 * speed + 0.1 * gradient
        size = 0.99 * size + 0.01 * gradient**2
        weights = weights + rate * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return SegmentField(weights)


def made_up_examples(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Invented sentences with personal data of many forms, and with numbers that are none."""
    draw = random.Random(seed)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    word = lambda: "".join(draw.choice(("an", "ter", "lo", "mi", "sch", "re", "que", "st", "o", "ne")) for _ in range(draw.randint(1, 4)))
    pick = lambda *options: draw.choice(options)()
    part = lambda: str(draw.randint(0, 255))

    def email() -> str:
        name = pick(word, lambda: f"{word()}.{word()}", lambda: f"{word()}.{digits(2)}", lambda: f"{word()}_{digits(3)}")
        return f"{name}@{pick(word, lambda: word() + digits(1), lambda: f'{word()}.{word()}')}.{draw.choice(('com', 'org', 'net', 'de', 'co.uk'))}"

    def card() -> str:
        mark = draw.choice(("", "", "", " ", "-"))
        return pick(lambda: mark.join(digits(4) for _ in range(4)), lambda: mark.join(map(digits, (4, 6, 5))))

    def phone() -> str:
        country = lambda: f"+{draw.randint(1, 99)} "
        local = pick(
            lambda: f"({digits(3)}) {digits(3)}-{digits(4)}",
            lambda: f"{digits(3)}-{digits(3)}-{digits(4)}",
            lambda: f"{digits(2)} {digits(4)} {digits(4)}",
        )
        return pick(country, str) + local

    def other() -> str:
        return pick(
            lambda: str(draw.randint(1900, 2030)),
            lambda: digits(draw.randint(1, 8)),
            lambda: f"{digits(2)}.{digits(2)}",
            lambda: f"{draw.randint(1, 9)}.{draw.randint(0, 20)}.{draw.randint(0, 9)}",
            lambda: f"{draw.randint(1990, 2030)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}",
            lambda: f"{draw.randint(10, 23)}:{digits(2)}",
            lambda: f"{draw.randint(1, 99)},{digits(3)},{digits(3)}",
            lambda: "".join(draw.choice("0123456789abcdef") for _ in range(draw.choice((8, 32, 40)))),
            lambda: digits(draw.randint(20, 30)),
            lambda: f"{word()}{digits(2)}",
            lambda: f"@{word()}",
        )

    makers = {"email": email, "ip": lambda: ".".join(part() for _ in range(4)), "card": card, "phone": phone}
    examples = []
    for _ in range(count):
        text, spans = "", []
        for _ in range(draw.randint(1, 3)):
            text += " ".join(word() for _ in range(draw.randint(1, 3))) + draw.choice((" ", " ", ": ", ", ", ' "'))
            kind = draw.choice((*KINDS, None, None, None))
            value = makers[kind]() if kind else other()
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + draw.choice((" ", " ", " ", ", ", ". ", "### ", "!! ", '" ', "\n"))
        examples.append((text + word(), spans))
    return examples


@lru_cache(maxsize=1)
def default_field() -> SegmentField:
    """A field trained on invented sentences; always the same."""
    return fit(made_up_examples(400, seed=5))


def find(docs: DataFrame, field: SegmentField | None = None) -> DataFrame:
    """Personal data in every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``rule_spans`` and ``field_spans``: arrays of ``kind``,
    ``start`` and ``stop`` in code points, sorted by kind (``KINDS``) and place. Spans
    of the field that touch one of the rules are left out, so the rules' always stay.
    Null texts have no spans. Other columns are ignored, repeated rows stay, an empty
    table gives no rows.
    """
    field = field or default_field()

    def one(text: str | None) -> tuple:
        ruled = rule_spans(text or "")
        free = field.spans(text or "")
        taken = sorted((a, b) for _, a, b in ruled)
        extra, k = [], 0
        furthest = 0
        for kind, a, b in free:
            while k < len(taken) and taken[k][0] < b:
                furthest = max(furthest, taken[k][1])
                k += 1
            if furthest <= a:
                extra.append((kind, a, b))
        extra.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
        return tuple([{"kind": k, "start": a, "stop": b} for k, a, b in spans] for spans in (ruled, extra))

    span = "array<struct<kind: string, start: int, stop: int>>"
    return map_column(docs.select("doc_id", "text"), lambda: one, f"rule_spans {span}, field_spans {span}")
