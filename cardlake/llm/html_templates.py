"""Main text of web pages by deducing the template of each host.

The tokens of a page are its containers (body, sections, lists and so on, each in the
context of those around it) and the texts that stand directly in one container. Tokens
that occur equally often on every page of a host have the same occurrence vector and form
an equivalence class. A class is valid if its tokens stand once on each of their pages,
those are at least half of the host's pages, and a container is among them. A token's
context holds all containers around it, so valid classes nest into the host's template.
The texts in it are the same wherever the template is used; the places of all other texts
are its slots, and these are extracted.

What differs between pages without being part of the article, such as adverts and reader
comments, is told by the names of containers.
"""

from __future__ import annotations

import html as markup
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.texts import map_column
from cardlake.session import join_path, run_dir

# Elements whose content is not text.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "svg", "object", "video", "audio", "canvas"}
# Elements that hold others and so give a place its context.
CONTAINERS = {
    "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form", "ul", "ol", "dl", "menu",
    "table", "figure", "blockquote", "details", "dialog", "fieldset", "button", "select",
}
# Containers that are never part of an article.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select"}
# Words in a container's class or id that say the same, unless it holds most of a page's main text.
# Inside an article, names count only if they have no other words than these and those of ``PARTS``.
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "footer", "header", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "widget",
}
PARTS = {"area", "block", "bar", "bottom", "box", "container", "form", "item", "left", "links", "list", "right", "section", "slot", "thread", "top", "wrapper"}
# Containers that are part of an article by what they are, whatever their name.
PROSE = {"blockquote", "figure", "table"}
# Elements that stay within a line of text; all others end a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Containers whose class or id says what is around or inside them, as in "with-sidebar".
WHOLE = {"body", "main", "article"}
_NAME = re.compile(r"/?([a-zA-Z][^\s/>]*)")
_QUOTED = re.compile(r"""[^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+>""")
_LABELS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _tags(page: str):
    """Pairs of the text before a tag and what stands in the tag; comments, scripts and the like are skipped.

    Something left open at the end takes the rest of the page with it, as browsers do."""
    at, text, balanced = 0, [], True
    while True:
        start = page.find("<", at)
        if start < 0:
            yield "".join(text) + page[at:], ""
            return
        text.append(page[at:start])
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            if end < 0:
                break
            at = end + 3
            continue
        if not page[start + 1 : start + 2].isalpha() and page[start + 1 : start + 2] not in ("/", "!", "?"):
            text.append("<")
            at = start + 1
            continue
        whole = _QUOTED.match(page, start + 1) if balanced else None
        balanced = whole is not None
        end = whole.end() if whole else page.find(">", start) + 1
        if end == 0:
            break
        tag = page[start + 1 : end - 1]
        yield "".join(text), tag
        text, at = [], end
        name = _NAME.match(tag)
        if name and tag[0] != "/" and (name := name[1].lower()) in RAW and not tag.endswith("/"):
            close = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, end)
            if close is None:
                return
            at = close.end()
    yield "".join(text), ""


def _is_aside(name: str, labels: str, inside: bool) -> bool:
    """Whether the class, id or role of a container says that it is no part of the article."""
    if name in WHOLE or (inside and name in PROSE):
        return False
    if not inside:
        return not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", labels))
    names = [set(re.findall("[a-z]+", x)) for x in labels.split()]
    return any(x & ASIDE_WORDS and x <= ASIDE_WORDS | PARTS for x in names)


def blocks(page: str) -> tuple[list[tuple[int, str]], list[int]]:
    """Blocks of text with the number of the container they stand in, and the containers.

    A container is given as a hash of its name, class, id and role and of the containers
    around it; number 0 is the page itself. Character references are decoded and white
    space becomes single spaces. Text in menus, forms, adverts and other asides is left out.
    """
    found: list[tuple[int, str, int, bool]] = []
    containers = [0]
    # Containers that are asides by their class or id, each with the one around it (0: none).
    named = [0]
    stack: list[tuple[str, int, bool, int, bool]] = [("", 0, False, 0, False)]
    open_: Counter[str] = Counter()
    line: list[str] = []

    def end_block() -> None:
        if line and (text := " ".join(markup.unescape("".join(line)).split())):
            _, place, _, around, inside = stack[-1]
            found.append((place, text, around, inside))
        line.clear()

    for text, tag in _tags(page):
        _, place, aside, around, inside = stack[-1]
        if not aside:
            line.append(text)
        name = _NAME.match(tag)
        name = name[1].lower() if name else ""
        if name in INLINE or tag[:1] in ("!", "?"):
            continue
        end_block()
        if name not in CONTAINERS:
            continue
        if tag[0] == "/":
            while open_[name]:
                closed = stack.pop()[0]
                open_[closed] -= 1
                if closed == name:
                    break
            continue
        labels = " ".join(sorted("".join(x[1:]) for x in _LABELS.findall(tag)))
        # A header inside an article holds its headline.
        aside = aside or (name in ASIDE and not (inside and name == "header"))
        if _is_aside(name, labels.lower(), inside):
            named.append(around)
            around = len(named) - 1
        containers.append(_hash(f"{name}.{re.sub('[0-9]+', '0', labels)}", containers[place]))
        stack.append((name, len(containers) - 1, aside, around, inside or name in ("main", "article")))
        open_[name] += 1
    end_block()
    main = [x for x in found if x[3]] or found
    sizes = [0] * len(named)
    for _, text, around, _ in main:
        sizes[around] += len(text)
    for i in range(len(named) - 1, 0, -1):
        sizes[named[i]] += sizes[i]
    kept = [True] * len(named)
    for i in range(1, len(named)):
        kept[i] = kept[named[i]] and 2 * sizes[i] > sizes[0]
    return [(place, text) for place, text, around, _ in found if kept[around]], containers


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _texts(found: list[tuple[int, str]], containers: list[int]) -> dict[int, int]:
    """For each container with text directly inside, the token of that text."""
    inside: dict[int, list[str]] = {}
    for place, text in found:
        inside.setdefault(place, []).append(text)
    return {place: _hash("\n".join(texts), containers[place] + 1) for place, texts in inside.items()}


def _tokens(page: str | None) -> tuple[list[dict], int]:
    """The tokens of a page with their occurrences, and its main text as a hash."""
    found, containers = blocks(page or "")
    tokens = [
        {"token": token, "times": times, "text": text}
        for text, seen in ((False, containers), (True, _texts(found, containers).values()))
        for token, times in sorted(Counter(seen).items())
    ]
    return tokens, _hash("\n".join(text for _, text in found))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``fixed``, the tokens of the texts in the host's template, for ``pages(host, html)``.

    Pages with the same main text count as one, so an article with many copies is no
    template. An occurrence vector is kept as two sums over hashes of a page and the
    token's occurrences there, which combine before the shuffle, however many pages a host has.
    """
    seen = map_column(
        pages.select("host", "html"), lambda: _tokens, "tokens array<struct<token: long, times: long, text: boolean>>, page long"
    )
    texts = seen.groupBy("host", "page").agg(F.min("tokens").alias("tokens"))
    # The page itself is a token of every page.
    on_page = F.xxhash64("page", "times")
    vectors = (
        texts.select("host", "page", F.inline("tokens"))
        .groupBy("host", "token", "text")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.sum("times").alias("times"),
            F.sum(F.shiftrightunsigned(on_page, 32)).alias("high"),
            F.sum(on_page.bitwiseAND(0xFFFFFFFF)).alias("low"),
        )
        .where("pages > 1")
    )
    classes = vectors.groupBy("host", "pages", "times", "high", "low").agg(
        F.collect_list(F.when(F.col("text"), F.col("token"))).alias("texts"), F.bool_or(~F.col("text")).alias("container")
    )
    valid = F.when(F.expr("container and times = pages"), F.struct("pages", "texts"))
    return (
        classes.groupBy("host")
        .agg(F.max("pages").alias("all"), F.collect_list(valid).alias("valid"))
        .select("host", F.expr("flatten(transform(filter(valid, x -> x.pages * 2 >= all), x -> x.texts))").alias("fixed"))
    )


def _article(fixed: np.ndarray | None, page: str | None) -> tuple[str]:
    found, containers = blocks(page or "")
    known = set() if fixed is None else set(fixed.tolist())
    template = {place for place, token in _texts(found, containers).items() if token in known}
    own = [text for place, text in found if place not in template]
    # Near copies of one article share most of their text, so what is most of a page is never left out.
    if 2 * sum(map(len, own)) < sum(len(text) for _, text in found):
        own = [text for _, text in found]
    return ("\n\n".join(own),)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages(page_id, url, html)``.

    ``text`` holds the article's blocks in page order with an empty line between them,
    and is empty for null and empty pages and pages without an article. Pages of a host
    with no other pages to compare give all text outside menus, adverts and other asides. Null urls
    share one host. Other columns are ignored, repeated rows stay, an empty table
    gives no rows.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", host.alias("host"), "html")
    templates = join_path(run_dir(pages.sparkSession, "templates"), "templates")
    deduce_templates(pages).write.parquet(templates)
    # Spark sends the templates to every task or shuffles, by the size of the written table.
    placed = pages.join(pages.sparkSession.read.parquet(templates), "host", "left")
    return map_column(placed.select("page_id", "url", "fixed", "html"), lambda: _article, "text string", inputs=2)
