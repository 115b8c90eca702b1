"""The main text of web pages, by gradient-boosted trees over their elements.

A page is parsed into a tree of elements, forgiving missing and crossed tags. Every element that could
be a unit of layout is described by what it holds (text, links, tags, form fields), where it stands
(depth, place in the page, siblings) and what its tag and attributes are called. Boosted trees give the
probability that it belongs to the article. Decoding then picks the likeliest choice for the tree as a
whole in which nothing below a rejected element is kept, so ancestors and descendants never disagree.

The trees are fitted on page layouts drawn from a small grammar: articles of many shapes among menus,
notices, sidebars, comments and so on, under the names that sites give them. No page is a template.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.llm.words import in_parts
from conflux.session import read_table

#: Elements whose content is never shown as text, and those without content.
HIDDEN = {
    "head", "script", "style", "template", "noscript", "iframe", "object", "svg", "canvas", "audio", "video",
    "textarea", "select", "button", "datalist", "title",
}
RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "template"}
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
#: Elements that start a new block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
    "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
    "tfoot", "th", "thead", "tr", "ul",
}
#: Start tags that end an open element of these names, up to the nearest element of the second set.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

#: Quotes enclose a value only right after an equals sign; elsewhere they are part of a faulty tag.
_TAG = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)(?:>|$)", re.S,
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")


@dataclass
class Element:
    """An element with its children: elements and pieces of text, in page order."""

    tag: str
    names: tuple[str, ...] = ()
    children: list = field(default_factory=list)


def parse(page: str) -> Element:
    """The element tree of a page. A tag that is never closed ends with the element around it."""
    root = Element("html")
    stack, at = [root], 0
    n_open: Counter[str] = Counter()

    def close(tags: set[str], barriers: set[str]) -> None:
        if not any(n_open[tag] for tag in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                n_open.subtract(element.tag for element in stack[i:])
                del stack[i:]
                return
            if stack[i].tag in barriers:
                return

    def add_text(text: str) -> None:
        if text:
            stack[-1].children.append(html.unescape(text) if "&" in text else text)

    while tag := _TAG.search(page, at):
        add_text(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            close({name}, {"table"} - {name} if name not in BLOCKS else set())
            continue
        if name in BLOCKS:
            close({"p"}, {"table", "td", "th", "button", "object"})
        if name in ENDS:
            close(*ENDS[name])
        if name == "body":
            close({"head"}, set())
        names = tuple(
            part.lower() for found in _NAMES.findall(tag[3]) for part in _NAME_PARTS.findall("".join(found))
        ) if "=" in tag[3] else ()
        element = Element(name, names)
        stack[-1].children.append(element)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            stack.append(element)
            n_open[name] += 1
    # What looks like a tag but never ends was read to the end of the page; the rest is text.
    add_text(page[at:])
    return root


FEATURES = 22


@dataclass
class Unit:
    """An element that is kept or rejected as a whole, and what is known about it."""

    element: Element
    parent: int
    depth: int
    start: int = 0
    chars: int = 0
    linked: int = 0
    tags: int = 0
    links: int = 0
    fields: int = 0
    paragraphs: int = 0
    stops: int = 0
    longest: int = 0
    order: int = 0
    siblings: int = 0
    headings: int = 0


def units(root: Element) -> list[Unit]:
    """The units of a page, each after the one around it."""
    found = [Unit(root, -1, 0)]
    walked = 0
    stack: list[tuple[Element, int, bool]] = [(root, 0, False)]
    while stack:
        element, unit, linked = stack.pop()
        if isinstance(element, str):
            size = len(element.strip())
            walked += size
            own = found[unit]
            own.chars += size
            own.linked += size if linked else 0
            own.stops += element.count(". ") + element.count(", ") + (element.rstrip()[-1:] in ".!?")
            own.longest = max(own.longest, size)
            continue
        if element.tag in HIDDEN:
            found[unit].fields += element.tag in ("button", "select", "textarea")
            continue
        if element is not root and (element.tag in BLOCKS or (element.names and element.tag != "a")):
            found[unit].siblings += 1
            found.append(Unit(element, unit, found[unit].depth + 1, start=walked, order=found[unit].siblings))
            unit = len(found) - 1
        own = found[unit]
        own.tags += 1
        own.links += element.tag == "a"
        own.fields += element.tag == "input"
        own.paragraphs += element.tag == "p"
        own.headings += element.tag in ("h1", "h2", "h3")
        linked = linked or element.tag == "a"
        stack += [(child, unit, linked) for child in reversed(element.children)]
    for unit in reversed(found[1:]):
        above = found[unit.parent]
        for name in ("chars", "linked", "tags", "links", "fields", "paragraphs", "stops", "headings"):
            setattr(above, name, getattr(above, name) + getattr(unit, name))
        above.longest = max(above.longest, unit.longest)
    return found


def describe(found: list[Unit], evidence: dict[str, float]) -> np.ndarray:
    """One row of features per unit; evidence says how a tag or attribute name speaks for an article."""
    rows = np.zeros((len(found), FEATURES))
    total = found[0].chars or 1
    for i, unit in enumerate(found):
        own = [evidence.get(name, 0.0) for name in unit.element.names]
        above = found[unit.parent] if i else unit
        low, high = min(own, default=0.0), max(own, default=0.0)
        inherited = rows[unit.parent, 17:19] if i else (0.0, 0.0)
        rows[i] = (
            np.log1p(unit.chars), unit.chars / total, unit.linked / (unit.chars or 1), np.log1p(unit.tags),
            unit.chars / (unit.tags or 1), unit.links, unit.fields, unit.paragraphs, unit.stops / (unit.chars or 1) * 100,
            np.log1p(unit.longest), unit.depth, unit.start / total, unit.order, above.siblings,
            unit.chars / (above.chars or 1), low, high,
            min(low, inherited[0]), max(high, inherited[1]),
            evidence.get(f"<{unit.element.tag}>", 0.0), evidence.get(f"<{above.element.tag}>", 0.0), unit.headings,
        )
    return rows


@dataclass
class Trees:
    """Boosted regression trees of equal depth, as arrays: a split per inner node, a value per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return total


def boost(rows: np.ndarray, wanted: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.25) -> Trees:
    """Fit trees to 0/1 labels by second-order steps on the logistic loss, with binned features."""
    n_bins, inner = 32, (1 << depth) - 1
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(edge, column) for edge, column in zip(edges, rows.T, strict=True)], axis=1)
    base = float(np.log(wanted.mean() / (1 - wanted.mean())))
    total = np.full(len(rows), base)
    found = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    every = np.arange(len(rows))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = wanted - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            gain_of, cut_of = np.full((width, rows.shape[1]), 0.0), np.zeros((width, rows.shape[1]), np.int64)
            for column in range(rows.shape[1]):
                place = (node - first) * n_bins + binned[:, column]
                g = np.bincount(place, slope, width * n_bins).reshape(width, n_bins).cumsum(axis=1)
                h = np.bincount(place, curve, width * n_bins).reshape(width, n_bins).cumsum(axis=1)
                every_g, every_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (every_g - g) ** 2 / (every_h - h + 1) - every_g**2 / (every_h + 1)
                gain[:, len(edges[column]) :] = 0
                cut_of[:, column] = gain.argmax(axis=1)
                gain_of[:, column] = gain.max(axis=1)
            best = gain_of.argmax(axis=1)
            for i in np.flatnonzero(gain_of.max(axis=1) > 1e-6):
                found.feature[tree, first + i] = best[i]
                found.threshold[tree, first + i] = edges[best[i]][cut_of[i, best[i]]]
            node = 2 * node + 1 + (rows[every, found.feature[tree, node]] > found.threshold[tree, node])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        found.value[tree] = rate * g / (h + 1)
        total += found.value[tree][leaf]
    return found


#: How sites name the parts of a page. The first list holds articles, the others what stands around
#: them, each with the tags it usually has.
ARTICLE_NAMES = (
    "article post entry content story text body main blog news page single hentry prose markdown rich copy detail read"
).split()
LAYOUT_NAMES = "container wrapper wrap row col grid inner outer site layout root app column center section block".split()
OTHER_PARTS = {
    "menu": (["nav", "div", "ul"], "nav navbar menu navigation breadcrumb breadcrumbs toc topbar skip links tabs pagination pager".split()),
    "header": (["header", "div"], "header masthead banner logo branding top site search".split()),
    "footer": (["footer", "div"], "footer bottom copyright legal colophon imprint contact".split()),
    "sidebar": (["aside", "div"], "sidebar aside widget widgets rail secondary tags archive categories trending popular".split()),
    "notice": (["div", "section"], "cookie cookies consent gdpr notice banner alert popup modal overlay paywall subscribe privacy warning".split()),
    "advert": (["div", "aside", "section", "ins"], "ad ads advert advertisement adsbygoogle sponsor sponsored promo promotion banner dfp taboola outbrain".split()),
    "form": (["form", "div"], "form newsletter signup login subscribe subscription search feedback poll".split()),
    "related": (["div", "section", "aside"], "related recommended recommendations more also teaser teasers next previous links".split()),
    "share": (["div", "ul"], "share sharing social follow buttons toolbar tools actions print".split()),
    "comments": (["div", "section", "ol"], "comments comment replies reply respond discussion disqus thread responses reviews".split()),
    "author": (["div", "aside"], "author bio about byline meta profile avatar".split()),
}


def sample_page(dice: random.Random) -> tuple[str, str]:
    """A page drawn from the grammar; words of its article begin with z, all others with a."""

    def text(mark: str, words: int) -> str:
        parts = [mark + "bcdefghij"[: dice.randint(1, 9)] + dice.choice(["", "", "", "", "", "", ",", "."]) for _ in range(words)]
        return " ".join(parts) + dice.choice([".", ".", ".", ""])

    def words(low: int, high: int) -> int:
        return int(low * (high / low) ** dice.random())

    def named(tag: str, names: list[str], inside: str) -> str:
        chosen = dice.sample(names, min(len(names), dice.choice([0, 1, 1, 1, 2])))
        attribute = dice.choice(["class", "class", "id"])
        shown = f' {attribute}="{dice.choice(["-", " ", "_"]).join(chosen)}"' if chosen else ""
        return f"<{tag}{shown}>{inside}</{tag}>"

    def links(n: int) -> str:
        return "".join(f'<li><a href="/">{text("a", words(1, 8))}</a></li>' for _ in range(n))

    def other(kind: str) -> str:
        tags, names = OTHER_PARTS[kind]
        tag = dice.choice(tags)
        if kind in ("menu", "related", "share"):
            inside = links(dice.randint(2, 12))
            inside = inside if tag == "ul" else f"<ul>{inside}</ul>"
            if dice.random() < 0.3:
                inside = re.sub("</?(?:li|ul)>", " ", inside)
        elif kind == "comments":
            comment = ["<p>{}</p>", '<div class="comment">{}</div>', "<li><b>a</b> <p>{}</p></li>"][dice.randrange(3)]
            inside = "<h3>a</h3>" * dice.randint(0, 1) + "".join(comment.format(text("a", words(3, 120))) for _ in range(words(1, 12)))
        elif kind == "form":
            inside = f"<label>{text('a', words(1, 12))}</label><input type=text><button>a</button>{text('a', words(1, 20))}"
        else:
            inside = dice.choice(["{}", "<p>{}</p>", "<span>{}</span>", "<h3>a</h3><p>{}</p>"]).format(text("a", words(1, 60)))
            if dice.random() < 0.4:
                inside += f'<a href="/">{text("a", 2)}</a>'
        if not dice.randrange(12) and tag == "div":
            return f"<{tag}>{inside}</{tag}>"
        chosen = dice.choice(names)
        more = f" {dice.choice(names)}" if dice.random() < 0.3 else ""
        bare = tag not in ("div", "section", "ul", "ol", "ins") and dice.random() < 0.6
        return f"<{tag}>{inside}</{tag}>" if bare else f'<{tag} {dice.choice(["class", "id"])}="{chosen}{more}">{inside}</{tag}>'

    def article() -> str:
        parts = [f"<h1>{text('z', words(1, 14))}</h1>"] * (dice.random() < 0.8)
        for _ in range(words(1, 25)):
            body = text("z", words(1, 150))
            if dice.random() < 0.15:
                body += f' <a href="/">{text("z", words(1, 6))}</a> {text("z", words(1, 20))}'
            shape = dice.random()
            if shape < 0.7:
                parts.append(dice.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p>{}", "<div>{}</div>", "<p><b>{}<br>"]).format(body))
            elif shape < 0.8:
                parts.append(f"<h2>{text('z', words(1, 8))}</h2>")
            elif shape < 0.9:
                parts.append("<ul>" + "".join(f"<li>{text('z', words(1, 20))}</li>" for _ in range(dice.randint(1, 6))) + "</ul>")
            else:
                parts.append(dice.choice(["<blockquote><p>{}</p></blockquote>", "<pre>{}</pre>", "<table><tr><td>{}<td>z</table>", "<figure><figcaption>{}</figcaption></figure>"]).format(body))
        for kind in dice.sample(["advert", "share", "related", "author", "form", "comments", "menu", "notice"], dice.choice([0, 0, 1, 2])):
            parts.insert(dice.randint(0, len(parts)) if kind == "advert" else dice.choice([0, len(parts)]), other(kind))
        inside = "".join(parts)
        if dice.random() < 0.3:
            inside = named("div", ARTICLE_NAMES, inside)
        tag = dice.choice(["article", "article", "main", "div", "div", "section", "td"])
        return named(tag, ARTICLE_NAMES, inside) if tag != "td" else f"<table><tr><td>{inside}</td></tr></table>"

    before = [other(kind) for kind in ("notice", "header", "menu", "advert", "sidebar") if dice.random() < 0.45]
    after = [other(kind) for kind in ("share", "author", "related", "comments", "form", "sidebar", "advert", "footer", "notice") if dice.random() < 0.4]
    dice.shuffle(before)
    middle = article()
    if dice.random() < 0.4:
        cut = dice.randint(0, len(after))
        middle = named(dice.choice(["div", "main"]), LAYOUT_NAMES, middle + "".join(after[:cut]))
        after = after[cut:]
    return f"<html><body>{''.join(before)}{middle}{''.join(after)}</body></html>"


@dataclass
class PageModel:
    """What names say about elements, and the trees that judge whole elements."""

    evidence: dict[str, float]
    trees: Trees


@cache
def page_model(pages: int = 1500, seed: int = 7) -> PageModel:
    """Fit the model on pages of the grammar; the same arguments always give the same model."""
    dice = random.Random(seed)
    trees = [units(parse(sample_page(dice))) for _ in range(pages)]
    labels = []
    for found in trees:
        kept = np.zeros(len(found))
        for i in range(len(found) - 1, -1, -1):
            pieces, stack = [], list(found[i].element.children)
            while stack and not kept[i]:
                piece = stack.pop()
                if isinstance(piece, str):
                    pieces.append(piece)
                    kept[i] = piece.lstrip()[:1] == "z"
                elif piece.tag not in BLOCKS and not piece.names:
                    stack += piece.children
            if kept[i] and i:
                kept[found[i].parent] = 1
        labels.append(kept)
    good, bad = {}, {}
    for found, kept in zip(trees, labels, strict=True):
        for unit, label in zip(found, kept, strict=True):
            for name in {*unit.element.names, f"<{unit.element.tag}>"}:
                counts = good if label else bad
                counts[name] = counts.get(name, 0) + 1
    evidence = {name: float(np.log((good.get(name, 0) + 1) / (bad.get(name, 0) + 1))) for name in {*good, *bad}}
    rows = np.concatenate([describe(found, evidence) for found in trees])
    return PageModel(evidence, boost(rows, np.concatenate(labels)))


def decode(found: list[Unit], log_odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of units where nothing is kept inside a rejected one."""
    keep, drop = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    inside = np.zeros(len(found))
    for i in range(len(found) - 1, 0, -1):
        inside[found[i].parent] += max(keep[i] + inside[i], drop[i])
        drop[found[i].parent] += drop[i]
    kept = np.ones(len(found), bool)
    for i in range(1, len(found)):
        kept[i] = kept[found[i].parent] and keep[i] + inside[i] > drop[i]
    return kept


def text_of(found: list[Unit], kept: np.ndarray) -> str:
    """The text of the kept units: one line per block, white space inside a block as one space."""
    place = {id(unit.element): i for i, unit in enumerate(found)}
    blocks: list[list[str]] = [[]]
    stack: list = [found[0].element]
    while stack:
        piece = stack.pop()
        if piece is None:
            blocks.append([])
        elif isinstance(piece, str):
            blocks[-1].append(piece)
        elif piece.tag == "br":
            blocks[-1].append(" ")
        elif piece.tag not in HIDDEN and kept[place.get(id(piece), 0)]:
            edge = [None] if piece.tag in BLOCKS else []
            stack += [*edge, *reversed(piece.children), *edge]
    lines = (_SPACE.sub(" ", "".join(block)).strip() for block in blocks)
    return "\n".join(line for line in lines if line)


def extract(pages: list[str | None], model: PageModel) -> list[str]:
    """The main text of each page; empty for a null or empty page."""
    found = [units(parse(page or "")) for page in pages]
    if not found:
        return []
    log_odds = model.trees.log_odds(np.concatenate([describe(each, model.evidence) for each in found]))
    ends = np.cumsum([len(each) for each in found])
    return [text_of(each, decode(each, part)) for each, part in zip(found, np.split(log_odds, ends[:-1]), strict=True)]


def with_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Replace a column of whole HTML pages by a column with their main text.

    Text is never null: a null or empty page, and one without an article, has an empty text. Other
    columns and repeated rows stay; one that has the new column's name is replaced.
    """
    model = page_model()
    sent = pages.sparkSession.sparkContext.broadcast(model)
    others = [name for name in pages.columns if name not in (html_column, text_column)]
    source = pages.select(*others, F.col(html_column).cast("string").alias(text_column))

    names = source.columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, len(others), 200):
            texts = extract(batch.column(len(others)).to_pylist(), sent.value)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names)

    return source.mapInArrow(read, source.schema)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = with_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
