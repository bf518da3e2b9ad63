"""Main text of web pages by scoring the element tree.

A page is cut into blocks of text between block-level tags. Elements that never
hold article text (menus, scripts, comments, ...) go with all that is in them, by
tag name, role or class. Elements with another telling class (``widget``) go too,
unless they wrap the article; forms and elements with a telling word inside a
class name (``has-sidebar``) also stay if they wrap most of the page's text. Each remaining block passes points for its length
and its commas to the elements around it, fewer with each level, and an
element's points are discounted by the share of its text that lies in links. The
best element is in the article or main element around it, which counts whole.
Without one, the article is what surrounds all elements that score well, less
the parts that are mostly links.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z)
      | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*+)>
      | </?[a-zA-Z][^>]*(?:>|\Z)""", re.S | re.X)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]*))?""")
WORDS = re.compile(r"[a-z0-9]+")

#: Elements whose content is not markup; it ends at their end tag only.
RAW = {"script", "style", "textarea", "title", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end where one of the named ones starts.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
SCOPES = {"html", "body", "table", "td", "th", "ul", "ol", "dl", "div", "section", "article", "main"}
#: Elements that hold no article text.
JUNK_TAGS = {"head", "script", "style", "title", "noscript", "template", "nav", "header", "footer", "aside",
             "button", "select", "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu", "audio", "video"}
JUNK_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
#: Words in a class or id that mark an element as not part of the article.
JUNK_WORDS = {"ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb",
              "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disclaimer", "disqus", "footer",
              "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
              "notice", "notices", "notification", "pager", "pagination", "popup", "promo", "promotion", "related",
              "replies", "reply", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor",
              "sponsored", "subscribe", "toolbar", "widget"}
#: Those that no wrapper of an article has as its class.
JUNK_CLASSES = {"ad", "ads", "adsense", "advert", "advertisement", "advertising", "adverts", "breadcrumb",
                "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "gdpr", "menu", "nav",
                "navbar", "navigation", "replies", "reply", "respond"}
WHOLE = {"html", "body", "article", "main"}


class Element:
    """An element of the page: where it hangs, whether it is junk, and what its text earns."""

    __slots__ = ("name", "parent", "junk", "doubtful", "telling", "points", "chars", "link_chars")

    def __init__(self, name: str, parent: Element | None, junk: bool, doubtful: bool = False, telling: bool = False):
        self.name, self.parent, self.junk, self.doubtful, self.telling = name, parent, junk, doubtful, telling
        self.points, self.chars, self.link_chars = 0.0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0

    def host(self) -> Element:
        """The element that a block in this one gives its points to."""
        return self.parent if self.name == "p" and self.parent else self

    def chain(self) -> Iterator[Element]:
        """The element and all around it, from the inside out."""
        element = self
        while element is not None:
            yield element
            element = element.parent


def _is_junk(name: str, attrs: str) -> tuple[bool, bool, bool]:
    """Whether an element is junk, whether it is unless it wraps the article, and whether a whole class says so."""
    if name in JUNK_TAGS:
        return True, False, False
    if not attrs.strip():
        return False, name == "form", False
    given = {k.lower(): html.unescape(v.strip("\"'")).lower() for k, v in ATTRIBUTE.findall(attrs)}
    names = "" if name in WHOLE else given.get("class", "") + " " + given.get("id", "")
    partly = not JUNK_WORDS.isdisjoint(WORDS.findall(names))
    junk = (not JUNK_CLASSES.isdisjoint(names.split()) or partly and name in INLINE
            or "hidden" in given or given.get("aria-hidden") == "true" or given.get("role") in JUNK_ROLES
            or "display:none" in given.get("style", "").replace(" ", ""))
    return junk, partly or name == "form", not JUNK_WORDS.isdisjoint(names.split())


def _blocks(page: str) -> list[tuple[str, int, Element]]:
    """The page's text blocks outside junk: text, characters in links, innermost block element."""
    root = Element("html", None, False)
    stack, found, pieces, linked, at = [root], [], [], 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            around = next(e for e in reversed(stack) if e.name not in INLINE)
            found.append((text, min(linked, len(text)), around))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].junk:
            pieces.append(text)
            if any(e.name == "a" for e in stack[-4:]):
                linked += len(text)

    while at < len(page):
        tag = MARKUP.search(page, at)
        if not tag:
            break
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            flush()
        elif name == "br" and not stack[-1].junk:
            pieces.append(" ")
        if tag["end"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name == name:
                    del stack[i:]
                    break
                if stack[i].name in SCOPES and (name in INLINE or name not in SCOPES):
                    break
            continue
        if name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
            if end:
                at = (page.find(">", at) + 1) or len(page)
            continue
        if name in VOID:
            continue
        if name not in INLINE:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name == "p" or name in ENDED_BY.get(stack[i].name, ()):
                    del stack[i:]
                    break
                if stack[i].name in SCOPES:
                    break
        if not tag["attrs"].endswith("/") or name not in INLINE:
            junk, *doubts = _is_junk(name, tag["attrs"])
            stack.append(Element(name, stack[-1], stack[-1].junk or junk, *doubts))
    add(page[at:])
    flush()
    return found


def _without_doubtful(found: list[tuple[str, int, Element]]) -> list[tuple[str, int, Element]]:
    """The blocks outside doubtful elements, except those that wrap the article or most of the text."""
    held, articles = Counter(), {"main": set(), "article": set()}
    for text, _, element in found:
        for around in element.chain():
            if around.doubtful:
                held[around] += len(text)
            if around.name in articles:
                articles[around.name].add(around)
    if not held:
        return found
    total = sum(len(text) for text, _, _ in found)
    marked = any(articles.values())
    wraps = {e for e, n in held.items() if 2 * n > total and not (marked and e.telling)}
    for only in articles.values():
        if len(only) == 1:  # several are often teasers of other pages
            wraps.update(next(iter(only)).chain())
    return [block for block in found if all(e in wraps or not e.doubtful for e in block[2].chain())]


def main_text(page: str | None) -> str:
    """The page's article: one line per block, without anything around it."""
    found = _without_doubtful(_blocks(page or ""))
    for text, linked, element in found:
        points, level = 1 + text.count(",") + min(len(text) / 100, 3), 0
        around = element.host()
        while around is not None:
            around.points += points / (1, 2, 6)[level] if level < 3 else 0
            around.chars += len(text)
            around.link_chars += linked
            around, level = around.parent, level + 1
    if not found:
        return ""
    candidates, seen = [], set()
    for _, _, element in found:
        while element is not None and id(element) not in seen:
            seen.add(id(element))
            candidates.append(element)
            element = element.parent
    best = max(candidates, key=Element.score)
    outer, whole = best, None
    while outer is not None:
        whole = outer if outer.name in ("article", "main") else whole
        outer = outer.parent
    container = whole
    if whole is None:
        good = {host for _, _, element in found if 4 * (host := element.host()).score() >= best.score()}
        holds = Counter(around for element in good for around in element.chain())
        container = next((e for e in (best.parent or best).chain() if holds[e] == len(good)), best)

    def inside(element: Element) -> bool:
        child = None
        while element is not None and element is not container:
            child, element = element, element.parent
        if element is None:
            return False
        return whole is not None or child is None or child is best or child.link_chars <= child.chars / 2

    return "\n".join(text for text, _, element in found if inside(element))


@F.arrow_udf(StringType())
def main_text_of(pages: pa.Array) -> pa.Array:
    """Column function: the main text of each page; a null page has an empty one."""
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def page_text_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every crawled page and its length in characters."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return (pages.select("page_id", "url", main_text_of("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
