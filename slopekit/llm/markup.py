"""Text blocks of web pages, and what the markup says about each."""

from __future__ import annotations

import re
from html import unescape

ARTICLE, PLAIN, APART = 0, 1, 2

# Elements whose text is code or form state and not markup.
_RAW = {"script", "style", "title", "textarea", "iframe", "xmp", "noembed", "noframes"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that start and end a block of text.
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup", "hr",
    "html", "legend", "li", "main", "menu", "nav", "noscript", "ol", "optgroup", "option", "p", "pre", "search", "section",
    "select", "summary", "svg", "table", "tbody", "td", "template", "tfoot", "th", "thead", "tr", "ul",
}
# Elements that another one of the same name ends, if nothing else was opened since.
_SIBLINGS = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# Elements that never hold a page's article.
_APART = {
    "aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "noscript", "object", "search", "select", "svg", "template",
}
# Words in class, id and role that name something beside the article.
_APART_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "share", "sharing",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar",
}
_REMARKS = {"comment", "comments", "disqus", "reply", "replies"}

_TAG = re.compile(
    r"""<(?:!--.*?(?:--!?>|\Z)
      |(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
      |(/?)([a-zA-Z][^\s/>]*+)[^>]*+(?:>|\Z)
      |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_NAMED = re.compile(r"""(?:^|[\s"'/])(class|id|role|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)|(?=[\s/]|$))""", re.IGNORECASE)
# Names like has-sidebar describe the layout around the article, not the element itself.
_LAYOUT = re.compile(r"\b(?:has|with|without|no)[-_]\w+", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _place(name: str, attributes: str, around: int) -> int:
    """Whether an element belongs to the article, stands apart from it, or is like what is around it."""
    if around == APART or name in _APART:
        return APART
    words: set[str] = set()
    main = name in ("article", "main")
    for kind, value in _NAMED.findall(attributes) if attributes else ():
        if kind.lower() == "hidden":
            return APART
        said = {w.lower() for w in _NAME_WORD.findall(_LAYOUT.sub("", value))}
        main |= kind.lower() == "role" and bool(said & {"main", "article"})
        words |= said
    if main:
        return APART if words & _REMARKS else ARTICLE
    if name in ("html", "body"):
        return around
    return APART if words & _APART_WORDS or (name == "header" and around != ARTICLE) else around


def page_blocks(html: str) -> list[tuple[int, str]]:
    """The page's text blocks in order, each ARTICLE, APART or, where the markup says neither, PLAIN.

    Character references are decoded and white space in a block becomes one space.
    """
    blocks: list[tuple[int, str]] = []
    opened: list[tuple[str, int]] = []  # blocks, and inline elements that stand apart, with the place of what follows them
    nested = 0  # elements of the same name open in the innermost of those inline elements
    count: dict[str, int] = {}
    parts: list[str] = []
    place, at, end = PLAIN, 0, len(html)

    def close_block() -> None:
        said = " ".join("".join(parts).split())
        if said:
            blocks.append((place, said))
        parts.clear()

    def leave() -> int:
        name, _ = opened.pop()
        count[name] -= 1
        return opened[-1][1] if opened else PLAIN

    def inside_block() -> bool:
        """Whether the innermost element kept track of is a block."""
        return not opened or opened[-1][0] in _BLOCKS

    while at < end:
        tag = _TAG.search(html, at)
        text = html[at : tag.start() if tag else end]
        if text and inside_block():
            parts.append(unescape(text) if "&" in text else text)
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag[1] or tag[4], (tag[2] or tag[5] or "").lower(), tag[3] or ""
        if not name:
            continue
        if closing:
            if name in _BLOCKS and count.get(name):
                close_block()
                while opened[-1][0] != name:
                    leave()
                place = leave()
            elif opened and opened[-1][0] == name:
                nested -= 1
                if nested == 0:
                    leave()
            elif name in _BLOCKS:
                close_block()
            continue
        if name in _RAW:
            ending = re.compile(rf"</{name}(?=[\s/>]|\Z)", re.IGNORECASE).search(html, at)
            at = ending.start() if ending else end
            continue
        if name not in _BLOCKS:
            if name == "br":
                parts.append(" ")
            elif name not in _VOID:
                if opened and opened[-1][0] == name:
                    nested += 1
                elif place != APART and inside_block() and attributes and _place(name, attributes, place) == APART:
                    opened.append((name, place))
                    count[name], nested = count.get(name, 0) + 1, 1
            continue
        close_block()
        while len(opened) > (depth := 0 if inside_block() else 1):
            around = opened[-1 - depth][0]
            if around != "p" and (around != name or name not in _SIBLINGS):
                break
            for _ in range(depth + 1):
                place = leave()
        if name not in _VOID:
            place = _place(name, attributes, place) if inside_block() else APART
            opened.append((name, place))
            count[name] = count.get(name, 0) + 1
    close_block()
    return blocks
