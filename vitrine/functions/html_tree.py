"""A small element tree over Python's ``html.parser``, for the page jobs.

Used inside Arrow-batched pandas UDFs: one parse per page, then selector
matching over the flat element list. Malformed markup never raises: an end tag
closes the nearest open element of that name (and everything opened inside
it), stray end tags are ignored, and unclosed elements end with the document.
"""

from __future__ import annotations

import html
import json
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"))
HIDDEN_TAGS = frozenset(("script", "style"))
_WS = re.compile(r"[\s\x1c-\x1f]+")


@dataclass
class Element:
    tag: str
    attrs: dict
    parent: int
    first_text: int
    last_text: int = -1
    ancestors: tuple = ()
    children_text: list = field(default_factory=list)

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        self.texts: list[tuple[str, bool, int]] = []   # (text, visible, owner element)
        self.stack: list[int] = []

    def _open(self, tag, attrs):
        parent = self.stack[-1] if self.stack else -1
        ancestors = (self.elements[parent].ancestors + (parent,)) if parent >= 0 else ()
        el = Element(tag, {k: (v or "") for k, v in attrs}, parent, len(self.texts),
                     ancestors=ancestors)
        self.elements.append(el)
        return len(self.elements) - 1

    def _close(self, idx):
        self.elements[idx].last_text = len(self.texts)

    def handle_starttag(self, tag, attrs):
        idx = self._open(tag, attrs)
        if tag in VOID_TAGS:
            self._close(idx)
        else:
            self.stack.append(idx)

    def handle_startendtag(self, tag, attrs):
        self._close(self._open(tag, attrs))

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.elements[self.stack[depth]].tag == tag:
                for idx in self.stack[depth:]:
                    self._close(idx)
                del self.stack[depth:]
                return

    def handle_data(self, data):
        owner = self.stack[-1] if self.stack else -1
        hidden = any(self.elements[i].tag in HIDDEN_TAGS for i in self.stack)
        self.texts.append((data, not hidden, owner))

    def handle_comment(self, data):
        pass

    def finish(self):
        self.close()
        for idx in self.stack:
            self._close(idx)
        self.stack = []
        return self


def parse(markup: str) -> _TreeBuilder:
    tree = _TreeBuilder()
    try:
        tree.feed(markup)
    except Exception:
        pass
    return tree.finish()


def _join_visible(texts) -> str:
    parts = [t.strip() for t, visible, _ in texts if visible]
    return _WS.sub(" ", " ".join(p for p in parts if p)).strip()


def visible_text(value) -> str:
    """Entities decoded, markup parsed, text nodes (script, style and
    comments left out) stripped and joined with spaces, whitespace
    collapsed."""
    if not value:
        return ""
    tree = parse(html.unescape(str(value)))
    return _join_visible(tree.texts)


def element_text(tree: _TreeBuilder, idx: int) -> str:
    el = tree.elements[idx]
    inner = " ".join(t for t, visible, _ in tree.texts[el.first_text:el.last_text] if visible)
    return visible_text(html.escape(inner, quote=False)) if inner else ""


def _matches(el: Element, tag, cls=None, cls_contains=None, href_contains=None) -> bool:
    if tag is not None and el.tag != tag:
        return False
    if cls is not None and cls not in el.classes:
        return False
    if cls_contains is not None and cls_contains not in el.attrs.get("class", ""):
        return False
    if href_contains is not None and href_contains not in el.attrs.get("href", ""):
        return False
    return True


# Description containers, by priority: (tag, class token, class substring).
DESCRIPTION_SELECTORS = (
    ("div", "product__description", None),
    ("div", "product-description", None),
    ("div", "product-single__description", None),
    ("div", "rte", None),
    ("div", "accordion__content", None),
    ("section", "product__description", None),
    ("div", None, "product-description"),
    ("div", None, "description"),
)


def page_description(markup, min_chars: int = 41) -> str | None:
    """Text of the first description element, by selector priority then
    document order, whose visible text has at least ``min_chars`` characters."""
    if not markup:
        return None
    tree = parse(markup)
    for tag, cls, contains in DESCRIPTION_SELECTORS:
        for idx, el in enumerate(tree.elements):
            if _matches(el, tag, cls, contains):
                text = element_text(tree, idx)
                if len(text) >= min_chars:
                    return text
    return None


def jsonld_description(markup) -> str | None:
    """First non-blank visible description of a JSON-LD script: a top-level
    object, or an object in a top-level list, in document order."""
    if not markup:
        return None
    tree = parse(markup)
    for idx, el in enumerate(tree.elements):
        if el.tag != "script" or el.attrs.get("type", "").strip().lower() != "application/ld+json":
            continue
        raw = "".join(t for t, _, _ in tree.texts[el.first_text:el.last_text]).strip()
        if not raw:
            continue
        try:
            data = json.loads(raw)
        except ValueError:
            continue
        candidates = [data] if isinstance(data, dict) else (
            [d for d in data if isinstance(d, dict)] if isinstance(data, list) else [])
        for obj in candidates:
            desc = obj.get("description")
            if desc:
                text = visible_text(desc)
                if text:
                    return text
    return None


# Product link containers, by priority: (ancestor class, element class).
# An entry with an ancestor class matches anchors inside such an element
# ('main' is a tag); an entry with an element class matches the element.
LINK_SELECTORS = (
    ("tag", "main"),
    ("ancestor", "product-item"),
    ("ancestor", "card-wrapper"),
    ("self", "grid-product__link"),
    ("ancestor", "product-card"),
    ("ancestor", "collection"),
    ("ancestor", "search-results"),
)


def product_hrefs(markup) -> list[str]:
    """Stripped hrefs containing '/products/' of the highest-priority
    selector that finds any, in document order; all such anchors when none
    does."""
    if not markup:
        return []
    tree = parse(markup)
    els = tree.elements

    def href(el):
        return (el.attrs.get("href") or "").strip()

    for how, name in LINK_SELECTORS:
        found = []
        for el in els:
            if "/products/" not in href(el):
                continue
            if how == "self":
                ok = name in el.classes
            elif how == "tag":
                ok = el.tag == "a" and any(els[a].tag == name for a in el.ancestors)
            else:
                ok = el.tag == "a" and any(name in els[a].classes for a in el.ancestors)
            if ok:
                found.append(href(el))
        if found:
            return found
    return [href(el) for el in els if el.tag == "a" and "href" in el.attrs
            and "/products/" in href(el)]


def anchor_hrefs(markup) -> list[str]:
    """Stripped href of every anchor, in document order."""
    if not markup:
        return []
    return [(el.attrs.get("href") or "").strip() for el in parse(markup).elements
            if el.tag == "a" and "href" in el.attrs]
