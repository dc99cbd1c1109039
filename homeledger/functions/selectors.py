"""Composable selectors for locating HTML elements and extracting their values."""

import re
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

from homeledger.functions.markup import Element, Page, decode
from homeledger.functions.text import WHITE_SPACE

Test = Callable[[Page, Element], bool]
Step = Callable[[Page, Element], list[Element]]
Reader = Callable[[Page, Element], str | None]

ANY_TAG = None


def has_class(name: str) -> Test:
    return (
        lambda page, element: element.may_hold(name)
        and name in (element.attribute("class") or "").split()
    )


def lacks_class(name: str) -> Test:
    predicate = has_class(name)
    return lambda page, element: not predicate(page, element)


def class_matches(pattern: str) -> Test:
    search = re.compile(pattern).search
    return lambda page, element: bool(
        search(decode(element.source)) and search(element.attribute("class") or "")
    )


def has(name: str, value: str) -> Test:
    return (
        lambda page, element: element.may_hold(value)
        and element.attribute(name) == value
    )


def contains_text(word: str) -> Test:
    return lambda page, element: word in packed_text(page, element).lower()


def is_label(pattern: str) -> Test:
    """Match elements whose only content is a single text node containing ``pattern`` (case-insensitive)."""
    search = re.compile(pattern, re.IGNORECASE | re.DOTALL).search

    def predicate(page: Page, element: Element) -> bool:
        texts = page.texts(element)
        return (
            len(texts) == 1
            and bool(search(texts[0]))
            and all(map(page.texts, page.inside(element)))
        )

    return predicate


def _matches(
    page: Page, scope: Element, tag: str | None, predicate: Test | None
) -> Iterator[Element]:
    nodes = (
        page.inside(scope)
        if tag is ANY_TAG
        else [element for element in page.inside(scope) if element.tag == tag]
    )
    return (
        iter(nodes)
        if predicate is None
        else (element for element in nodes if predicate(page, element))
    )


def every(tag: str | None, predicate: Test | None = None) -> Step:
    """Select all matching descendants of the current element."""
    return lambda page, scope: list(_matches(page, scope, tag, predicate))


def first(tag: str | None, predicate: Test | None = None, skip: int = 0) -> Step:
    """Select the first matching descendant of the current element after skipping ``skip`` matches."""
    return lambda page, scope: list(
        islice(_matches(page, scope, tag, predicate), skip, skip + 1)
    )


def closest_ancestor(tag: str, predicate: Test | None = None) -> Step:
    """Select the nearest matching ancestor of the current element."""

    def step(page: Page, scope: Element) -> list[Element]:
        while scope := scope.parent:
            if scope.tag == tag and (predicate is None or predicate(page, scope)):
                return [scope]
        return []

    return step


def with_fallback(primary: Step, fallback: Step) -> Step:
    return lambda page, scope: primary(page, scope) or fallback(page, scope)


def whole_text(page: Page, element: Element) -> str:
    """Return the element's full text, stripping only leading and trailing whitespace."""
    return "".join(page.texts(element)).strip(WHITE_SPACE)


def packed_text(page: Page, element: Element) -> str:
    """Strip each text node and join the results without a separator."""
    return "".join([text.strip(WHITE_SPACE) for text in page.texts(element)])


def spaced_text(page: Page, element: Element) -> str:
    """Strip each text node and join the non-empty results with single spaces."""
    return " ".join(
        filter(None, [text.strip(WHITE_SPACE) for text in page.texts(element)])
    )


def attribute(name: str) -> Reader:
    return lambda page, element: element.attribute(name)


class Field(NamedTuple):
    """A selector path from the page root, plus a reader that extracts a value from each matched element."""

    path: list[Step]
    read: Reader = whole_text

    def elements(self, page: Page) -> list[Element]:
        matches = [page.root]
        for step in self.path:
            matches = [element for scope in matches for element in step(page, scope)]
        return matches

    def values(self, page: Page) -> list[str]:
        values = (self.read(page, element) for element in self.elements(page))
        return [value for value in values if value is not None]
