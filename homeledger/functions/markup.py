"""Parse an HTML page into a flat list of elements within a Spark task.

Spark's XPath functions reject typical HTML, so this is the only step that requires Python. The parser recovers
from malformed markup as browsers do, handling unclosed, unmatched and misnested tags, any case or quoting style,
and truncated input. It does not reopen inline tags after their block closes or foster-parent misplaced table content.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from html.entities import html5

# Tag categories from the HTML standard.
_ROOT_TAGS = ("html", "body")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_SCOPE_TAGS = frozenset("button caption object table td th".split())
_STRUCTURAL_TAGS = _BLOCK_TAGS | _SCOPE_TAGS
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_TABLE_PARTS = frozenset("caption col colgroup tbody td tfoot th thead tr".split())
_ROW_GROUPS = ("tbody", "tfoot", "thead")
# Ancestors allowed between each table part and its table, with the default parent first.
_TABLE_PARENTS = {
    "col": ("colgroup",),
    "tr": _ROW_GROUPS,
    **dict.fromkeys(("td", "th"), ("tr", *_ROW_GROUPS)),
}
_FOREIGN_TAGS = ("svg", "math")
_FOREIGN_BREAKOUT_TAGS = _HEADING_TAGS | frozenset(
    "b blockquote br div em hr i img li ol p small span strong table ul".split()
)

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_LIST_ITEM_BOUNDARIES = _STRUCTURAL_TAGS - {"address", "div", "p"}
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_ITEM_BOUNDARIES),
    "button": ({"button"}, _SCOPE_TAGS),
    "option": ({"option"}, _STRUCTURAL_TAGS),
    "table": ({"table"}, {"caption", "td", "th"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_ITEM_BOUNDARIES)),
}

# Scope boundaries for each end tag. Inline end tags not listed here default to _STRUCTURAL_TAGS.
_END_TAG_BOUNDARIES = {
    **dict.fromkeys(_STRUCTURAL_TAGS | _FORMATTING_TAGS, _SCOPE_TAGS - {"button"}),
    **dict.fromkeys(_TABLE_PARTS | {"table"}, {"table"}),
    "li": _SCOPE_TAGS | {"ol", "ul"},
    "p": _SCOPE_TAGS,
}
# Per the HTML standard, a formatting element stays open past its end tag if it has at least this many open blocks.
_BLOCK_NESTING_LIMIT = 8

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE
_TOKEN = re.compile(
    rf"""<(?:
        (/?) ([a-z][^\s/>]*+) ({_ATTRIBUTES}) (>?)              # a tag, perhaps cut off
      | !--(?:-?>|.*?(?:--!?>|\Z)) | [!?/][^>]*+>?              # a comment or doctype
    ) ((?:[^<]++|<(?![a-z!?/]))*+)                              # the text that follows""",
    _FLAGS,
)

# Raw text tags contain no child elements or visible text. Inside an HTML comment in a script, a nested
# <script> consumes the next end tag.
_INNER_SCRIPT = (
    r"<script[\s/>] (?:[^<-]++ | (?!-->|</script[\s/>]).)*+ (?:</script[\s/>])?"
)
_SCRIPT_COMMENT = rf"<!(?=--) (?:[^<-]++ | {_INNER_SCRIPT} | (?!-->|</script[\s/>]).)*+"
_RAW_TEXT_PATTERNS = {
    tag: re.compile(
        rf"(?:[^<]++ | {_SCRIPT_COMMENT + '|' if tag == 'script' else ''} <(?!/{tag}[\s/>]))*+",
        _FLAGS,
    )
    for tag in "iframe noembed noframes noscript script style textarea title xmp".split()
}
# In SVG and MathML, raw text also ends at </svg> or </math>.
_FOREIGN_RAW_TEXT_PATTERNS = {
    tag: re.compile(rf"(?:[^<]++ | <(?!/(?:{tag}|svg|math)[\s/>]))*+", _FLAGS)
    for tag in _RAW_TEXT_PATTERNS
}

_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(?:#[0-9A-Za-z]+;?|([0-9A-Za-z]++(?:;|(?!=))))")
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


def decode(text: str) -> str:
    """Decode character references, truncating decimal ones to eight digits (already outside the Unicode range)."""
    if "&" not in text:
        return text
    return unescape(
        _LONG_REFERENCE.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )


class Element:
    """An HTML element with the index ranges of its descendants and text nodes in the page's flat lists."""

    __slots__ = ("tag", "source", "parent", "start", "end", "text_start", "text_end")

    def __init__(
        self,
        tag: str,
        source: str,
        parent: "Element | None",
        start: int,
        text_start: int,
    ):
        self.tag = tag
        self.source = source
        self.parent = parent
        self.start, self.text_start = start, text_start
        self.end = self.text_end = None

    def attribute(self, name: str) -> str | None:
        for attr_name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            self.source
        ):
            if attr_name.lower() == name:
                value = double_quoted or single_quoted or unquoted
                return (
                    _ENTITY.sub(_decode_attribute_entity, value)
                    if "&" in value
                    else value
                )
        return None

    def may_hold(self, text: str) -> bool:
        """Return False if no attribute can contain ``text``. This pre-check avoids most attribute parsing."""
        return text in self.source or "&" in self.source


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode only numeric references and complete entity names, so URLs like ``?a=1&region=2`` stay intact."""
    return decode(entity[0]) if entity[1] is None or entity[1] in html5 else entity[0]


class Page:
    """A parsed page with its elements and text nodes in document order. Comments become empty text nodes."""

    def __init__(self, html: str):
        self.root = Element("", "", None, 0, 0)
        self._elements = [
            Element(tag, "", self.root, start, 0)
            for start, tag in enumerate(_ROOT_TAGS, 1)
        ]
        self._texts, self._open = texts, open_elements = [], [self.root]
        # Index each tag's positions in the open-element stack to avoid linear scans.
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._ended_forms: list[int] = []
        self._copies: dict[Element, list[Element]] = {}
        html = html.replace("\r\n", "\n").replace("\r", "\n")
        in_text, position, template_depth = False, 0, 0
        while token := _TOKEN.search(html, position):
            slash, tag, source, closing_bracket, text = token.groups("")
            tag, position = tag.lower(), token.end()
            if not closing_bracket:
                texts.append("")
            elif not slash and tag in _RAW_TEXT_PATTERNS:
                texts.append("")
                if not (self._is_foreign() and source.endswith("/")):
                    patterns = (
                        _FOREIGN_RAW_TEXT_PATTERNS
                        if self._is_foreign()
                        else _RAW_TEXT_PATTERNS
                    )
                    text, position = (
                        "",
                        patterns[tag].match(html, position - len(text)).end(),
                    )
            elif tag == "template" and (
                template_depth or not slash and not self._is_foreign()
            ):
                texts.append("")
                template_depth += -1 if slash else 1
            elif template_depth:
                continue
            elif slash and tag == open_elements[-1].tag:
                self._close_innermost()
            elif (
                not (self._end(tag) if slash else self._start(tag, source)) and in_text
            ):
                text = texts.pop() + text
            if in_text := text != "" and not template_depth:
                texts.append(text)

    def inside(self, element: Element) -> list[Element]:
        nodes = self._elements[element.start : element.end]
        if not self._copies:
            return nodes
        return [
            node
            for outer in [element, *nodes]
            for node in [outer, *reversed(self._copies.get(outer, ()))]
        ][1:]

    def texts(self, element: Element) -> list[str]:
        return [
            decode(text) for text in self._texts[element.text_start : element.text_end]
        ]

    def text_before(self, element: Element) -> str:
        """Return the nearest non-blank text before the element, which is its label if it has one."""
        texts = (
            decode(self._texts[index]).strip()
            for index in reversed(range(element.text_start))
        )
        return next(filter(None, texts), "")

    def _start(self, tag: str, source: str) -> bool:
        """Handle a start tag. Return False if it is ignored, e.g. a cell outside a table or a nested form."""
        while tag in _FOREIGN_BREAKOUT_TAGS and self._is_foreign():
            self._close(_FOREIGN_TAGS, ())
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            if tag == "form" and self._depths[tag][-1]:
                return False
            if self._depths["p"][-1]:
                self._close(("p",), _STRUCTURAL_TAGS)
            if tag in _HEADING_TAGS and self._open[-1].tag in _HEADING_TAGS:
                self._close(_HEADING_TAGS, ())
        elif tag == "a":
            self._end_formatting(tag)
        elif tag == "image" and not self._is_foreign():
            tag = "img"
        elif tag in _ROOT_TAGS:
            root_element = self._elements[_ROOT_TAGS.index(tag)]
            root_element.source = root_element.source or source
            return False
        elif tag == "head" or tag in _TABLE_PARTS and not self._prepare_table_for(tag):
            return False
        element = Element(
            tag, source, self._open[-1], len(self._elements) + 1, len(self._texts)
        )
        self._elements.append(element)
        if (
            tag in _VOID_TAGS
            or source.endswith("/")
            and (tag in _FOREIGN_TAGS or self._is_foreign())
        ):
            element.end, element.text_end = element.start, element.text_start
        else:
            self._depths[tag].append(len(self._open))
            self._open.append(element)
        return True

    def _prepare_table_for(self, part_tag: str) -> bool:
        """Unwind the stack to the table part's parent, inserting any omitted parents. Return False outside a table."""
        parents = _TABLE_PARENTS.get(part_tag, ())
        depth = max(self._depths[tag][-1] for tag in (*parents, "table"))
        while len(self._open) - 1 > depth > 0:
            self._close_innermost()
        if (
            depth
            and parents
            and self._open[-1].tag
            not in (_ROW_GROUPS if part_tag == "tr" else parents[:1])
        ):
            self._start(parents[0], "")
        return depth > 0

    def _is_foreign(self) -> bool:
        """Return whether the parser is in SVG or MathML content, where ``/>`` closes an element."""
        depths = self._depths
        has_foreign_tags = "svg" in depths or "math" in depths
        return (
            has_foreign_tags
            and max(depths["svg"][-1], depths["math"][-1]) > depths["foreignobject"][-1]
        )

    def _end(self, tag: str) -> bool:
        """Handle an end tag and return whether it took effect. An ignored end tag does not split a text node."""
        if tag in _FORMATTING_TAGS:
            return self._end_formatting(tag)
        if tag == "form":
            return self._end_form()
        tags = _HEADING_TAGS if tag in _HEADING_TAGS else (tag,)
        return self._close(
            tags, _END_TAG_BOUNDARIES.get(tag, _STRUCTURAL_TAGS)
        ) or tag in ("p", "br")

    def _end_formatting(self, tag: str) -> bool:
        """Close a formatting element, reparenting its open blocks and cloning it around their existing content."""
        depth = self._depths[tag][-1] and self._reach((tag,), _END_TAG_BOUNDARIES[tag])
        if not depth:
            return False
        block_count = sum(
            d > depth
            for name in _STRUCTURAL_TAGS
            for d in self._depths[name][-_BLOCK_NESTING_LIMIT:]
        )
        source = self._open[depth].source
        blocks = []
        end_offsets = (len(self._elements), len(self._texts))
        while len(self._open) > depth and block_count < _BLOCK_NESTING_LIMIT:
            element = self._open[-1]
            self._close_innermost()
            element.end, element.text_end = end_offsets
            if element.tag in _STRUCTURAL_TAGS:
                clone = Element(tag, source, element, element.start, element.text_start)
                clone.end, clone.text_end = end_offsets
                self._copies.setdefault(element, []).append(clone)
                blocks.append(element)
                end_offsets = element.start - 1, element.text_start
        for block in reversed(blocks):
            block.parent, block.end, block.text_end = self._open[-1], None, None
            self._depths[block.tag].append(len(self._open))
            self._open.append(block)
        return True

    def _end_form(self) -> bool:
        """Mark the form as ended, but defer closing it until its open descendants are closed."""
        depth = self._reach(("form",), _END_TAG_BOUNDARIES["form"])
        initial_stack_size = len(self._open)
        if not depth:
            return False
        self._ended_forms.append(self._depths["form"].pop())
        while len(self._open) > depth and self._open[-1].tag in ("dd", "dt", "li", "p"):
            self._close_innermost()
        return len(self._open) < initial_stack_size

    def _reach(self, tags: Iterable[str], boundaries: Iterable[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if absent or beyond a scope boundary."""
        depths = self._depths
        depth = max([depths[tag][-1] for tag in tags])
        return (
            0
            if 0 < depth < len(self._open) - 1
            and any(depths[name][-1] > depth for name in boundaries)
            else depth
        )

    def _close(self, tags: Iterable[str], boundaries: Iterable[str]) -> bool:
        """Close the in-scope element found by ``_reach``, along with its open descendants."""
        depth = self._reach(tags, boundaries)
        while len(self._open) > depth > 0:
            self._close_innermost()
        return depth > 0

    def _close_innermost(self) -> None:
        element = self._open.pop()
        self._depths[element.tag].pop()
        element.end, element.text_end = len(self._elements), len(self._texts)
        if self._ended_forms and self._ended_forms[-1] == len(self._open) - 1:
            self._depths["form"].append(self._ended_forms.pop())
            self._close_innermost()
