"""HTML parser that locates element boundaries. Spark has no HTML parser, and regexes cannot handle nesting.

It matches browser behaviour for case, quoting, character references, comments, scripts, templates and optional
tags. A misnested end tag simply closes everything opened since its start tag.

Pages from one site repeat the same tags in the same contexts, so no per-page tree is built. The state transition
for a tag and a given stack of open elements is computed once and cached, then costs one dictionary lookup.
"""

import html
import re
from collections.abc import Callable
from itertools import accumulate
from operator import getitem

from orderloom.functions.shipping import register_pickle_by_value
from orderloom.functions.text import WHITE_SPACE

register_pickle_by_value(__name__)

# Groups of element names from the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
    "xmp",
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_TABLE_SECTIONS = set("caption colgroup tbody tfoot thead".split())
_BLOCK_TAGS = _HEADINGS | set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_CONTAINER_TAGS = (_BLOCK_TAGS - {"address", "div", "p"}) | {
    "button",
    "caption",
    "object",
    "select",
    "td",
    "th",
}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, ({"p"}, _CONTAINER_TAGS | {"div"})),
    **{name: ({name}, _CONTAINER_TAGS) for name in ("a", "button", "option")},
    "body": ({"head"}, set()),
    "li": ({"li", "p"}, _CONTAINER_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt", "p"}, _CONTAINER_TAGS)),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table", "tr"})),
    "tr": ({"td", "th", "tr"}, {"table"}),
    **dict.fromkeys(_TABLE_SECTIONS, (_TABLE_SECTIONS | {"td", "th", "tr"}, {"table"})),
}

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_RAW_TEXT_ELEMENT = "|".join(
    rf"{name}(?=[\s/>]){_ATTRIBUTES}[^<]*+(?:<(?!/{name}[\s/>])[^<]*+)*+"
    for name in _RAW_TEXT_TAGS
)
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"
_TOKEN = re.compile(
    rf"(<(?:/[^>]*+>?|{_RAW_TEXT_ELEMENT}|[a-z]{_ATTRIBUTES}>?|{_COMMENT}))", _FLAGS
)
_SELF_CLOSING_TAG = re.compile(
    rf"<(?:{'|'.join(_RAW_TEXT_TAGS)})(?=[\s/]){_ATTRIBUTES}(?<=/)>", _FLAGS
)
_TOKEN_IN_SVG = re.compile(f"{_SELF_CLOSING_TAG.pattern}|{_TOKEN.pattern}", _FLAGS)
_HEAD = re.compile(
    rf"(?:[\s\N{{BYTE ORDER MARK}}]++|<(?!iframe|noembed|textarea|xmp)"
    rf"(?:/[^>]*+>|(?:base|head|html|link|meta)(?=[\s/>]){_ATTRIBUTES}>|{_RAW_TEXT_ELEMENT}|{_COMMENT}))*+"
    r"(?=(?P<body_tag><body[\s/>])?)",
    _FLAGS,
)
_TEMPLATE_TAG = re.compile(r"<(/?)template[\s/>]", _FLAGS)
_TAG = re.compile(rf"<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>(.*)", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _FLAGS
)
_ENTITY_IN_ATTRIBUTE = re.compile(r"&(?:#\w++;?|[a-z0-9]++(?:;|(?!=)))", _FLAGS)
_OVERLONG_ENTITY = re.compile(r"&#0*(\d{1,8})\d*", _FLAGS)


def _decode_entities(text: str) -> str:
    # Truncate to eight digits: that is already outside Unicode, and thousands would exceed Python's int parsing limit.
    return html.unescape(_OVERLONG_ENTITY.sub(r"&#\1", text) if "&#" in text else text)


def _ensure_body_tag(source: str) -> str:
    """Insert a missing body tag into ``source`` where a browser would imply one."""
    head = _HEAD.match(source)
    while _TEMPLATE_TAG.match(source, head.end()):
        depth = 0
        for token in _TOKEN.finditer(source, head.end()):
            if (tag := _TEMPLATE_TAG.match(token[0])) and not (
                depth := depth + (-1 if tag[1] else 1)
            ):
                break
        head = _HEAD.match(source, token.end())
    return (
        source
        if head["body_tag"]
        else f"{source[: head.end()]}<body>{source[head.end() :]}"
    )


class Element:
    """A start tag within a stack of open elements. ``selectors`` is the subset of ``wanted`` that it matches."""

    def __init__(
        self,
        name: str,
        attributes: dict[str, str],
        parent: "Element | None",
        all_selectors: list[Callable],
    ):
        self.name = name
        self.attributes = attributes
        self.parent = parent
        self.wanted = all_selectors
        self.depth = parent.depth + 1 if parent else 0
        style = "".join(attributes.get("style", "").lower().split())
        is_hidden = (
            "hidden" in attributes
            or "display:none" in style
            or "visibility:hidden" in style
        )
        self.hidden = is_hidden or (parent is not None and parent.hidden)
        self.in_svg = name == "svg" or (
            parent is not None and parent.in_svg and parent.name != "foreignobject"
        )
        in_template = parent is not None and parent.is_inert
        self.is_inert = in_template or name == "template"
        self.selectors = [
            selector for selector in all_selectors if not in_template and selector(self)
        ]
        self.steps: dict[str, Step] = {}
        self._closed_by: dict[str, Element | None] = {}

    def after_closing(
        self, tag: str, tags_to_close: set[str], boundary_tags: set[str]
    ) -> "Element":
        """Return the innermost open element after ``tag`` closes ``tags_to_close``, searching up to ``boundary_tags``.

        Each visited element caches the outermost closed element, so ancestors are traversed only once per tag.
        """
        visited, element = [], self
        while element and tag not in element._closed_by:
            visited.append(element)
            element = (
                None
                if element.name in boundary_tags or element.name == "template"
                else element.parent
            )
        closed = element and element._closed_by[tag]
        for element in reversed(visited):
            closed = element._closed_by[tag] = closed or (
                element if element.name in tags_to_close else None
            )
        return closed.parent if closed else self

    def step(self, token: str) -> "Step":
        """Return the memoized transition for ``token`` when this is the innermost open element."""
        if token not in self.steps:
            self.steps[token] = self._work_out(token)
        return self.steps[token]

    def _work_out(self, token: str) -> "Step":
        if not (tag := _TAG.match(token)):
            return Step(self)
        is_end_tag = tag[1]
        name = tag[2].lower()
        raw_attributes = tag[3]
        own_text = tag[4]
        if name in ("html", "head", "body") and (
            is_end_tag or self.name not in ("", "html", "head")
        ):
            return Step(self)
        if is_end_tag:
            tags_to_close = _HEADINGS if name in _HEADINGS else {name}
            return Step(
                self.after_closing(
                    f"/{name}",
                    tags_to_close,
                    tags_to_close if name == "template" else tags_to_close | {"table"},
                )
            )
        if (
            name in _IMPLIED_END_TAGS
            and (parent := self.after_closing(name, *_IMPLIED_END_TAGS[name]))
            is not self
        ):
            return parent.step(token)
        if name in _HEADINGS and self.name in _HEADINGS:
            return self.parent.step(token)

        attributes: dict[str, str] = {}
        for attribute, *value_groups in _ATTRIBUTE.findall(raw_attributes):
            value = _ENTITY_IN_ATTRIBUTE.sub(
                lambda entity: _decode_entities(entity[0]), "".join(value_groups)
            )
            attributes.setdefault(attribute.lower(), value)
        element = Element(name, attributes, self, self.wanted)
        is_empty = name in _VOID_TAGS or (token.endswith("/>") and element.in_svg)
        own_text = (
            _decode_entities(own_text) if name in ("textarea", "title") else own_text
        )
        return Step(self if is_empty else element, element, own_text)


class Step(dict):
    """A parser transition: the element a token ``opened``, if any, and the number of elements it ``kept`` open.

    Also acts as a lazily populated mapping from the next token to the next step.
    """

    __slots__ = ("inside", "opened", "own_text", "kept", "selectors")

    def __init__(
        self,
        current_element: Element,
        opened: Element | None = None,
        own_text: str = "",
    ):
        self.inside = current_element
        self.opened = opened
        self.own_text = own_text
        self.kept = opened.depth - 1 if opened else current_element.depth
        self.selectors = opened.selectors if opened else ()

    def __missing__(self, token: str) -> "Step":
        return self.setdefault(token, self.inside.step(token))


def create_initial_step(selectors: list[Callable[[Element], bool]]) -> Step:
    """Create the initial parser state for matching ``selectors``. Pages that reuse it share its transition cache."""
    return Step(Element("", {}, None, selectors))


def clear_step_cache(start: Step) -> None:
    """Clear the steps cached from ``start``. They form reference cycles, so would otherwise live until a full GC."""
    stack = [start]
    while stack:
        step = stack.pop()
        stack += step.inside.steps.values()
        for cache in (step, step.inside.steps, step.inside._closed_by):
            cache.clear()


def _tokenize(source: str, start: Step) -> list[str]:
    """Split ``source`` into alternating text segments and tokens."""
    if not _SELF_CLOSING_TAG.search(source):
        return _TOKEN.split(source)
    # Tags such as <title/> are self-closing only inside SVG, so each split depends on the parser state.
    parts, offset, step = [], 0, start
    while token := (_TOKEN_IN_SVG if step.inside.in_svg else _TOKEN).search(
        source, offset
    ):
        parts += source[offset : token.start()], token[0]
        offset, step = token.end(), step[token[0]]
    return [*parts, source[offset:]]


class Page:
    """A page parsed into ``steps``, each with the text that follows it. Elements are identified by step index."""

    def __init__(self, source: str, start: Step):
        parts = _tokenize(_ensure_body_tag(source), start)
        self.steps: list[Step] = list(accumulate(parts[1::2], getitem, initial=start))
        self.texts = [
            (
                ""
                if step.inside.is_inert
                else _decode_entities(text) if "&" in text else text or step.own_text
            )
            for text, step in zip(parts[::2], self.steps)
        ]
        self.places: dict[Callable, list[int]] = {
            selector: [] for selector in start.inside.wanted
        }
        for index, step in enumerate(self.steps):
            if step.selectors:
                for selector in step.selectors:
                    self.places[selector].append(index)
        self._ends: dict[int, int] = {}

    def end(self, index: int) -> int:
        """Return the closing step's index for the element at ``index``, or ``index`` if it is void or self-closing.

        End indices of descendants are cached during the scan, and already cached subtrees are skipped.
        """
        steps, end_indices = self.steps, self._ends
        if steps[index].inside is not steps[index].opened:
            return index
        open_stack, cursor = [index], index + 1
        while index not in end_indices:
            if cursor == len(steps) or steps[cursor].kept <= steps[open_stack[-1]].kept:
                end_indices[open_stack.pop()] = cursor
            elif cursor in end_indices:
                cursor = end_indices[cursor]
            else:
                if steps[cursor].inside is steps[cursor].opened:
                    open_stack.append(cursor)
                cursor += 1
        return end_indices[index]

    def text(self, index: int) -> str:
        """Return the concatenated, trimmed text content of the element at ``index``."""
        return "".join(self.texts[index : self.end(index)]).strip(WHITE_SPACE)

    def next_sibling(self, index: int) -> int | None:
        for cursor in range(max(self.end(index), index + 1), len(self.steps)):
            if self.steps[cursor].kept < self.steps[index].kept:
                break
            if self.steps[cursor].opened:
                return cursor
        return None

    def saying(self, target_text: str) -> list[int]:
        """Return the indices of the innermost elements whose text equals ``target_text``."""
        matches = []
        for text_index, text in enumerate(self.texts):
            if target_text[0] in text and target_text.startswith(
                text.strip(WHITE_SPACE)
            ):
                # A matching element must open before this text, with only whitespace in between.
                for index in range(text_index, 0, -1):
                    if self.steps[index].opened and self.text(index) == target_text:
                        matches.append(index)
                        break
                    if self.texts[index - 1].strip(WHITE_SPACE):
                        break
        return matches
