"""Parse possibly malformed HTML into a tree of block elements with text runs as leaves."""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"

# Block elements are either layout containers or prose. All other elements are treated as inline.
CONTAINER_TAGS = {
    "article",
    "aside",
    "center",
    "details",
    "dialog",
    "div",
    "fieldset",
    "footer",
}
CONTAINER_TAGS |= {"form", "header", "main", "menu", "nav", "section", "td"}
_PROSE_TAGS = {
    "address",
    "blockquote",
    "caption",
    "dd",
    "dl",
    "dt",
    "figcaption",
    "figure",
    "h1",
    "h2",
}
_PROSE_TAGS |= {
    "h3",
    "h4",
    "h5",
    "h6",
    "li",
    "ol",
    "p",
    "pre",
    "summary",
    "table",
    "th",
    "tr",
    "ul",
}
_BLOCK_TAGS = CONTAINER_TAGS | _PROSE_TAGS

_CONTENTLESS_TAGS = {
    "area",
    "base",
    "body",
    "col",
    "embed",
    "head",
    "html",
    "img",
    "input",
    "link",
}
_CONTENTLESS_TAGS |= {"meta", "param", "source", "track", "wbr"}
_SKIPPED_TAGS = {
    "audio",
    "button",
    "canvas",
    "iframe",
    "label",
    "noscript",
    "object",
    "script",
    "select",
}
_SKIPPED_TAGS |= {"style", "svg", "template", "textarea", "title", "video"}

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Boilerplate is identified by tag, or by a keyword in the class, id or role attribute.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent"
    r"|contentinfo|cookies?|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice"
    r"|pagination|popup|promo|related|replies|share|sidebar|social|sponsor[a-z]*|subscribe"
    r"|widget)(?![a-z])"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Deeper elements still split text runs and keep their text, but add no levels to the tree.
_MAX_DEPTH = 100


class Element:
    """A block element or a text run. Elements can match only if they have the same ``label``."""

    def __init__(
        self,
        tag: str,
        parent: "Element | None",
        name: str = "",
        is_boilerplate: bool = False,
    ):
        self.tag = tag
        self.name = name
        self.label = f"{tag} {name}"
        self.parent = parent
        self.furniture = is_boilerplate
        self.children: list[Element] = []
        self.text = ""
        self.link_chars = 0
        self.slot = None
        self.level = parent.level + 1 if parent else 0
        if parent:
            parent.children.append(self)

    def walk(self, with_furniture: bool = True) -> Iterator["Element"]:
        """Traverse this subtree in document order, skipping boilerplate unless ``with_furniture``."""
        stack = [self]
        while stack:
            element = stack.pop()
            if with_furniture or not element.furniture:
                yield element
                stack += reversed(element.children)

    def ancestry(self) -> Iterator["Element"]:
        element = self
        while element:
            yield element
            element = element.parent


def parse(html: str) -> Element:
    """Parse HTML into a tree, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    # Truncate numeric character references, as Python rejects integers with thousands of digits.
    # Eight digits are already outside the Unicode range.
    builder.feed(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html, flags=re.ASCII))
    builder.close()
    builder.end_run()
    _unmark_content_wrappers(builder.root)
    return builder.root


class _OpenElement(NamedTuple):
    tag: str
    block: Element
    unread: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Element("div", None)
        self.stack = [_OpenElement("", self.root, False, False)]
        self.open_tags = Counter()
        self.run = []
        self.link_chars = 0
        self.after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in ("br", "hr"):
            if tag == "hr" or self.after_break:
                self.end_run()
            self.run.append(" ")
            self.after_break = True
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, dict(attrs))
        elif tag not in _CONTENTLESS_TAGS:
            self._start_inline(tag, dict(attrs))

    def handle_endtag(self, tag):
        self._close(
            {tag}, set() if tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS else _BLOCK_TAGS
        )

    def handle_data(self, data):
        if not self.stack[-1].unread:
            self.run.append(data)
            self.link_chars += len(data.strip()) if self.stack[-1].linked else 0
            self.after_break &= data.isspace()

    def parse_marked_section(self, start, report=1):
        return self.parse_bogus_comment(start)

    def end_run(self):
        if text := " ".join("".join(self.run).split()):
            leaf = Element(TEXT_TAG, self.stack[-1].block)
            leaf.text, leaf.link_chars = text, min(self.link_chars, len(text))
        self.run, self.link_chars = [], 0

    def _start_inline(self, tag, attributes):
        if tag == "a":
            self._close({"a"}, _BLOCK_TAGS)
        parent = self.stack[-1]
        skip_text = parent.unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        skip_text = skip_text or (
            parent.block.tag in CONTAINER_TAGS and _has_boilerplate_name(attributes)
        )
        if skip_text or tag == "a":
            self._push(
                _OpenElement(
                    tag, parent.block, skip_text, parent.linked or "href" in attributes
                )
            )

    def _start_block(self, tag, attributes):
        self._close({"p"}, _BLOCK_TAGS | _SKIPPED_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        parent = self.stack[-1]
        if not parent.unread:
            self.end_run()
        names = (attributes.get("class") or attributes.get("id") or "").split()
        name = re.sub(r"\d+", "", names[0]) if names else ""
        is_header = "header" in (tag, name)
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS or is_header or _has_boilerplate_name(attributes)
        )
        if self.open_tags["article"] and (is_header or tag == "article"):
            # Inside an article, a header contains the headline and a nested article is a comment.
            is_boilerplate = not is_header
        block = parent.block
        if block.level < _MAX_DEPTH:
            block = Element(tag, block, name, is_boilerplate)
        self._push(
            _OpenElement(
                tag, block, parent.unread or _is_hidden(attributes), parent.linked
            )
        )

    def _push(self, entry):
        self.stack.append(entry)
        self.open_tags[entry.tag] += 1

    def _close(self, tags, boundary_tags):
        """Close the innermost open element in ``tags`` and its descendants.

        Do nothing if an element in ``boundary_tags`` is reached first.
        """
        if not any(self.open_tags[tag] for tag in tags):
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[depth].tag
            if tag in tags:
                if tag in _BLOCK_TAGS and not self.stack[depth - 1].unread:
                    self.end_run()
                while len(self.stack) > depth:
                    self.open_tags[self.stack.pop().tag] -= 1
            if tag in tags or tag in boundary_tags:
                return


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _has_boilerplate_name(attributes: dict) -> bool:
    names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    return bool(
        _BOILERPLATE_NAME_PATTERN.search(
            re.sub("(?<=[a-z])(?=[A-Z])", " ", names).lower()
        )
    )


def _unmark_content_wrappers(root: Element) -> None:
    """Clear the boilerplate flag on content wrappers, such as a form or a "has-sidebar" div.

    A content wrapper contains either ``<main>``, or the headline and most of the page's text.
    """
    elements = list(root.walk())
    page_chars = sum(len(element.text) for element in elements)
    for tag in ("main", "h1"):
        landmark = next((element for element in elements if element.tag == tag), None)
        for ancestor in landmark.ancestry() if landmark else ():
            if ancestor.furniture and ancestor.tag in (
                "div",
                "form",
                "section",
                "main",
                "article",
            ):
                has_most_text = (
                    2 * sum(len(node.text) for node in ancestor.walk()) > page_chars
                )
                ancestor.furniture = not (tag == "main" or has_most_text)
