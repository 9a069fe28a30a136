"""Lenient HTML parser that builds a tree of block elements from a page's tags and text."""

import html
import re
import string
import zlib
from collections import Counter

from tickloom.llm.wrappers import TEXT, Node
from tickloom.session import register_module_by_value

register_module_by_value(__name__)

# HTML tag groups: text structure, page boilerplate and layout containers.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FLOW_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption address hgroup summary caption".split()
)
BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog search".split())
_CONTAINER_TAGS = set(
    "div section article main center details fieldset table thead tbody tfoot tr td th".split()
)
_BLOCK_TAGS = FLOW_TAGS | BOILERPLATE_TAGS | _CONTAINER_TAGS
_CONTROL_TAGS = frozenset("button select svg canvas object audio video".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr html head body".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar header masthead banner footer
    contentinfo sidebar complementary widget related share sharing social ad ads advert adverts advertisement promo
    sponsor sponsored cookie cookies consent notice alert dialog modal popup newsletter subscribe signup login search
    comment comments replies""".split()
)
# As in browsers, deeper elements are flattened into their ancestor at this depth; their text is preserved.
_MAX_DEPTH = 64

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""([^<]+|<(?![a-z/!?]))
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\2\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?
    | <!(?=--).*?(?:-->|\Z)
    | <[^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style|hidden", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Names such as "has-sidebar" and "tag-social" describe an element's contents or topic rather than its role.
_QUALIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|category|tag|topic)[-_]\S*", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER_PATTERN = re.compile("(?<![A-Za-z0-9])[0-9]+|[0-9]{3,}")
_NUMERIC_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


def read_page(markup: str) -> Node:
    """Parse HTML into a wrapper tree matching only this page. Inline tags are stripped; each text run is one leaf."""
    builder = _HtmlTreeBuilder()
    for text, _, closing_slash, tag, attributes in _TOKEN_PATTERN.findall(markup):
        if text:
            builder.text(text)
        elif closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    return builder.finish()


class _HtmlTreeBuilder:
    def __init__(self) -> None:
        self._root = Node("body", "body", in_page=True)
        self._open: list[tuple[str, Node]] = [("body", self._root)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._blocks = self._muted_depth = 0
        self._in_link = False
        self._muted_by = ""

    def text(self, text: str) -> None:
        if not self._muted_depth:
            self._pieces.append(
                html.unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._link_chars += self._in_link * len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag in ("br", "hr"):
            self._flush()
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_by
        elif (
            tag not in _VOID_TAGS
            and not attributes.endswith("/")
            and (tag in _CONTROL_TAGS or self._read(tag, attributes)[1])
        ):
            self._muted_by, self._muted_depth = tag, 1
        elif tag == "a":
            self._in_link = True

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
            tag = (
                self._open[-1][0]
                if tag in HEADING_TAGS and self._open[-1][0] in HEADING_TAGS
                else tag
            )
            while self._open_tags[tag] and self._close() != tag:
                pass
        elif self._muted_depth:
            self._muted_depth -= tag == self._muted_by
        elif tag == "a":
            self._in_link = False

    def finish(self) -> Node:
        self._flush()
        while len(self._open) > 1:
            self._close()
        return self._root

    def _start_block(self, tag: str, attributes: str) -> None:
        self._flush()
        while (
            (current_tag := self._open[-1][0]) == "p"
            or current_tag in HEADING_TAGS
            or current_tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self._close()
        node = parent = self._open[-1][1]
        if len(self._open) < _MAX_DEPTH:
            label_suffix, is_boilerplate = self._read(tag, attributes)
            is_boilerplate = is_boilerplate or tag in BOILERPLATE_TAGS
            node = Node(
                tag,
                tag + label_suffix + "!" * is_boilerplate,
                furniture=is_boilerplate,
                in_page=True,
            )
            parent.children.append(node)
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _read(self, tag: str, attributes: str) -> tuple[str, bool]:
        """Call ``_classify_attributes`` with the attributes that are meaningful in the current context.

        Classes in code blocks and table headers are only styling, and a heading's id just repeats its text.
        """
        if not attributes or not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
            return "", False
        if tag in ("thead", "th") or self._open_tags["pre"] or self._open_tags["thead"]:
            return _classify_attributes(attributes, ("role",))
        if tag in HEADING_TAGS or self._open[-1][0] in HEADING_TAGS:
            return _classify_attributes(attributes, ("class", "role"))
        return _classify_attributes(attributes, ("class", "id", "role"))

    def _close(self) -> str:
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self._in_link, self._muted_depth = False, 0
        # Distinguish unnamed containers by the tag of their first child.
        if node.label == tag and tag not in FLOW_TAGS and node.children:
            node.label = f"{tag}>{node.children[0].tag}"
        return tag

    def _flush(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            leaf = Node(
                TEXT,
                TEXT,
                chars=len(text),
                link_chars=min(self._link_chars, len(text)),
                in_page=True,
            )
            leaf.constant, leaf.texts = zlib.crc32(text.encode()), [
                (self._blocks, text)
            ]
            self._open[-1][1].children.append(leaf)
            self._blocks += 1
        self._pieces, self._link_chars = [], 0


def _classify_attributes(
    attributes: str, name_attributes: tuple[str, ...]
) -> tuple[str, bool]:
    """Return an element's label suffix and whether the element is hidden or boilerplate.

    The suffix comes from the first name found in ``name_attributes``, with serial numbers removed.
    """
    values = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    values["id"] = values.get("id", "").rstrip(string.digits)
    names = _QUALIFIER_PATTERN.sub(
        "", " ".join(values.get(key, "") for key in name_attributes)
    )
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    is_boilerplate = not _BOILERPLATE_KEYWORDS.isdisjoint(
        word.lower() for word in _NAME_WORD_PATTERN.findall(names)
    )
    name = _SERIAL_NUMBER_PATTERN.sub("", "".join(names.split()[:1]))
    return name and f".{name}", bool(is_hidden or is_boilerplate)
