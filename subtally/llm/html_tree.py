"""Lenient HTML parser that retains only the structure needed for main text extraction."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

# Element categories, based on the HTML standard and common page layouts.
BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav object select svg
    template video""".split()
)
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
# Keywords in class names and ids that indicate boilerplate or main content.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising aside banner breadcrumb
    breadcrumbs comment comments consent cookie cookies copyright disqus foot footer gdpr header
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# These patterns avoid backtracking, so malformed HTML does not slow down parsing.
MARKUP_RE = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<!(?=--).*?(?:--!?>|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
RAW_TEXT_END_RE_BY_TAG = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
MODIFIER_CLASS_RE = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*+")
NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
OVERLONG_CHAR_REF_RE = re.compile(r"&#\d{100,};?")


class Element:
    """A block or inline boilerplate element. ``name`` holds its classes, falling back to its id."""

    __slots__ = (
        "parent",
        "tag",
        "name",
        "is_clutter",
        "may_wrap_page",
        "sounds_like_text",
    )

    def __init__(
        self, parent: int, tag: str, attributes: str = "", in_article: bool = False
    ):
        self.parent, self.tag, self.name = parent, tag, ""
        exempt_names = {"header"} if in_article else ()
        self.is_clutter = tag in BOILERPLATE_TAGS and tag not in exempt_names
        self.may_wrap_page = tag == "form"
        self.sounds_like_text = False
        if not attributes:
            return
        attr_map = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_RE.findall(attributes)
        }
        classes = MODIFIER_CLASS_RE.sub("", attr_map.get("class", "")).split()
        self.name = ".".join(classes) or attr_map.get("id", "")
        if (
            "hidden" in attr_map
            or attr_map.get("aria-hidden") == "true"
            or attr_map.get("role") in BOILERPLATE_ROLES
            or HIDDEN_STYLE_RE.search(attr_map.get("style", ""))
        ):
            self.is_clutter = True
        elif not self.is_clutter:
            # Ignore heading ids, which are generated from the heading text.
            names = " ".join(
                [*classes, "" if is_heading(tag) else attr_map.get("id", "")]
            )
            tokens = set(map(str.lower, NAME_TOKEN_RE.findall(names))).difference(
                exempt_names
            )
            self.is_clutter = self.may_wrap_page = bool(tokens & BOILERPLATE_KEYWORDS)
            self.sounds_like_text = bool(tokens & CONTENT_KEYWORDS)


class TextRun(NamedTuple):
    """Text between two tags. Runs with the same ``block`` form one line."""

    element: int
    block: int
    text: str
    is_link: bool


def is_heading(tag: str) -> bool:
    return tag in ("h1", "h2", "h3", "h4", "h5", "h6")


def parse_html(source: str) -> tuple[list[Element], list[TextRun]]:
    """Parse a page into elements (body first, parents before children) and decoded text runs.

    Unclosed elements are closed with their parent, and unmatched end tags are ignored.
    """
    elements = [Element(-1, "body")]
    runs = []
    block_id = 0
    # One entry per open tag: (tag, element index, depth of the innermost open block).
    stack = [("body", 0, 0)]
    depths_by_tag = defaultdict(list)

    def pop_to_depth(depth: int) -> None:
        while len(stack) > depth:
            depths_by_tag[stack.pop()[0]].pop()

    for text, is_end_tag, tag, attributes in _tokenize(source):
        if text:
            runs.append(
                TextRun(
                    stack[-1][1],
                    block_id,
                    _decode_entities(text),
                    bool(depths_by_tag["a"]),
                )
            )
        is_block = tag in BLOCK_TAGS
        block_id += is_block
        if is_end_tag:
            if depths_by_tag[tag] and (
                is_block
                or tag in BOILERPLATE_TAGS
                or depths_by_tag[tag][-1] > stack[-1][2]
            ):
                pop_to_depth(depths_by_tag[tag][-1])
        elif tag not in VOID_TAGS and (is_block or not attributes.endswith("/")):
            while is_block and stack[stack[-1][2]][0] in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                pop_to_depth(stack[-1][2])
            _, element_idx, block_depth = stack[-1]
            element = Element(
                element_idx, tag, attributes, bool(depths_by_tag["article"])
            )
            if is_block or element.is_clutter:
                element_idx = len(elements)
                elements.append(element)
            depths_by_tag[tag].append(len(stack))
            stack.append((tag, element_idx, len(stack) if is_block else block_depth))
    return elements, runs


def _tokenize(source: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments and end of input yield unnamed end tags."""
    pos = 0
    while match := MARKUP_RE.search(source, pos):
        slash, tag, attributes = match.groups("")
        text = source[pos : match.start()]
        tag = tag.lower()
        pos = match.end()
        if tag in RAW_TEXT_END_RE_BY_TAG and not slash and not attributes.endswith("/"):
            tag, pos = "", RAW_TEXT_END_RE_BY_TAG[tag].search(source, pos).start()
        yield text, bool(slash) or not tag, tag, attributes
    yield source[pos:], True, "", ""


def _decode_entities(text: str) -> str:
    return html.unescape(OVERLONG_CHAR_REF_RE.sub("�", text)) if "&" in text else text
