"""Parse HTML into lines of visible text, one per block element, each with flags derived from its markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Bit flags for a line: boilerplate (FURNITURE), in the main region, in an article, a paragraph or similar element,
# or made up of links. Hidden text produces no line. Text in a form is boilerplate, unless the form wraps the whole
# page and the text is inside that page's article.
FURNITURE, MAIN, ARTICLE, PROSE, LINK, _HIDDEN, _IN_FORM = (
    1 << bit for bit in range(7)
)

# HTML elements, grouped by display type and purpose.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SENTENCE_TAGS = HEADING_TAGS | {"p"}
ITEM_TAGS = frozenset("li dt dd td th".split())
PROSE_TAGS = (
    SENTENCE_TAGS
    | ITEM_TAGS
    | frozenset("article blockquote caption figcaption pre".split())
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
LAYOUT_TAGS = frozenset(
    "address body center details div dl figure hr main ol section summary table tr ul".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | LAYOUT_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
HIDDEN_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Keywords in class, id and role attributes that indicate ads and other boilerplate.
AD_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
BOILERPLATE_KEYWORDS = AD_KEYWORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup related share sidebar social "
    "subscribe widget".split()
)
# A name containing one of these words, such as "has-sidebar", describes the layout rather than the element.
QUALIFIERS = frozenset("has no with without".split())
# Classes that identify a blog post, and prefixes of classes that only name its topics, such as "tag-cookies".
POST_CLASSES = frozenset("hentry post".split())
TOPIC_PREFIXES = ("category-", "tag-")

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    "class|id|role|hidden|style|itemprop", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)"
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """The whitespace-normalised text of one block and its bitmask of flags."""

    text: str
    marks: int


class _Element(NamedTuple):
    """An open element's tag, the flags for its text, and the stack index of the block containing that text."""

    tag: str
    marks: int
    block: int


def _tokenize_html(page: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield each text segment with the following tag and its attributes, which are ``None`` for an end tag."""
    pos = 0
    while match := _MARKUP_PATTERN.search(page, pos):
        text = page[pos : match.start()]
        tag = (match["tag"] or "").lower()
        pos = match.end()
        if (
            tag in RAW_TEXT_TAGS
            and not match["end"]
            and not match["attributes"].endswith("/")
        ):
            end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                page, pos
            )
            pos = end_match.start() if end_match else len(page)
        yield text, tag, None if match["end"] else match["attributes"]
    yield page[pos:], "body", None


def _extract_attribute_keywords(tag: str, attrs: dict[str, str]) -> set[str]:
    """Return the keywords in an element's class, id and role, excluding topic labels and layout qualifiers."""
    # Skip heading ids, which repeat the heading text for use as link anchors.
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = [name for key in keys for name in attrs.get(key, "").split()]
    if tag == "article" or not POST_CLASSES.isdisjoint(names):
        names = [name for name in names if not name.startswith(TOPIC_PREFIXES)]
    tokenized_names = (re.findall("[a-z]+", name) for name in names)
    return {
        word
        for words in tokenized_names
        if QUALIFIERS.isdisjoint(words)
        for word in words
    }


def _compute_element_flags(tag: str, attributes: str, parent_flags: int) -> int:
    """Compute the flags for an element's text from its tag, attributes and parent's flags."""
    has_relevant_attrs = tag not in (
        "html",
        "body",
    ) and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
    attrs = (
        {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        if has_relevant_attrs
        else {}
    )
    keywords = _extract_attribute_keywords(tag, attrs) if attrs else set()
    if (
        tag in HIDDEN_TAGS
        or "hidden" in attrs
        or ("style" in attrs and _HIDDEN_STYLE_PATTERN.search(attrs["style"]))
    ):
        return parent_flags | _HIDDEN
    if tag not in BLOCK_TAGS:
        is_link = tag == "a" and "href" in attributes.lower()
        return (
            parent_flags
            | (LINK if is_link else 0)
            | (_HIDDEN if keywords & AD_KEYWORDS else 0)
        )

    flags = parent_flags & ~PROSE | (PROSE if tag in PROSE_TAGS else 0)
    if "main" in (tag, attrs.get("role")):
        return flags & ~(FURNITURE | _IN_FORM) | MAIN
    boilerplate_hints = keywords & BOILERPLATE_KEYWORDS | {tag} & BOILERPLATE_TAGS
    if boilerplate_hints == {"form"} and not parent_flags & ARTICLE:
        return flags | _IN_FORM
    # A header inside the main region holds the article title, so it is not boilerplate.
    if boilerplate_hints - {"header"} or (
        boilerplate_hints and not parent_flags & MAIN
    ):
        return flags | FURNITURE
    is_article = tag == "article" or attrs.get("itemprop") == "articlebody"
    return flags & ~_IN_FORM | MAIN | ARTICLE if is_article else flags


def _unescape_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def extract_text_lines(page: str) -> Iterator[Line]:
    """Yield a page's non-empty lines in order, tolerating missing and unmatched end tags as a browser does."""
    stack = [_Element("", 0, 0)]
    open_counts = Counter()
    fragments = []
    is_link_only = True

    def close_element(tag: str) -> None:
        target_count = max(open_counts[tag] - 1, 0)
        while open_counts[tag] > target_count:
            open_counts[stack.pop().tag] -= 1

    for text, tag, attributes in _tokenize_html(page):
        current = stack[-1]
        if text and not current.marks & _HIDDEN:
            fragments.append(_unescape_entities(text))
            is_link_only &= bool(current.marks & LINK) or not any(
                map(str.isalnum, fragments[-1])
            )
        if tag in BLOCK_TAGS:
            block = stack[current.block]
            if words := "".join(fragments).split():
                is_menu = is_link_only and block.tag not in SENTENCE_TAGS
                extra_flags = (LINK if is_menu else 0) | (
                    FURNITURE if block.marks & _IN_FORM else 0
                )
                yield Line(
                    " ".join(words), block.marks & ~(LINK | _IN_FORM) | extra_flags
                )
            fragments, is_link_only = [], True
            if attributes is not None and (
                block.tag == "p" or ITEM_TAGS.issuperset((tag, block.tag))
            ):
                close_element(block.tag)
        if tag == "br":
            fragments.append(" ")
        elif attributes is None:
            close_element(tag)
        elif tag not in VOID_TAGS and not (
            tag in HIDDEN_TAGS and attributes.endswith("/")
        ):
            block_index = len(stack) if tag in BLOCK_TAGS else stack[-1].block
            stack.append(
                _Element(
                    tag,
                    _compute_element_flags(tag, attributes, stack[-1].marks),
                    block_index,
                )
            )
            open_counts[tag] += 1
