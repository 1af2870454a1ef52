"""Split an HTML page into leaf blocks (text runs with no nested block element), each with its DOM context."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements whose start and end tags are block boundaries.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)

# Void elements have no content; hidden elements have content that is not visible text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noscript object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Maps each page region to the tag names and class, id or role keywords that identify it. The first match wins.
REGION_WORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert modal popup overlay disclaimer dialog alertdialog banner",
    "extras": "share sharing social related recommended tags newsletter subscribe signup login search",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar",
    "sidebar": "aside sidebar side rail widget widgets complementary",
    "footer": "footer foot contentinfo copyright colophon legal bottom",
    "header": "header masthead topbar top logo",
    "form": "form",
    "article": "article post entry story",
    "main": "main content",
}
_REGIONS = {region: frozenset(words.split()) for region, words in REGION_WORDS.items()}

# Matches a comment, declaration, raw text element or tag. Unterminated markup extends to the end of the page.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!(?=--).*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(script|style|title|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PAIR_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-ads" describe an element without identifying its region.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python rejects integer strings with thousands of digits, and a character reference this long is out of Unicode range.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class ElementContext(NamedTuple):
    """Context for an element's text, derived from the element and its ancestors."""

    tag: str = "body"
    parent: str = "html"
    tags: frozenset[str] = frozenset()
    region: str = ""
    regions: frozenset[str] = frozenset()
    in_link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    """A leaf block with its text, link character count, context, and the ids of its two enclosing containers."""

    text: str
    link_length: int
    place: ElementContext
    container: int
    outer_container: int


class _Element(NamedTuple):
    tag: str
    place: ElementContext
    path: tuple[int, int, int]


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in order, with entities decoded and whitespace collapsed. Accepts any string."""
    stack = [_Element("", ElementContext(), (0, 0, 0))]
    open_tags = Counter()
    blocks: list[Block] = []
    fragments: list[tuple[str, _Element]] = []

    def close_element(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    parts = _MARKUP_PATTERN.split(html)
    for element_id, (text, _, closing_slash, tag, attributes) in enumerate(
        zip(*[iter([*parts, None, "/", "html", ""])] * 5), 1
    ):
        if text and not stack[-1].place.unseen:
            fragments.append((text, stack[-1]))
        if not tag:
            continue
        tag = tag.lower()
        is_block = tag in _BLOCK_TAGS
        if is_block and fragments:
            blocks += _build_block(fragments)
            fragments = []
        if tag == "br":
            fragments.append((" ", stack[-1]))
        elif closing_slash:
            close_element(tag)
        else:
            while is_block and (
                stack[-1].place.tag == "p"
                or stack[-1].place.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                close_element(stack[-1].place.tag)
            if tag not in _VOID_TAGS and not (
                tag in _HIDDEN_TAGS and attributes.endswith("/")
            ):
                _, parent_context, path = stack[-1]
                child_context = _derive_child_context(
                    parent_context, tag, *_classify_tag(tag, attributes)
                )
                stack.append(
                    _Element(
                        tag,
                        child_context,
                        (*path[1:], element_id) if is_block else path,
                    )
                )
                open_tags[tag] += 1
    return blocks


def _build_block(fragments: list[tuple[str, _Element]]) -> list[Block]:
    """Merge fragments into one block with the longest fragment's context. Return an empty list if all are blank."""
    decoded = (
        unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text)) if "&" in text else text
        for text, _ in fragments
    )
    if not (text := " ".join("".join(decoded).split())):
        return []
    _, (_, context, path) = max(
        fragments, key=lambda fragment: len(fragment[0].strip())
    )
    link_length = sum(
        len(fragment.strip())
        for fragment, element in fragments
        if element.place.in_link
    )
    return [Block(text, link_length, context, path[1], path[0])]


def _classify_tag(tag: str, attributes: str) -> tuple[str, bool]:
    """Return the region a start tag opens, if any, and whether its content is hidden."""
    attrs = {
        name.lower(): value
        for name, value in _ATTRIBUTE_PAIR_PATTERN.findall(attributes)
    }
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    # On html and body, class, id and role describe the whole page rather than a region.
    region_hints = (
        ""
        if tag in ("html", "body")
        else " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    return (
        _match_region(
            frozenset(
                [
                    tag,
                    *map(
                        str.lower,
                        _NAME_WORD_PATTERN.findall(
                            _MODIFIER_CLASS_PATTERN.sub("", region_hints)
                        ),
                    ),
                ]
            )
        ),
        is_hidden,
    )


@lru_cache(maxsize=4096)
def _match_region(words: frozenset[str]) -> str:
    return next(
        (region for region, keywords in _REGIONS.items() if keywords & words), ""
    )


@lru_cache(maxsize=4096)
def _derive_child_context(
    place: ElementContext, tag: str, region: str, hides: bool
) -> ElementContext:
    if tag == "main":
        # <main> cannot be nested in another region, so any regions matched on its ancestors are just wrappers.
        place = place._replace(regions=frozenset())
    if tag in _BLOCK_TAGS:
        place = place._replace(tag=tag, parent=place.tag, tags=place.tags | {tag})
    if region:
        place = place._replace(region=region, regions=place.regions | {region})
    return place._replace(
        in_link=place.in_link or tag == "a", unseen=place.unseen or hides
    )
