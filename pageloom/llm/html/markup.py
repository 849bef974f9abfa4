"""The HTML tags and class names used to encode a tag path as a bitmask."""

from __future__ import annotations

import re

# Void elements, which have no end tag.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
NON_TEXT_TAGS = frozenset(
    "canvas iframe noscript object script style svg template title video".split()
)
# Elements that delimit a block of text.
BLOCK_TAGS = (
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header label legend li main menu nav "
    "ol option p pre section select summary table td textarea th tr ul"
).split()
INLINE_TAGS = "a b code em i small span strong time".split()

# Maps each page region to the (tags, class/id/role keywords) that indicate it.
REGIONS = {
    "article": ("article", "article articlebody entry post story"),
    "main": ("main", "body content main prose text"),
    "menu": (
        "menu nav",
        "breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager pagination "
        "skip toc toolbar topnav",
    ),
    "header": (
        "header",
        "brand branding hdr head header logo masthead tagline top topbar",
    ),
    "footer": (
        "footer",
        "bottom colophon contentinfo copyright foot footer ftr imprint legal",
    ),
    "sidebar": ("aside", "aside complementary rail side sidebar widget widgets"),
    "notice": (
        "dialog",
        "alert announcement consent cookie cookies dialog disclaimer gdpr modal notice "
        "notification overlay paywall popup privacy",
    ),
    "advert": (
        "",
        "ad ads adsbygoogle adslot advert advertisement advertising banner promo promotion sponsor "
        "sponsored",
    ),
    "form": (
        "button fieldset form label select textarea",
        "cta form login newsletter search signup subscribe subscription",
    ),
    "comments": (
        "",
        "comment commentlist comments discussion replies reply respond responses",
    ),
    "extras": (
        "",
        "byline more popular recommended related share sharing social tags teaser trending",
    ),
    "hidden": ("", "hidden"),
}

TAG_BITS = {tag: 1 << index for index, tag in enumerate([*BLOCK_TAGS, *INLINE_TAGS])}
REGION_BITS = {name: 1 << index for index, name in enumerate(REGIONS, len(TAG_BITS))}
# Marks a section or heading with an id, which often just repeats a word of its title.
ANCHOR_BIT = 1 << len(TAG_BITS) + len(REGION_BITS)
PATH_BITS = ANCHOR_BIT.bit_length()
# All regions other than the main text.
BOILERPLATE_MASK = sum(
    bit for name, bit in REGION_BITS.items() if name not in ("article", "main")
)
# Regions that can also appear inline, within a line of text.
INLINE_REGIONS = ("advert", "hidden")
INLINE_BOILERPLATE_MASK = sum(REGION_BITS[name] for name in INLINE_REGIONS)

_ANCHOR_TAGS = frozenset("h1 h2 h3 h4 h5 h6 section".split())
_REGION_BIT_BY_TAG = {
    tag: REGION_BITS[name]
    for name, (tags, _) in REGIONS.items()
    for tag in tags.split()
}
_REGION_BIT_BY_WORD = {
    word: REGION_BITS[name]
    for name, (_, words) in REGIONS.items()
    for word in words.split()
}
_NAMING_ATTRIBUTES = frozenset({"class", "id", "itemprop", "role"})
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def element_bits(tag: str, attributes: list[tuple[str, str | None]]) -> int:
    """Return the bitmask for an element's tag and the regions its tag and attributes indicate."""
    bits = TAG_BITS.get(tag, 0) | _REGION_BIT_BY_TAG.get(tag, 0)
    for name, value in attributes:
        if name == "id" and tag in _ANCHOR_TAGS:
            bits |= ANCHOR_BIT
        if name in _NAMING_ATTRIBUTES and tag not in ("html", "body"):
            for word in _NAME_WORD_RE.findall(value or ""):
                bits |= _REGION_BIT_BY_WORD.get(word.lower(), 0)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_RE.search(value or "")
        ):
            bits |= REGION_BITS["hidden"]
    return bits
