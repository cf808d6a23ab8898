"""Encode an element's tag and attributes as bits of a tag-path vector."""

import re
from zlib import crc32

# Elements that begin and end a block of text.
BLOCK_TAGS = """
    address article aside blockquote body br button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main
    menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul
""".split()
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Keywords in tag, class, id and role names that identify an element's page section.
CUE_WORDS = {
    "content": "article content entry main post prose story",
    "header": "header masthead",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": (
        "aside complementary popular recommended related share sharing side sidebar social tags "
        "teaser trending widget widgets"
    ),
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads advert advertisement adverts banner promo promotion sponsor sponsored",
    "form": "button form login newsletter search select signup subscribe",
    "comments": "comment comments discussion feedback replies reply respond responses",
}
# Words that carry no signal but form compounds with a cue word, as in "topnav" or "adbox".
NEUTRAL_WORDS = frozenset("""
    area bar block body bottom box container global holder inner item left links list page panel
    reader right section site slot sub text top unit user wrap wrapper zone
""".split())

# Bit layout, in order: block tags on the path, innermost block tag, hashed names on the path,
# cue types on the path, flags.
_NAME_BUCKETS = 64
NAME_BITS = slice(2 * len(BLOCK_TAGS), 2 * len(BLOCK_TAGS) + _NAME_BUCKETS)
CUE_BITS = {kind: 1 << (NAME_BITS.stop + index) for index, kind in enumerate(CUE_WORDS)}
FURNITURE, CONTENT_IS_NEAREST, IN_UNKNOWN_BOX, LINK, HIDDEN = (
    1 << (NAME_BITS.stop + len(CUE_BITS) + index) for index in range(5)
)
PATH_BITS = HIDDEN.bit_length()
ANY_CUE = sum(CUE_BITS.values())

TAG_BITS = {tag: 1 << index for index, tag in enumerate(BLOCK_TAGS)}
_INNERMOST_TAG = sum(TAG_BITS.values()) << len(BLOCK_TAGS)
_CUE_BY_WORD = {
    word: CUE_BITS[kind] for kind, words in CUE_WORDS.items() for word in words.split()
}
_CUE_BY_PART = dict.fromkeys(NEUTRAL_WORDS, 0) | _CUE_BY_WORD
_COMPOUND_WORD = re.compile("({0})({0})".format("|".join(sorted(_CUE_BY_PART))))

_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as "has-sidebar" or "tag-social" do not describe the element's own role.
_INCIDENTAL_NAME = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def path_change(tag: str, attribute_text: str) -> tuple[int, int]:
    """Return the mask of path bits an element inherits from its parent, and the bits it adds."""
    pairs = _ATTRIBUTE.findall(attribute_text)
    attributes = {name.lower(): "".join(value) for name, *value in pairs}
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = [
        word.lower() for word in _NAME_WORD.findall(_INCIDENTAL_NAME.sub("", names))
    ]

    cleared = added = cues = 0
    if tag in TAG_BITS:
        cleared = _INNERMOST_TAG
        added = TAG_BITS[tag] | TAG_BITS[tag] << len(BLOCK_TAGS)
    if tag in ("html", "body"):
        return ~cleared, added
    for word in words:
        added |= 1 << (NAME_BITS.start + crc32(word.encode()) % _NAME_BUCKETS)
    for word in (tag, *words):
        cues |= _get_cue_bits(word)

    if cues == CUE_BITS["content"]:
        cleared = cleared | IN_UNKNOWN_BOX
        added = added | cues | CONTENT_IS_NEAREST
    elif cues:
        cleared = cleared | CONTENT_IS_NEAREST
        added = added | cues & ~CUE_BITS["content"] | FURNITURE
    elif tag in ("div", "section") or (words and tag in TAG_BITS):
        added |= IN_UNKNOWN_BOX

    is_invisible = "hidden" in attributes or _INVISIBLE_STYLE.search(
        attributes.get("style", "")
    )
    if is_invisible or tag in ("svg", "template"):
        added |= HIDDEN
    return ~cleared, added | LINK * (tag == "a")


def _get_cue_bits(word: str) -> int:
    if word not in _CUE_BY_WORD and (parts := _COMPOUND_WORD.fullmatch(word)):
        return _CUE_BY_PART[parts[1]] | _CUE_BY_PART[parts[2]]
    return _CUE_BY_WORD.get(word, 0)
