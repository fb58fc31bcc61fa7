"""Parse HTML into leaf blocks: runs of text between block-level tags, each with its enclosing elements."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that start a new block.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
# Elements whose content is not rendered as page text.
_IGNORED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps each element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"button"},
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    "tr": {"tr"},
}

# Tags and class/id/role keywords that indicate main content or boilerplate.
MAIN_TAGS = ("article", "main")
MAIN_NAMES = ("article", "body", "content", "entry", "main", "post", "story", "text")
BOILERPLATE_TAGS = (
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
)
ADVERT_NAMES = (
    "ad",
    "ads",
    "adsbygoogle",
    "advert",
    "advertisement",
    "promo",
    "sponsor",
    "sponsored",
)
BOILERPLATE_NAMES = ADVERT_NAMES + tuple(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disclaimer discussion foot footer header login masthead menu modal nav navbar
    navigation newsletter notice pagination popup recommended related replies reply search share side sidebar
    signup social subscribe tags toolbar widget""".split()
)
# Class prefixes that describe an element's topic or surroundings rather than its role, as in "has-sidebar".
_QUALIFIERS = ("author", "category", "has", "no", "tag", "topic", "with")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element with a bounded-size summary of itself and its ancestors.

    ``by_tag`` and ``by_name`` are "main" or "side" (boilerplate), inherited from the nearest element with a recognized
    tag or name respectively; ``by_name`` may also be "both". ``role`` comes from the nearer of the two, and is "both"
    if they conflict. All three default to "none".
    """

    tag: str = "body"
    parent: "Element | None" = None
    tags: frozenset[str] = frozenset()
    by_tag: str = "none"
    by_name: str = "none"
    role: str = "none"
    under_side: bool = False
    hidden: bool = False

    def child(self, tag: str, attributes: dict[str, str | None]) -> "Element":
        """Create the child element for a start tag."""
        # A header inside the main content holds the headline, so it is not boilerplate.
        is_boilerplate_tag = tag in BOILERPLATE_TAGS and not (
            tag == "header" and self.role in ("main", "both")
        )
        by_tag = "side" if is_boilerplate_tag else "main" if tag in MAIN_TAGS else None
        by_name = _combine_roles(
            map(_classify_name, _tokenize_element_names(attributes))
        )
        role = _combine_roles([by_tag, by_name])
        roles = (
            by_tag or self.by_tag,
            by_name or self.by_name,
            role or self.role,
            self.under_side or role == "side",
        )
        return Element(
            tag, self, self.tags | {tag}, *roles, self.hidden or _is_hidden(attributes)
        )


@dataclass(slots=True)
class Block:
    """A text block and its link character count, with character references decoded and whitespace collapsed."""

    text: str
    element: Element
    link_chars: int


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return the visible blocks in document order, excluding inline ads. Tolerates unclosed and unmatched tags."""
    parser = _BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def _tokenize_element_names(attributes: dict[str, str | None]) -> list[list[str]]:
    """Split each class, id and role into lowercase words, skipping names with a qualifier prefix."""
    names = (
        " ".join(attributes.get(key) or "" for key in ("class", "id", "role")).split()
        if attributes
        else ()
    )
    tokenized = ([word.lower() for word in _NAME_WORD.findall(name)] for name in names)
    return [
        words
        for words in tokenized
        if words and not (len(words) > 1 and words[0] in _QUALIFIERS)
    ]


def _classify_name(words: list[str]) -> str | None:
    if any(word in BOILERPLATE_NAMES for word in words):
        return "side"
    return "main" if any(word in MAIN_NAMES for word in words) else None


def _combine_roles(roles: Iterable[str | None]) -> str | None:
    distinct_roles = set(filter(None, roles))
    return "both" if len(distinct_roles) > 1 else next(iter(distinct_roles), None)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _is_advert(attributes: dict[str, str | None]) -> bool:
    return any(
        word in ADVERT_NAMES
        for words in _tokenize_element_names(attributes)
        for word in words
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._element = Element()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        # The tag whose content is being skipped, and the open element count per tag within that subtree.
        self._unseen, self._skipped = None, Counter()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._unseen not in _IGNORED_TAGS and tag in _IMPLICITLY_CLOSED_BY.get(
            self._element.tag, ()
        ):
            self._unseen = None
        if self._unseen:
            self._skipped[tag] += 1
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._element.tag, ()):
                self._element = self._element.parent
            self._element = self._element.child(tag, dict(attrs))
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in _VOID_TAGS or tag in ("html", "body"):
            return
        elif (
            tag in _IGNORED_TAGS
            or attrs
            and (_is_hidden(dict(attrs)) or _is_advert(dict(attrs)))
        ):
            self._unseen, self._skipped = tag, Counter([tag])
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen and self._skipped[tag]:
            self._skipped[tag] -= 1
            self._unseen = self._unseen if self._skipped[self._unseen] else None
        elif tag == "a":
            self._in_link = False
        elif tag in self._element.tags:
            self.end_block()
            while self._element.tag != tag:
                self._element = self._element.parent
            self._element, self._in_link, self._unseen = (
                self._element.parent,
                False,
                None,
            )

    def handle_data(self, data: str) -> None:
        if not self._unseen and not self._element.hidden:
            self._parts.append(data)
            self._link_chars += len(data) * self._in_link

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, self._element, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0
