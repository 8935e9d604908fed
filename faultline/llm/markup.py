"""A linear-time HTML parser that extracts text blocks with their tag paths and tolerates malformed markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple, Self

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that delimit a block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Inline elements whose content is never body text.
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody", "caption"},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_WHITE_SPACE = re.compile(r"[ \t-\r]{2,}|[\t-\r]")
_LONG_NUMERIC_CHARREF = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root. Siblings with the same ``tag`` and ``names`` share one path."""

    parent: Self | None = field(default=None, repr=False)
    tag: str = ""
    names: str = ""
    """The element's classes, id and role with digits removed, plus ``hidden`` if the element is hidden."""
    children: dict[tuple[str, str], Self] = field(default_factory=dict, repr=False)

    def child(self, tag: str, names: str) -> Self:
        """Get or create the child path for ``tag`` and ``names``."""
        if (tag, names) not in self.children:
            self.children[tag, names] = type(self)(self, tag, names)
        return self.children[tag, names]

    def walk(self) -> list[Self]:
        """Return this path and all its descendants in breadth-first order."""
        paths = [self]
        for path in paths:
            paths.extend(path.children.values())
        return paths


class TextBlock(NamedTuple):
    """The decoded text between two block boundaries, with the number of characters inside links."""

    path: TagPath
    text: str
    linked: int


def parse_text_blocks(html: str, root: TagPath) -> Iterator[TextBlock]:
    """Yield non-empty text blocks in document order, adding their paths to the tree under ``root``."""
    path, open_tags = root, Counter()
    fragments, link_chars, in_link = [], 0, False
    for text, tag, is_end_tag, attributes in _tokenize_html(html):
        if text and not open_tags["control"]:
            fragments.append(_unescape_text(text))
            link_chars += len(fragments[-1].strip()) * in_link
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            fragments.append(" ")
        elif tag in _BLOCK_TAGS or tag is None:
            if block_text := _WHITE_SPACE.sub(" ", "".join(fragments)).strip():
                yield TextBlock(path, block_text, min(link_chars, len(block_text)))
            fragments, link_chars = [], 0

        if (tag not in _BLOCK_TAGS and tag not in _CONTROL_TAGS) or tag == "hr":
            continue
        if is_end_tag:
            target_depth = open_tags[tag] - 1
            while 0 <= target_depth < open_tags[tag]:
                path = _close_element(path, open_tags)
        elif tag in _BLOCK_TAGS or not attributes.endswith("/"):
            while tag in _BLOCK_TAGS and (
                path.tag == "p" or path.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                path = _close_element(path, open_tags)
            path = path.child(tag, _extract_attribute_labels(attributes))
            open_tags.update({tag: 1, "control": tag in _CONTROL_TAGS})


def _close_element(path: TagPath, open_tags: Counter) -> TagPath:
    open_tags[path.tag] -= 1
    open_tags["control"] -= path.tag in _CONTROL_TAGS
    return path.parent


def _tokenize_html(html: str) -> Iterator[tuple[str, str | None, bool, str]]:
    """Yield ``(text, tag, is_end_tag, attributes)`` for each text span and the tag that follows it.

    ``tag`` is empty for a comment, and None at the end of the input.
    """
    position = 0
    while match := _MARKUP.search(html, position):
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield html[position : match.start()], tag, bool(slash), attributes
        position = match.end()
        if tag in _RAW_TEXT_TAGS and not slash and not attributes.endswith("/"):
            end_match = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                html, position
            )
            position = end_match.start() if end_match else len(html)
    yield html[position:], None, False, ""


def _unescape_text(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate long numeric references to avoid int()'s digit limit. Eight digits are still outside the Unicode range.
    return unescape(
        _LONG_NUMERIC_CHARREF.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )


def _extract_attribute_labels(attributes: str) -> str:
    if not attributes:
        return ""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    style = values.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or "display:none" in style
    )
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    return re.sub("[0-9]+", "", names + " hidden" * is_hidden).strip()
