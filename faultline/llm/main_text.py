"""Main text extraction from web pages using tag-path ratios.

Similar blocks share a tag path, and article paths concentrate a lot of text and punctuation in a few
blocks (Wu et al., "Web News Extraction via Path Ratios", 2013). For each page:

1. *Aggregate* character and punctuation counts for each path, in total and per block.
2. *Combine* the four features into one score, weighted by link density and by tag and attribute names.
3. *Smooth* scores over the path tree, so that headings and lists next to body text share its score.
4. *Threshold* at a fraction of the page's highest score.

Names can cause false positives: a whole page may be wrapped in a form or a ``sidebar-left`` layout. If no
content remains, containers of both the title and the top-scoring path are exempted from boilerplate detection.
"""

import re
from collections import defaultdict
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from faultline.llm.frames import Columns, valid_utf8_text, with_computed_columns
from faultline.llm.markup import HEADING_TAGS, TagPath, TextBlock, parse_text_blocks

# Sentence punctuation of Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?،؟।。、，；：！？]")

# Tags, and words in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer header hidden login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# A class with one of these words describes the element's layout or topic, as in "has-sidebar".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Page layout containers. All other elements only structure the text within a container.
_CONTAINER_TAGS = frozenset("article center div main section td".split())

_OUTSIDE_ARTICLE_WEIGHT = 0.02
_CONTAINER_DECAY = 0.1


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Extract the main content of each full ``html`` page into ``text``, one block per line in document order.

    Character references are decoded, and ASCII whitespace and line breaks within a block collapse to one
    space. Null, empty and boilerplate-only pages produce an empty string. Rows are processed independently, an
    existing ``text`` column is replaced, and empty input returns an empty DataFrame. Does not shuffle.
    """
    return with_computed_columns(
        pages,
        valid_utf8_text("html"),
        partial(_extract_batch, threshold),
        "text string",
    )


def extract_page_text(html: str, threshold: float = 0.3) -> str:
    """Return the text of the blocks whose path scores at least ``threshold`` times the page's highest score."""
    root = TagPath()
    blocks = list(parse_text_blocks(html, root))
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)

    paths = root.walk()
    raw_scores = {path: _score_path(group) for path, group in blocks_by_path.items()}
    weights = _compute_path_weights(paths, blocks_by_path, _find_main_ancestors(paths))
    if blocks and not any(
        weights[path] and _non_link_ratio(group)
        for path, group in blocks_by_path.items()
    ):
        weights = _compute_path_weights(
            paths,
            blocks_by_path,
            _find_main_ancestors(paths)
            | _find_titled_ancestors(paths, max(raw_scores, key=raw_scores.get)),
        )
    smoothed = _propagate_scores(
        paths, {path: weights[path] * raw_scores[path] for path in blocks_by_path}
    )
    scores = {
        path: smoothed[path] * _non_link_ratio(group) * (weights[path] > 0)
        for path, group in blocks_by_path.items()
    }
    min_score = threshold * max(scores.values(), default=0)
    return "\n".join(
        block.text
        for block in blocks
        if scores[block.path] >= min_score and scores[block.path] > 0
    )


def _extract_batch(threshold: float, pages: pa.Array) -> Columns:
    return {"text": [extract_page_text(html, threshold) for html in pages.to_pylist()]}


def _score_path(blocks: list[TextBlock]) -> float:
    """Return the geometric mean of a path's non-link character count and punctuation count, in total and per block."""
    char_count = 1 + sum(len(block.text) - block.linked for block in blocks)
    punct_count = 1 + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    return (
        char_count
        * (char_count / len(blocks))
        * punct_count
        * (punct_count / len(blocks))
    ) ** 0.25


def _non_link_ratio(blocks: list[TextBlock]) -> float:
    """Return the fraction of a path's text outside links. Headings are often links, so they always get 1."""
    if blocks[0].path.tag in HEADING_TAGS:
        return 1.0
    return 1 - sum(block.linked for block in blocks) / sum(
        len(block.text) for block in blocks
    )


def _find_main_ancestors(paths: list[TagPath]) -> set[TagPath]:
    """Return the elements that enclose the page's declared main content."""
    main_ancestors = {
        path for path in paths if path.tag == "main" or "main" in path.names.split()
    }
    for path in reversed(paths[1:]):
        if path in main_ancestors or (
            path.tag == "article" and path.parent.tag == "form"
        ):
            main_ancestors.add(path.parent)
    return main_ancestors


def _find_titled_ancestors(paths: list[TagPath], best_path: TagPath) -> set[TagPath]:
    """Return the containers and forms that enclose both an ``h1`` title and ``best_path``."""
    title_ancestors = {path for path in paths if path.tag == "h1"}
    best_ancestors = {best_path}
    for path in reversed(paths[1:]):
        for ancestors in (title_ancestors, best_ancestors):
            if path in ancestors:
                ancestors.add(path.parent)
    return {
        path
        for path in title_ancestors & best_ancestors
        if path.tag in _CONTAINER_TAGS or path.tag == "form"
    }


def _compute_path_weights(
    paths: list[TagPath],
    blocks_by_path: dict[TagPath, list[TextBlock]],
    exempt_paths: set[TagPath],
) -> dict[TagPath, float]:
    """Weight boilerplate paths 0 and others 1, down-weighting those outside the article if the page has one with text.

    Elements in ``exempt_paths`` are not themselves checked for boilerplate.
    """
    in_article = {paths[0]: False}
    in_boilerplate = {paths[0]: False}
    for path in paths[1:]:
        in_article[path] = in_article[path.parent] or path.tag in ("article", "main")
        is_boilerplate = path not in exempt_paths and _is_boilerplate(
            path, in_article[path]
        )
        in_boilerplate[path] = in_boilerplate[path.parent] or is_boilerplate

    has_article = any(
        in_article[path] and not in_boilerplate[path] for path in blocks_by_path
    )
    outside_weight = _OUTSIDE_ARTICLE_WEIGHT if has_article else 1.0
    return {
        path: (
            0.0 if in_boilerplate[path] else 1.0 if in_article[path] else outside_weight
        )
        for path in blocks_by_path
    }


def _is_boilerplate(path: TagPath, in_article: bool) -> bool:
    """Check the tag and attributes for boilerplate markers. An article's header holds its title, so it is exempt."""
    labels = {path.tag} & _BOILERPLATE_TAGS
    for name in path.names.split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if not words & _MODIFIER_WORDS:
            labels |= words & _BOILERPLATE_WORDS
    return bool(labels - {"header"} if in_article else labels)


def _propagate_scores(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate scores through the tree, keeping the maximum at each path.

    A score decays each time it propagates out of a container. It applies without decay throughout its
    enclosing article, and to an ``h1`` that is a sibling of its container.
    """
    subtree_max = dict.fromkeys(paths, 0.0) | scores
    smoothed = subtree_max.copy()
    for path in reversed(paths[1:]):
        decay = (
            _CONTAINER_DECAY if path.tag in _CONTAINER_TAGS and path.children else 1.0
        )
        smoothed[path.parent] = max(smoothed[path.parent], decay * smoothed[path])
        subtree_max[path.parent] = max(subtree_max[path.parent], subtree_max[path])
    for path in paths[1:]:
        if path.tag == "article":
            smoothed[path] = subtree_max[path]
        elif path.tag == "h1" and path.parent is not paths[0]:
            smoothed[path] = max(smoothed[path.parent], subtree_max[path.parent])
        else:
            smoothed[path] = max(smoothed[path], smoothed[path.parent])
    return smoothed
