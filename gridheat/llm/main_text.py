"""Main text extraction using tag-path ratios (based on Wu et al., "Web news extraction via path ratios").

Articles concentrate long, punctuated text on a few tag paths, while boilerplate spreads short text over many. Pages
are processed independently, so no shuffle is needed and hosts with many pages cause no skew.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridheat.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    ParsedPage,
    PathNode,
    outline,
)
from gridheat.llm.tables import use_small_batches, sanitized_text

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_NAME = re.compile(
    r"\b(ads?|advert\w*|alert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|copyright"
    r"|disclaimer|discussion|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup"
    r"|promo|related|replies|reply|share|side|sidebar|social|sponsor\w*|subscribe|widget)\b"
)
# Modifiers such as `has-sidebar` or `category-ads` describe an element's contents or topic, not its role.
_MODIFIER = re.compile(r"\S*\b(and|category|has|no|tag|with|without)-\S+")
_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")
# Fraction of a region's ratios propagated to its parent and child regions.
_SMOOTHING_WEIGHT = 0.2
_MAX_LINK_DENSITY = 0.6
# Ratio multiplier, applied once each for being inside an article, the main element and the title's region.
_BOOST_FACTOR = 3.0


def extract_main_text(pages_df: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Extract the article from each page's `html` into `text`, one line per block, replacing any existing `text`.

    A path counts as content if its fused ratio is at least `threshold` times the page's maximum. Tied paths are all
    kept. Every row gets a result regardless of length, including duplicates. The result is empty for null input
    and for pages with no article.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (_extract_page_text(outline(html.as_py()), threshold) for html in htmls),
            pa.string(),
        )

    use_small_batches(pages_df.sparkSession)
    return pages_df.withColumn("text", extract(sanitized_text("html")))


def _extract_page_text(page: ParsedPage, threshold: float) -> str:
    if not page.blocks:
        return ""
    path_ids = np.array([block.path for block in page.blocks])
    tags = np.array([node.tag for node in page.paths])
    length_ratio, punctuation_ratio = _path_ratios(page, path_ids)
    is_eligible = length_ratio > 0
    regions = _assign_regions(page.paths)
    is_title = is_eligible & (tags == "h1") & (regions > 0)
    in_title_region = _descendant_mask(
        page.paths, np.isin(np.arange(len(tags)), regions[is_title])
    )
    boost_masks = [
        _descendant_mask(page.paths, tags == "article"),
        _descendant_mask(page.paths, tags == "main"),
        in_title_region,
    ]
    boost = _BOOST_FACTOR ** np.sum(boost_masks, axis=0)
    parent_regions = regions[[node.parent for node in page.paths]]
    smoothed = [
        _smooth(boost * ratio, regions, parent_regions)
        for ratio in (length_ratio, punctuation_ratio)
    ]
    fused_ratio = is_eligible * np.prod(smoothed, axis=0)
    content_indices = np.flatnonzero(
        (is_eligible & (fused_ratio >= threshold * fused_ratio.max()))[path_ids]
    )
    if not len(content_indices):
        return ""

    # Figures, tables and code between content blocks belong to the article, as do the preceding title and lead.
    start = content_indices[0]
    is_lead_in = ~is_eligible | (
        in_title_region
        if in_title_region[path_ids[start]]
        else np.isin(tags, list(HEADING_TAGS))
    )
    while start and is_lead_in[path_ids[start - 1]]:
        start -= 1
    return "\n".join(
        block.text
        for block in page.blocks[start : content_indices[-1] + 1]
        if is_eligible[block.path]
    )


def _path_ratios(
    page: ParsedPage, path_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each path's text length and punctuation ratios: the geometric mean of the total and per-block average.

    Both are 0 for boilerplate and for paths with high link density.
    """

    def sum_by_path(values: list[int]) -> np.ndarray:
        return np.bincount(path_ids, values, len(page.paths))

    n_chars = sum_by_path([len(block.text) for block in page.blocks])
    n_punctuation = sum_by_path(
        [len(_PUNCTUATION.findall(block.text)) for block in page.blocks]
    )
    n_link_chars = sum_by_path([block.link_chars for block in page.blocks])
    n_blocks = np.maximum(np.bincount(path_ids, minlength=len(page.paths)), 1)
    weight = (
        (n_link_chars < _MAX_LINK_DENSITY * n_chars) & ~_boilerplate_mask(page.paths)
    ) / np.sqrt(n_blocks)
    return weight * (n_chars - n_link_chars), weight * (n_punctuation + 1)


def _boilerplate_mask(paths: list[PathNode]) -> np.ndarray:
    """Return a mask of paths within boilerplate elements such as menus, notices, ads and comments."""
    contains_main = _ancestor_mask(paths, {"main"})
    contains_article = _ancestor_mask(paths, {"article", "h1"})
    in_article = _descendant_mask(
        paths, np.array([node.tag in ("article", "main") for node in paths])
    )
    is_boilerplate = np.zeros(len(paths), bool)
    for path_id, (_, tag, names) in enumerate(paths):
        is_page_header = not in_article[path_id] and "header" in (
            tag,
            *re.split(r"\s|\b(?:site|page)-", names),
        )
        is_candidate = (
            is_page_header
            or tag in _BOILERPLATE_TAGS
            or bool(_BOILERPLATE_NAME.search(_MODIFIER.sub("", names)))
        )
        wraps_page = contains_main[path_id] or (
            tag == "form" and contains_article[path_id]
        )
        is_boilerplate[path_id] = is_candidate and not wraps_page
    return _descendant_mask(paths, is_boilerplate)


def _descendant_mask(paths: list[PathNode], root_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the paths in `root_mask` and all their descendants."""
    mask = root_mask.tolist()
    for path_id, node in enumerate(paths):
        mask[path_id] |= mask[node.parent]
    return np.array(mask)


def _ancestor_mask(paths: list[PathNode], tags: set[str]) -> list[bool]:
    """Return a mask of the paths ending in one of `tags` and all their ancestors."""
    mask = [node.tag in tags for node in paths]
    for path_id in reversed(range(len(paths))):
        mask[paths[path_id].parent] |= mask[path_id]
    return mask


def _assign_regions(paths: list[PathNode]) -> np.ndarray:
    """Map each path to the path id of its enclosing article, falling back to its innermost layout container."""
    regions = [0] * len(paths)
    for path_id, node in enumerate(paths):
        parent_region = regions[node.parent]
        regions[path_id] = (
            path_id
            if node.tag in CONTAINER_TAGS and paths[parent_region].tag != "article"
            else parent_region
        )
    return np.array(regions)


def _smooth(
    ratio: np.ndarray, regions: np.ndarray, parent_regions: np.ndarray
) -> np.ndarray:
    """Sum a ratio per region, so that headings and lists share the score, and propagate it to adjacent regions."""
    region_sums = np.bincount(regions, ratio, len(ratio))
    adjacent_sums = np.bincount(
        parent_regions[1:], region_sums[1:], len(ratio)
    ) + np.append(0, region_sums[parent_regions[1:]])
    return (region_sums + _SMOOTHING_WEIGHT * adjacent_sums)[regions]
