"""Extract the main text of web pages using site style trees.

See Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). A host's pages are merged into
one tree, where elements with the same path share a node. Template content has the same layout and text on every page,
while articles differ. A node's importance therefore increases with its presentation entropy and decreases when its
text is repeated across pages. Low-importance subtrees are pruned from each page.

The tree is built by aggregation as a table with one row per node, so no task has to hold an entire host.

Entropy gives no signal for single-page hosts and cannot distinguish user comments from articles. Importance is
therefore also weighted by markup heuristics: whether an element is marked as boilerplate, is outside a declared
article, or has a high link density.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import slice_batches_by_text_size
from tillhouse.llm.jobs import stored
from tillhouse.llm.page_outline import Element, Outline, parse_outline
from tillhouse.operators.joins import join_skewed
from tillhouse.scratch import materialize

# Tags and class/id/role keywords that commonly mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header masthead footer
    contentinfo sidebar aside complementary widget related recommended share sharing social notice alert cookie cookies
    consent gdpr popup modal dialog newsletter subscribe signup login search ad ads advert adverts advertisement
    advertising banner promo sponsor sponsored comment comments reply replies""".split()
)
# Class name prefixes that describe an element's context or topic rather than its role, as in "has-sidebar".
_DESCRIPTIVE_WORDS = frozenset("has with without no tag category".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Maximum contribution of presentation entropy to a node's importance.
_PRESENTATION_WEIGHT = 0.25
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


def extract_main_text(
    pages: DataFrame, threshold: float = 0.55, use_markup: bool = True
) -> DataFrame:
    """Return ``page_id, url, text`` per row, with the main text blocks in page order, separated by blank lines.

    An element's text is dropped if its importance is below ``threshold`` times that of the page's main element. A whole
    subtree is dropped if it averages below half of that cutoff. If ``use_markup`` is false, only the style tree is used.

    Null or empty ``html`` produces empty text, and there is no limit on page length or depth. A page whose ``url`` is
    null or has no host is treated as its own site. Every row produces a result, even if its id is null or duplicated,
    and duplicate rows count as separate pages of their host. Other columns are ignored, and empty input returns an
    empty result.
    """
    page_key = F.xxhash64("page_id", "url", "html")
    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    keyed_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        page_key.alias("page"),
        F.when(host.isNull(), page_key).otherwise(F.xxhash64(host)).alias("site"),
        F.make_valid_utf8("html").alias("text"),
    )
    scored_df = keyed_df.join(
        _importance_by_page(keyed_df.select("page", "site", "text")).hint(
            "shuffle_hash"
        ),
        "page",
        "left",
    )
    return scored_df.mapInArrow(
        partial(_extract_text_batches, threshold, use_markup),
        "page_id long, url string, text string",
    )


@stored
def _importance_by_page(pages: DataFrame) -> DataFrame:
    """Return each page's node importance scores. Nodes unique to one page have importance 1 and are omitted."""
    schema = "page long, node long, is_style boolean, feature long, chars long"
    observations_df = materialize(pages.mapInArrow(_extract_observations, schema)).frame
    features_df = observations_df.groupBy("node", "is_style", "feature").agg(
        F.count("*").alias("n"), F.sum("chars").alias("chars")
    )
    style_count = F.when(F.col("is_style"), F.col("n"))
    # Text shared by n pages has entropy log n, so its weight relative to unique text is exp(-entropy) = 1 / n.
    node_stats_df = features_df.groupBy("node").agg(
        F.sum(style_count).alias("pages"),
        F.sum(style_count * F.log(style_count)).alias("order"),
        F.try_divide(F.sum(F.col("chars") / F.col("n")), F.sum("chars")).alias(
            "content"
        ),
    )
    # Entropy of the node's styles, using its page count as the log base.
    presentation_entropy = 1 - F.col("order") / (F.col("pages") * F.log("pages"))
    content_score = F.coalesce("content", F.lit(0.0))
    importance = F.round(
        content_score
        + (1 - content_score) * _PRESENTATION_WEIGHT * presentation_entropy,
        6,
    ).alias("importance")
    tree_df = materialize(
        node_stats_df.filter("pages > 1").select("node", importance)
    ).frame
    page_nodes_df = join_skewed(
        observations_df.filter("is_style").select("page", "node"), tree_df, ["node"]
    )
    return page_nodes_df.groupBy("page").agg(
        F.collect_set(F.struct("node", "importance")).alias("nodes")
    )


def _extract_observations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each element's style and one for each of its distinct text blocks."""
    for batch in slice_batches_by_text_size(batches):
        rows = []
        for page_key, site_key, html in zip(
            *(batch[name].to_pylist() for name in ("page", "site", "text"))
        ):
            outline = parse_outline(html)
            node_keys = _compute_node_keys(site_key, outline.elements)
            rows += [
                (page_key, node_key, True, _hash_text("/".join(element.style)), 0)
                for node_key, element in zip(node_keys, outline.elements)
            ]
            rows += [
                (page_key, node_keys[idx], False, _hash_text(text), len(text))
                for idx, text in set(outline.blocks)
            ]
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))),
            ["page", "node", "is_style", "feature", "chars"],
        )


def _extract_text_batches(
    threshold: float, use_markup: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_text_size(batches):
        texts = []
        for site_key, html, nodes in zip(
            *(batch[name].to_pylist() for name in ("site", "text", "nodes"))
        ):
            outline = parse_outline(html)
            importance_by_node = {
                node["node"]: node["importance"] for node in nodes or ()
            }
            importance = [
                importance_by_node.get(node_key, 1.0)
                for node_key in _compute_node_keys(site_key, outline.elements)
            ]
            markup_weights = (
                _score_markup(outline.elements)
                if use_markup
                else [1.0] * len(outline.elements)
            )
            texts.append(_prune(outline, importance, markup_weights, threshold))
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, batch["text"].type)
        )


def _prune(
    outline: Outline,
    importance: list[float],
    markup_weights: list[float],
    threshold: float,
) -> str:
    """Prune low-importance subtrees and return the remaining text.

    The cutoff is relative to the main element, so heavily duplicated pages still keep their text.
    """
    elements = outline.elements
    importance = [value * weight for value, weight in zip(importance, markup_weights)]
    weighted_chars = [
        element.chars * weight for element, weight in zip(elements, markup_weights)
    ]
    scores = [value * size for value, size in zip(importance, weighted_chars)]
    main_idx = max(range(len(elements)), key=scores.__getitem__)
    min_importance = threshold * importance[main_idx]
    contains_main = _sum_subtrees(
        elements, [idx == main_idx for idx in range(len(elements))]
    )
    subtree_scores = _sum_subtrees(elements, scores)
    subtree_chars = _sum_subtrees(elements, weighted_chars)
    keep_mask = [True]
    for idx, element in enumerate(elements[1:], 1):
        keep_subtree = (
            contains_main[idx]
            or subtree_scores[idx] >= min_importance / 2 * subtree_chars[idx]
        )
        keep_mask.append(keep_mask[element.parent] and keep_subtree)
    return "\n\n".join(
        text
        for idx, text in outline.blocks
        if keep_mask[idx] and scores[idx] > 0 and importance[idx] >= min_importance
    )


def _score_markup(elements: list[Element]) -> list[float]:
    """Score each element from 0 to 1 by how consistent its markup is with main content."""
    non_link_chars = [
        max(element.chars - element.link_chars, 0) for element in elements
    ]
    subtree_non_link_chars = _sum_subtrees(elements, non_link_chars)
    title_counts = _sum_subtrees(
        elements, ["h1" in element.style for element in elements]
    )
    is_main = [
        element.tag == "main" or "main" in element.names.split() for element in elements
    ]
    main_tag_counts = _sum_subtrees(
        elements, [element.tag == "main" for element in elements]
    )
    candidate_mask, in_main = [True], [False]
    for idx, element in enumerate(elements[1:], 1):
        # Some sites wrap the whole page in a form, or name the wrapper after boilerplate that it also contains.
        can_be_wrapper = element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
        is_wrapper = main_tag_counts[idx] or (
            can_be_wrapper
            and title_counts[idx]
            and 2 * subtree_non_link_chars[idx] > subtree_non_link_chars[0]
        )
        candidate_mask.append(
            candidate_mask[element.parent]
            and bool(is_wrapper or not _is_boilerplate(element))
        )
        in_main.append(in_main[element.parent] or is_main[idx])

    has_title = [
        is_candidate and "h1" in element.style
        for is_candidate, element in zip(candidate_mask, elements)
    ]
    for region_mask in (in_main, [element.in_article for element in elements]):
        region_candidates = [
            is_candidate and in_region
            for is_candidate, in_region in zip(candidate_mask, region_mask)
        ]
        has_most_text = 2 * sum(compress(non_link_chars, region_candidates)) >= sum(
            compress(non_link_chars, candidate_mask)
        )
        if any(region_candidates) and (
            has_most_text
            or any(compress(has_title, region_candidates))
            or not any(compress(has_title, candidate_mask))
        ):
            candidate_mask = [
                in_region or (is_titled and is_in_main)
                for in_region, is_titled, is_in_main in zip(
                    region_candidates, has_title, in_main
                )
            ]
    non_link_ratios = [
        1.0 if element.in_article else size / max(element.chars, 1)
        for element, size in zip(elements, non_link_chars)
    ]
    return [
        is_candidate * ratio
        for is_candidate, ratio in zip(candidate_mask, non_link_ratios)
    ]


def _is_boilerplate(element: Element) -> bool:
    markers = {element.tag} & _BOILERPLATE_TAGS
    is_article_part = element.in_article
    for name in element.names.split():
        words = re.split(r"[^a-z]+", name)
        is_article_part = is_article_part or words[0] in _ARTICLE_WORDS
        if words[0] not in _DESCRIPTIVE_WORDS:
            markers |= _BOILERPLATE_WORDS.intersection(words)
    return bool(markers - {"header"} if is_article_part else markers)


def _sum_subtrees(elements: list[Element], values: list[float]) -> list[float]:
    sums = list(values)
    for idx in range(len(elements) - 1, 0, -1):
        sums[elements[idx].parent] += sums[idx]
    return sums


def _compute_node_keys(site_key: int, elements: list[Element]) -> list[int]:
    """Return each element's node key: a hash of its parent's key, tag, names and position among matching siblings."""
    keys, sibling_counts = [site_key], Counter()
    for element in elements[1:]:
        path = f"{keys[element.parent]} {element.tag} {element.names}"
        sibling_counts[path] += 1
        keys.append(_hash_text(f"{path} {sibling_counts[path]}"))
    return keys


def _hash_text(text: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True
    )
