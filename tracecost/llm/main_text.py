"""Extract the main text of web pages by removing boilerplate with a per-site style tree.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). The
DOM trees of a host's pages are merged. A node with the same content and child layout on many pages
has low entropy and is part of the template; subtrees with low importance are pruned.

A merged tree is a table with one row per node, built by grouping on the hash of the node's path.
No single task has to hold a whole site, however large, and only hashes and counts are aggregated.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    collect_list,
    count,
    expr,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)

from tracecost.llm.blocks import map_blocks, sanitize_text
from tracecost.llm.joins import lookup_join
from tracecost.llm.markup import Node, Page, hash_text
from tracecost.sources.storage import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_NUMBER_PATTERN = re.compile(r"\d+")
_SHORT_RUN_CHARS = 80
_BLOCKS_SCHEMA = "layout long, blocks array<struct<node: int, text: string>>"
_OUTLINES_SCHEMA = """layout long, content long,
    tree array<struct<
        node: long, parent: int, in_article: boolean, is_title: boolean, is_furniture: boolean>>,
    nodes array<struct<
        node: long, style: long, link_chars: long, runs: array<struct<run: long, chars: long>>>>"""


@dataclass(frozen=True)
class PruningConfig:
    """Parameters for scoring node importance, from 0 to 1, and pruning noisy nodes.

    A node's entropy is used once it appears on ``min_pages`` distinct pages, or
    ``min_article_pages`` inside a declared article; otherwise it defaults to 1. Entropy cannot
    distinguish reader comments or rotating ads from an article, so it is multiplied by
    ``furniture_weight`` for nodes marked up as boilerplate or located outside the article, and by
    the fraction of non-link text. The weight of a node's children is multiplied by ``attenuation``
    once for each style the node has.
    """

    threshold: float = 0.3
    attenuation: float = 0.9
    min_pages: int = 3
    min_article_pages: int = 8
    furniture_weight: float = 0.2
    negligible_share: float = 0.05

    def noisy_nodes(self, tree: list[dict]) -> list[int]:
        """Return the indices of nodes to prune from a page's tree, using site-wide statistics."""
        weights = self._markup_weights(tree)
        content_scores = [
            weight * (node["content"] if self._has_evidence(node) else 1)
            for node, weight in zip(tree, weights)
        ]
        if not any(
            self._informative(n, c) and not n["is_title"]
            for n, c in zip(tree, content_scores)
        ):
            # The site's pages are near-duplicates, so entropy cannot identify the template.
            content_scores = weights

        chars = [node["chars"] for node in tree]
        weighted_chars = [
            size * importance for size, importance in zip(chars, content_scores)
        ]
        informative_chars = [
            self._informative(node, score) for node, score in zip(tree, content_scores)
        ]
        has_title = [node["is_title"] for node in tree]
        composite_scores = [0.0] * len(tree)
        for idx, node in reversed(list(enumerate(tree))):
            style_weight = (
                1 - self.attenuation ** node["styles"]
                if self._has_evidence(node)
                else 0
            )
            composite_scores[idx] = style_weight * weights[idx] * node["presentation"]
            composite_scores[idx] += (
                (1 - style_weight) * weighted_chars[idx] / (chars[idx] or 1)
            )
            if idx:
                chars[node["parent"]] += chars[idx]
                weighted_chars[node["parent"]] += chars[idx] * composite_scores[idx]
                informative_chars[node["parent"]] += informative_chars[idx]
                has_title[node["parent"]] |= has_title[idx]

        pruned = [False] * len(tree)
        negligible_chars = self.negligible_share * informative_chars[0]
        for idx, node in list(enumerate(tree))[1:]:
            is_protected = has_title[idx] or informative_chars[idx] > negligible_chars
            pruned[idx] = pruned[node["parent"]] or (
                composite_scores[idx] < self.threshold and not is_protected
            )
        return [
            idx
            for idx, score in enumerate(content_scores)
            if pruned[idx] or score < self.threshold
        ]

    def _has_evidence(self, node: dict) -> bool:
        required_pages = (
            self.min_article_pages if node["in_article"] else self.min_pages
        )
        return node["pages"] >= required_pages and not node["is_title"]

    def _informative(self, node: dict, importance: float) -> float:
        return node["chars"] if importance >= self.threshold else 0

    def _markup_weights(self, tree: list[dict]) -> list[float]:
        boilerplate_flags = []
        for node in tree:
            boilerplate_flags.append(
                node["is_furniture"]
                or bool(boilerplate_flags and boilerplate_flags[node["parent"]])
            )
        chars = Counter()
        for node, is_boilerplate in zip(tree, boilerplate_flags):
            chars[node["in_article"]] += 0 if is_boilerplate else node["chars"]
        has_article = chars[True] > chars[False] or any(
            node["is_title"] for node in tree
        )

        def get_weight(node: dict, is_boilerplate: bool) -> float:
            if is_boilerplate or (has_article and not node["in_article"]):
                return self.furniture_weight
            return 1 if node["in_article"] else 1 - node["link_share"]

        return list(map(get_weight, tree, boilerplate_flags))


def outline_pages(pages: DataFrame) -> DataFrame:
    """Return the DOM trees of each host's deduplicated pages, with text replaced by hashes."""

    def summarize_node(node: Node) -> tuple:
        chars_by_hash = Counter()
        for run in node.runs:
            # Mask numbers so dates and counters don't make short template lines unique per page.
            chars_by_hash[
                hash_text(
                    _NUMBER_PATTERN.sub("0", run)
                    if len(run) < _SHORT_RUN_CHARS
                    else run
                )
            ] += len(run)
        return (
            node.key,
            hash_text(" ".join(node.children)),
            node.link_chars,
            list(chars_by_hash.items()),
        )

    def outline_page(page: Page) -> tuple:
        tree = [
            (n.key, n.parent, n.in_article, n.is_title, n.is_furniture)
            for n in page.nodes
        ]
        nodes = list(map(summarize_node, page.nodes))
        return page.layout(), hash_text(str(nodes)), tree, nodes

    def outline_block(block: pa.RecordBatch) -> tuple:
        return tuple(zip(*map(outline_page, _parse_pages(block))))

    outlines = map_blocks(
        _prepare_pages(pages).select("site", "text"), _OUTLINES_SCHEMA, outline_block
    )
    return materialize(outlines.dropDuplicates(["layout", "content"]), "outlines")


def build_style_trees(outlines: DataFrame) -> DataFrame:
    """Compute the page count, style count, mean text length and entropies of each site's nodes.

    ``presentation`` is the entropy of a node's child layouts, and ``content`` is the
    length-weighted entropy of its text runs. Both use the node's page count as the logarithm base,
    so 1 means the node differs on every page.
    """
    nodes = outlines.select(inline("nodes"))
    presentation_stats = (
        nodes.groupBy("node", "style")
        .agg(count("*").alias("pages"), F.sum("link_chars").alias("link_chars"))
        .groupBy("node")
        .agg(
            F.sum("pages").alias("pages"),
            count("*").alias("styles"),
            F.sum("link_chars").alias("link_chars"),
            expr("sum(pages * ln(pages)) / sum(pages)").alias("style_sharing"),
        )
    )
    content_stats = (
        nodes.select("node", inline("runs"))
        .groupBy("node", "run")
        .agg(count("*").alias("pages"), F.sum("chars").alias("chars"))
        .groupBy("node")
        .agg(
            F.sum("chars").alias("all_chars"),
            expr("sum(chars * ln(pages)) / sum(chars)").alias("run_sharing"),
        )
    )
    return presentation_stats.join(content_stats, "node", "left").selectExpr(
        "node",
        "pages",
        "styles",
        "coalesce(all_chars / pages, 0) AS chars",
        "coalesce(link_chars / all_chars, 0) AS link_share",
        "1 - coalesce(try_divide(style_sharing, ln(pages)), 0) AS presentation",
        "1 - coalesce(try_divide(run_sharing, ln(pages)), 0) AS content",
    )


def extract_main_text(
    pages: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Extract each page's main text from ``html``, returning ``page_id``, ``url`` and ``text``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by newlines in document order; ``<br>`` ends a block. Null HTML, or HTML with
    no main text, yields an empty string. A page whose URL has no host is treated as its own site.
    Duplicate pages each get an output row but count only once in the site statistics.
    """
    outlines = outline_pages(pages)
    node_stats = materialize(build_style_trees(outlines), "style-trees")
    layouts = outlines.select("layout", posexplode("tree")).select(
        "layout", "pos", "col.*"
    )
    layout_nodes = lookup_join(
        layouts.distinct(),
        node_stats,
        "node",
        counts=node_stats.select("node", "pages"),
    )
    node_struct = struct(
        "pos", *(name for name in layout_nodes.columns if name not in ("layout", "pos"))
    )
    trees = layout_nodes.groupBy("layout").agg(
        sort_array(collect_list(node_struct)).alias("tree")
    )

    @arrow_udf("array<int>")
    def find_noisy_nodes(batch: pa.Array) -> pa.Array:
        return pa.array(
            [config.noisy_nodes(tree.as_py()) for tree in batch], pa.list_(pa.int32())
        )

    def extract_text_blocks(batch: pa.RecordBatch) -> tuple:
        parsed_pages = [(page.layout(), page.blocks) for page in _parse_pages(batch)]
        return batch["page_id"], batch["url"], *zip(*parsed_pages)

    noisy_nodes_df = materialize(
        trees.select("layout", find_noisy_nodes("tree").alias("noisy")), "noise"
    )
    id_type = pages.schema["page_id"].dataType.simpleString()
    parsed_df = map_blocks(
        _prepare_pages(pages),
        f"page_id {id_type}, url string, {_BLOCKS_SCHEMA}",
        extract_text_blocks,
    )
    content_blocks = F.filter(
        "blocks", lambda block: ~array_contains("noisy", block["node"])
    )
    return lookup_join(parsed_df, noisy_nodes_df, "layout").select(
        "page_id", "url", array_join(content_blocks["text"], "\n").alias("text")
    )


def _prepare_pages(pages: DataFrame) -> DataFrame:
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    site = xxhash64(coalesce(host, sanitize_text("html")))
    return pages.select(
        "page_id", "url", site.alias("site"), sanitize_text("html").alias("text")
    )


def _parse_pages(block: pa.RecordBatch) -> Iterator[Page]:
    return map(Page, block["site"].to_pylist(), block["text"].to_pylist())
