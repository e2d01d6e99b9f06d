"""Extract main text by removing template content detected with a site style tree (Yi, Liu and Li, 2003).

Each host's DOM trees are merged with a distributed node count. An element is important if the layout of
its children varies across pages, and a text node is important if its text varies across pages.
"""

from collections import defaultdict
from collections.abc import Iterator, Set
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from cohortlens.llm.dom import Block, Element, Page, stable_hash
from cohortlens.llm.frames import join_lookup, url_host
from cohortlens.llm.furniture import (
    find_article_elements,
    find_boilerplate_elements,
    find_articles_with_headline,
)
from cohortlens.storage import materialize, scratch_folder

# Maximum size of the noisy node list joined to every page of a host. Hosts above this limit use per-page lists.
MAX_SHARED_NODES = 512

_NODE_OCCURRENCES_TYPE = pa.list_(
    pa.struct(
        {
            "node": pa.int64(),
            "parent": pa.int64(),
            "is_text": pa.bool_(),
            "variant": pa.int64(),
            "weight": pa.float64(),
            "linked": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class TreeSettings:
    """Noise detection settings. A branch is noise if every node's importance (0 to 1) is below ``threshold``.

    Nodes that appear on at least ``min_pages`` pages are scored, regardless of host size. Less frequent nodes
    are treated as content, even inside a noisy branch.
    """

    threshold: float = 0.5
    min_pages: int = 4

    def __post_init__(self):
        if self.min_pages < 2:
            raise ValueError("min_pages must be at least 2")


def _text_node_id(element: Element) -> int:
    return ~element.node


def _iter_node_occurrences(page: Page) -> Iterator[tuple]:
    """Yield one row per node and variant. A variant is a hash of the child layout, or of the text without digits.

    Only the first row for each node has a weight, equal to 1 divided by its parent's child count.
    """
    children = defaultdict(dict)
    text_variants = defaultdict(dict)
    for element, text, linked in page.blocks:
        node = _text_node_id(element)
        text_variants[node][
            xxh3_64_intdigest(text.encode().translate(None, b"0123456789")) >> 1
        ] = linked
        while element and node not in children[element.node]:
            children[element.node][node] = None
            node, element = element.node, element.parent
    for parent, nodes in children.items():
        for node in nodes:
            variants = text_variants.get(node) or {
                stable_hash(str(list(children[node]))): False
            }
            weight = 1 / len(nodes)
            for variant, linked in variants.items():
                yield node, parent, node in text_variants, variant, weight, linked
                weight = None


def _select_host_and_html(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    return pages.select(
        url_host(url_col).alias("host"), F.coalesce(html_col, F.lit("")).alias("html")
    ).dropna()


def build_site_style_trees(
    pages: DataFrame,
    settings: TreeSettings = TreeSettings(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one row per scored node in each host's style tree, with its ``parent`` and node-level ``importance``.

    An element's importance is the entropy of its child layouts. A text node's importance is one minus the mean
    entropy of its texts across pages, scaled down by the fraction of those texts that are link-only.
    """

    @F.arrow_udf(from_arrow_type(_NODE_OCCURRENCES_TYPE))
    def extract_node_occurrences(htmls: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(
                    [list(_iter_node_occurrences(Page(html.as_py())))],
                    _NODE_OCCURRENCES_TYPE,
                )
                for html in htmls
            ]
        )

    host_pages = _select_host_and_html(pages, url_col, html_col)
    node_key_cols = ["host", "node", "parent", "is_text"]
    variants = (
        host_pages.select("host", F.inline_outer(extract_node_occurrences("html")))
        .groupBy(*node_key_cols, "variant", "linked")
        .agg(
            F.count("*").alias("seen"),
            F.count("weight").alias("pages"),
            F.sum("weight").alias("weight"),
        )
    )
    content_score = (
        "(1 - try_divide(avg(ln(seen)), ln(sum(pages)))) * avg(int(NOT linked))"
    )
    presentation_score = (
        "1 - try_divide(sum(seen * ln(seen)), sum(seen) * ln(sum(seen)))"
    )
    nodes = variants.groupBy(*node_key_cols).agg(
        F.sum("pages").alias("pages"),
        F.sum("weight").alias("weight"),
        F.count("*").alias("variants"),
        F.expr(f"round(IF(is_text, {content_score}, {presentation_score}), 9)").alias(
            "importance"
        ),
    )
    return nodes.where(F.col("pages") >= settings.min_pages)


def find_noisy_text_nodes(trees: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``host`` and ``node`` of each text node in a noisy branch.

    Text nodes are the leaves. A branch is noisy only if all its leaves are, and a noisy leaf is itself a noisy
    branch. Filtering the leaves is therefore enough, and importance never needs to propagate up the tree.
    """
    return trees.where(
        F.col("is_text") & (F.col("importance") < settings.threshold)
    ).select("host", "node")


def _restrict_to_article(
    page: Page, candidates: list[Block], content: list[Block]
) -> list[Block]:
    """Restrict the content blocks to a marked-up article if it contains the headline or most of their text."""
    article = find_articles_with_headline(page)
    if not any(
        block.element in article and block.element.tag != "h1" for block in candidates
    ):
        article = find_article_elements(page)
    article_blocks = [
        block for block in content or candidates if block.element in article
    ]
    has_most_text = 2 * sum(len(block.text) for block in article_blocks) > sum(
        len(block.text) for block in content
    )
    if not content or any(block.element.tag == "h1" for block in article_blocks):
        return article_blocks
    return [
        block
        for block in content
        if not has_most_text or block.element in article or block.element.tag == "h1"
    ]


def main_text(page: Page, noisy_nodes: Set[int], trust_markup: bool) -> str:
    boilerplate = find_boilerplate_elements(page) if trust_markup else set()
    candidates = [block for block in page.blocks if block.element not in boilerplate]
    content = [
        block for block in candidates if _text_node_id(block.element) not in noisy_nodes
    ]
    return "\n".join(
        block.text
        for block in (
            _restrict_to_article(page, candidates, content) if trust_markup else content
        )
    )


def _page_key(host: Column, html: Column) -> Column:
    """Build a page's join key. Hash collisions are harmless, as they only add noisy nodes from the same host."""
    return F.struct(host.alias("host"), F.xxhash64(html).alias("html_hash"))


def _collect_noise_by_page(host_pages: DataFrame, noisy_nodes: DataFrame) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def get_text_nodes(htmls: pa.Array) -> pa.Array:
        node_ids = (
            list({_text_node_id(block.element) for block in Page(html.as_py()).blocks})
            for html in htmls
        )
        return pa.array(node_ids, pa.list_(pa.int64()))

    page_key = _page_key(F.col("host"), F.col("html")).alias("page")
    nodes = host_pages.select(
        "host", page_key, get_text_nodes("html").alias("node")
    ).withColumn("node", F.explode_outer("node"))
    return (
        nodes.join(noisy_nodes, ["host", "node"])
        .groupBy("page")
        .agg(F.collect_set("node").alias("noise"))
    )


def _build_noise_lookups(
    host_pages: DataFrame, noisy_nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize two noisy node lookups: by host for hosts within ``MAX_SHARED_NODES``, and by page for the rest."""
    with scratch_folder(host_pages.sparkSession, "style-tree") as scratch_dir:
        noisy_nodes = materialize(noisy_nodes, scratch_dir)
        large_hosts = materialize(
            noisy_nodes.groupBy("host")
            .count()
            .where(F.col("count") > MAX_SHARED_NODES),
            scratch_dir,
        )
        by_host = (
            noisy_nodes.join(large_hosts, "host", "left_anti")
            .groupBy("host")
            .agg(F.collect_list("node").alias("noise"))
        )
        return materialize(by_host), materialize(
            _collect_noise_by_page(
                host_pages.join(large_hosts, "host", "left_semi"), noisy_nodes
            )
        )


def _main_texts(html: Column, noisy_nodes: Column, trust_markup: bool) -> Column:
    @F.arrow_udf("string")
    def extract_texts(htmls: pa.Array, noise_lists: pa.Array) -> pa.Array:
        pages = (Page(html.as_py() or "") for html in htmls)
        texts = (
            main_text(page, set(noise.as_py() or ()), trust_markup)
            for page, noise in zip(pages, noise_lists)
        )
        return pa.array(texts, pa.string())

    return extract_texts(html, noisy_nodes)


def extract_main_text(
    pages: DataFrame,
    settings: TreeSettings = TreeSettings(),
    trust_markup: bool = True,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's content after removing its host's noisy branches.

    Blocks are joined with LF in document order, with character references decoded and whitespace collapsed to
    single spaces; ``<br>`` ends a block. With ``trust_markup``, elements marked up as menus, ads, forms or
    comments are also removed, as is content outside a marked-up article. That article is used as a fallback
    if no other text would remain.

    Null or empty HTML produces an empty string. HTML is parsed in full regardless of length, depth or validity.
    Pages with no host, or whose host has too few pages, have no style tree and rely on markup alone. Duplicate
    rows count as separate pages and get identical text. Nodes whose importance equals the threshold are kept.

    Building the trees shuffles only hashes, keyed by host, node and variant, so large hosts do not cause skew.
    Pages are parsed again to apply the style trees, which is cheaper than persisting their DOM trees. No tree is
    collected on a single machine. Pages are shuffled only if the noise lookups are too large to broadcast.
    """
    noisy_nodes = find_noisy_text_nodes(
        build_site_style_trees(pages, settings, url_col, html_col), settings
    )
    by_host, by_page = _build_noise_lookups(
        _select_host_and_html(pages, url_col, html_col), noisy_nodes
    )
    joined, host_noise = join_lookup(pages, url_host(url_col), by_host)
    joined, page_noise = join_lookup(
        joined, _page_key(url_host(url_col), F.col(html_col)), by_page
    )
    texts = _main_texts(
        F.col(html_col), F.coalesce(host_noise, page_noise), trust_markup
    )
    return joined.withColumn("text", texts).drop(host_noise, page_noise)
