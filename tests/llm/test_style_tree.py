import math
import random
from string import ascii_lowercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm.dom import Page
from cohortlens.llm.style_tree import (
    extract_main_text,
    main_text,
    build_site_style_trees,
)
from tests.llm.corpus import (
    make_corpus_table,
    extra_columns_preserved,
    with_extra_columns,
    generate_words,
)
from tests.rows import column


def generate_sentence(rng: random.Random) -> str:
    return " ".join(generate_words(rng, 12))


def generate_unlabelled_page(
    rng: random.Random, page_index: int, paragraphs: list[str]
) -> str:
    """Generate a page without semantic markup, so the article can only be identified by comparing pages."""
    article = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f"<div><div>Welcome to our site</div><ul><li>Home<li>About</ul></div><div>Buy brand {'AB'[page_index % 2]}</div>"
        f"<div><div>{article}</div><div>Read {page_index * 37} times</div></div>"
        f"<div><p><a href=/1>{generate_sentence(rng)}</a><p><a href=/2>{generate_sentence(rng)}</a></div>Imprint"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a\n  b<b>c</b> &amp;lt; &#233;&nbsp;&copy;<p> <p>d<br>e",
            "a bc &lt; é ©\nd\ne",
        ),
        (
            "<title>t</title><script>x='</p><p>no'</script><STYLE>p{}</STYLE><!-- <p>no -->1 < 2",
            "1 < 2",
        ),
        ('<div title="a > b">x<div>y</div>z</span></p></div></div>', "x\ny\nz"),
        ("<table><tr><td>a<td>b<tr><td><ul><li>c<li>d</table>e", "a\nb\nc\nd\ne"),
        (
            "<p>a<svg><svg></svg><text>no</text></svg><button>no</button>b<svg/>c<a href='",
            "abc",
        ),
        (
            "<header>site</header><article><header><h1>T</h1></header>x<footer>no</footer></article>",
            "T\nx",
        ),
        (
            "<div class='has-sidebar'>x<div id=cookieNotice>no</div><div class='a comment-list'>no</div></div>",
            "x",
        ),
        (
            "<nav>no</nav><p hidden>no<p style='display: none'>no<p role=navigation>no<form>no</form>x",
            "x",
        ),
        (
            "<form><div class=sidebar-layout><h1>Title</h1>The text<aside>no</aside></div></form>",
            "Title\nThe text",
        ),
        (
            "<article><h1>Title</h1>Short</article><div class=x7>A reader's far longer remark</div>",
            "Title\nShort",
        ),
        (
            "<h1>Title</h1><main>The text of the article</main><div>Remark</div>",
            "Title\nThe text of the article",
        ),
        (
            "<div>The text is not declared</div><article>Teaser</article>",
            "The text is not declared\nTeaser",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            "<p>a<span hidden>no<span>no</span>no</span>b <i class='x ad'>no</i><cookie-banner>no</cookie-banner>",
            "ab",
        ),
        (
            "<a class=skip-link href=#m>no</a><pre>x <span class=comment># why</span></pre>",
            "x # why",
        ),
        ("<nav><button><div>no</div>no</nav><div><svg><path></div><p>story", "story"),
        (
            "<article><h2 id=related-work>Related work</h2><p>x<h2>Comments</h2><p>y",
            "Related work\nx\nComments\ny",
        ),
        (
            "<div class='post comments-open'><p>story</div><div><h3>Comments (2)</h3><p>no<p>no</div>",
            "story",
        ),
        (
            "<div class=content-sidebar-wrap><article><h2>T</h2>story</article><div class=sidebar>no</div>",
            "T\nstory",
        ),
        (
            "<article>story</article><div class=comments><article>A reader's far longer remark</article>",
            "story",
        ),
        (
            "<main><article><h1>T</h1>story</article><div><article>A reader's remark</article></div>",
            "T\nstory",
        ),
        ("<main><article><h1>T</h1></article><div>story</div></main>", "T\nstory"),
        ("<html hidden><body style='display:none'><p>story", "story"),
    ],
    ids=range(23),
)
def test_extracts_main_text_from_single_page(html, text):
    assert main_text(Page(html), set(), trust_markup=True) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> </li> <ul> </ul> <td> <tr> </table> <div> </div> <b> <br> x".split()
        )
    )
)
def test_preserves_all_text_in_malformed_html(fragments):
    assert "".join(
        block.text for block in Page("".join(fragments)).blocks
    ) == "x" * fragments.count("x")


def test_style_tree_extracts_articles_per_host_without_markup_hints(spark):
    rng = random.Random(1)
    articles = [
        [generate_sentence(rng) for _ in range(rng.randint(1, 5))]
        + ["Said often."] * (n % 3 == 0)
        for n in range(40)
    ]
    articles += [articles[0]] * 20
    pages = [
        (n, f"https://a.example/{n}", generate_unlabelled_page(rng, n, article))
        for n, article in enumerate(articles)
    ]
    # The second host's content has the same DOM path as the first host's banner.
    other_host_texts = [generate_sentence(rng) for _ in range(5)] + [
        "Welcome to our site"
    ]
    pages += [
        (100 + n, "http://b.example", f"<div><div>{text}</div></div>Bye")
        for n, text in enumerate(other_host_texts)
    ]
    result = extract_main_text(
        make_corpus_table(spark, "pages", pages), trust_markup=False
    )
    assert column(result, "text", "page_id") == [
        *map("\n".join, articles),
        *other_host_texts,
    ]


@pytest.mark.parametrize(
    "menu_items", [1, 40], ids=["few noisy nodes", "many noisy nodes"]
)
def test_removes_boilerplate_from_every_layout_of_a_large_host(spark, menu_items):
    rng = random.Random(2)
    layouts = [*ascii_lowercase * 4]
    articles = [generate_sentence(rng) for _ in layouts]
    menu = "<div>Menu item</div>" * menu_items
    html_pages = [
        f"<div class={layout}>{menu}<p>{text}</p>Imprint</div>"
        for layout, text in zip(layouts, articles)
    ]
    pages = [
        (n, "http://a.example", html)
        for n, html in enumerate([*html_pages, html_pages[0], None])
    ]
    pages += [(200, "http://b.example", "<div class=a>Imprint</div>")]
    result = extract_main_text(make_corpus_table(spark, "pages", pages))
    assert column(result, "text", "page_id") == [*articles, articles[0], "", "Imprint"]


@pytest.mark.parametrize("count", [1, 4], ids=["too rare to judge", "judged"])
def test_preserves_rare_content_within_a_template(spark, count):
    rng = random.Random(3)
    articles = [generate_sentence(rng) for _ in range(count)] + [""] * 200
    pages = [
        (n, "http://a.example", f"<div><div>Banner</div><p>{text}</div>")
        for n, text in enumerate(articles)
    ]
    assert (
        column(
            extract_main_text(make_corpus_table(spark, "pages", pages)),
            "text",
            "page_id",
        )
        == articles
    )


def test_matches_reference_subtree_pruning_by_composite_importance(spark):
    rng = random.Random(4)

    def generate_subtree(path: str) -> str:
        if len(path) == 4:
            return (
                generate_sentence(rng)
                if path.startswith("aa") or path.endswith("cc")
                else "Template"
            )
        child_classes = [
            name
            for name, probability in zip("abc", (0.95, 0.9, 0.1))
            if rng.random() < probability
        ]
        return "".join(
            f"<div class={name}>{generate_subtree(path + name)}</div>"
            for name in child_classes
        )

    html_pages = [generate_subtree("") for _ in range(150)]
    pages = make_corpus_table(
        spark,
        "pages",
        [(n, "http://a.example", html) for n, html in enumerate(html_pages)],
    )
    tree = build_site_style_trees(pages).collect()
    noisy_nodes = set()

    def score_and_mark_noise(node) -> float:
        children = [child for child in tree if child.parent == node.node]
        descendant_importance = (
            1
            - sum(
                child.weight * (1 - score_and_mark_noise(child)) for child in children
            )
            / node.pages
        )
        descendant_weight = 0 if node.is_text else 0.9**node.variants
        importance = (
            1 - descendant_weight
        ) * node.importance + descendant_weight * descendant_importance
        noisy_weight = sum(
            child.weight for child in children if child.node in noisy_nodes
        )
        if importance < 0.5 and (
            node.is_text or math.isclose(noisy_weight, node.pages)
        ):
            noisy_nodes.add(node.node)
        return importance

    def is_pruned(element) -> bool:
        return element is not None and (
            element.node in noisy_nodes or is_pruned(element.parent)
        )

    for root in (node for node in tree if node.parent == 0):
        score_and_mark_noise(root)
    assert any(node.node in noisy_nodes and not node.is_text for node in tree)
    expected_blocks = [
        [
            text
            for element, text, _ in Page(html).blocks
            if ~element.node not in noisy_nodes and not is_pruned(element)
        ]
        for html in html_pages
    ]
    assert column(extract_main_text(pages, trust_markup=False), "text", "page_id") == [
        *map("\n".join, expected_blocks)
    ]


def test_node_importance_matches_expected_entropy(spark):
    bodies = ["<p>same", "<p>same", "<p>same", "<p>other</p><h2>rare</h2>"]
    pages = make_corpus_table(
        spark,
        "pages",
        [(1, "http://a.example", f"<div>{body}</div>") for body in bodies],
    )
    layout_entropy = -(0.75 * math.log(0.75, 4) + 0.25 * math.log(0.25, 4))
    text_importance = 1 - math.log(3, 4) / 2
    assert column(
        build_site_style_trees(pages), "importance", "importance"
    ) == pytest.approx([0, layout_entropy, text_importance])


def test_handles_edge_case_pages(spark):
    paragraphs = [f"paragraph {'x' * (i % 50)}y" for i in range(30_000)]
    duplicate_page = (
        5,
        "http://copies.example",
        "<nav>menu</nav><div>notice</div><article>story</article>",
    )
    pages = [
        (1, "http://a.example", None),
        (2, "http://a.example", ""),
        (None, None, "<nav>menu</nav>body"),
    ]
    pages += [
        (3, "not an address", "plain"),
        (4, "http://a.example", "<p>".join(paragraphs)),
        *[duplicate_page] * 6,
    ]
    extra_columns = ("host", "noise", "lookup_value")
    result = extract_main_text(
        with_extra_columns(
            make_corpus_table(spark, "pages", pages), *extra_columns, "text"
        )
    )
    assert column(result, "text", "page_id") == [
        "body",
        "",
        "",
        "plain",
        "\n".join(paragraphs),
        *["story"] * 6,
    ]
    assert extra_columns_preserved(result, *extra_columns)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_corpus_table(spark, "pages", [])).collect() == []
