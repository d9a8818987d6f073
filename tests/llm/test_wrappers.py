from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastegrid.llm.html_tree import (
    match_trees,
    pack,
    parse_html,
    iter_text_slots,
    unpack,
)
from tastegrid.llm.wrappers import extract_text, induce_wrappers
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def generate_article(page_id):
    shared_lines = ["A line that half of the articles share."] * (page_id % 2)
    return [
        f"Title {page_id}",
        *(generate_text(100 * page_id + i, 20) for i in range(1 + page_id % 4)),
        *shared_lines,
    ]


def generate_non_semantic_html(page_id):
    """Generate a page with no semantic tags or class names that identify its boilerplate."""
    title, *paragraphs = generate_article(page_id)
    optional_banner = '<div class="k0">Our winter sale is on</div>' * (page_id % 3 == 0)
    return (
        f'<body>{optional_banner}<div class="k1"><div>Home</div><div>About us</div></div>'
        f'<div class="k2">Buy product number {page_id % 3}</div>'
        f'<div class="k3"><h1>{title}</h1>{"".join(f"<p>{text}" for text in paragraphs)}<p>Tell your friends</div>'
        f'<div class="k4"><a href="/next">{generate_text(-page_id - 7777, 4)}</a></div><div>Imprint</div></body>'
    )


def generate_site_pages(host, page_ids):
    return [
        (
            page_id,
            f"https://{host}/{page_id}?from=feed",
            generate_non_semantic_html(page_id),
        )
        for page_id in page_ids
    ]


def collect_texts(df):
    return [row.text for row in sorted(df.collect())]


def extract_visible_text(html):
    return [node.text for node in parse_html(html).walk() if node.text]


def test_wrapper_induction_removes_boilerplate_without_markup_hints(spark, as_if_large):
    extracted_df = extract_text(
        table(spark, generate_site_pages("news.example", range(12)), PAGES_SCHEMA),
        trust_markup=False,
    )
    assert collect_texts(extracted_df) == [
        "\n".join(generate_article(page_id)) for page_id in range(12)
    ]


@pytest.mark.parametrize("siblings", [13, 100])
def test_extracts_article_among_many_similar_siblings(spark, siblings):
    def generate_page(page_id):
        boilerplate = "".join(
            f'<div class="k{i}">Department {i}</div>' for i in range(siblings - 4)
        )
        return generate_non_semantic_html(page_id).replace(
            "<div>Imprint", f"{boilerplate}<div>Imprint"
        )

    pages_df = table(
        spark,
        [
            (page_id, "https://news.example/", generate_page(page_id))
            for page_id in range(12)
        ],
        PAGES_SCHEMA,
    )
    assert collect_texts(extract_text(pages_df, trust_markup=False)) == [
        "\n".join(generate_article(page_id)) for page_id in range(12)
    ]


def test_long_disjoint_lists_are_aligned_from_both_ends():
    page, template = (
        parse_html("".join(f"<div>{i} of {count}</div>" for i in range(count)))
        for count in (5000, 4000)
    )
    mapping = match_trees(page, template)[1]
    assert (len(mapping), mapping[0][0], mapping[4999][0]) == (4000, 0, 3999)


def test_existing_wrappers_apply_only_to_new_pages_from_same_host(spark):
    wrappers = induce_wrappers(
        table(spark, generate_site_pages("news.example", range(12)), PAGES_SCHEMA)
    )
    new_pages_df = table(
        spark,
        generate_site_pages("user@NEWS.example:8080", [40])
        + generate_site_pages("other.example", [41]),
        PAGES_SCHEMA,
    )
    same_host_text, other_host_text = collect_texts(
        extract_text(new_pages_df, wrappers)
    )
    assert same_host_text == "\n".join(generate_article(40))
    assert "Imprint" in other_host_text


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    body = "".join(f"<p>{generate_text(i)}</p>" for i in range(6))
    exact_duplicates = [
        (i, "http://a.example/", f"<nav>menu {i}</nav><div>{body}</div>")
        for i in range(4)
    ]
    near_duplicates = [
        (4 + i, "http://b.example/", f"<div><h1>Same</h1>{body}<p>edit {i}</p></div>")
        for i in range(4)
    ]
    texts = collect_texts(
        extract_text(table(spark, exact_duplicates + near_duplicates, PAGES_SCHEMA))
    )
    assert [text.count("\n") + 1 for text in texts] == [6] * 4 + [8] * 4


def test_tree_matching_preserves_order_and_skips_optional_elements():
    template = parse_html("<div>menu</div><div><p>one</p></div><div>imprint</div>")
    page = parse_html(
        "<div>sale</div><div>menu</div><div><p>two</p><p>three</p></div><section></section><div>imprint</div>"
    )
    _, mapping = match_trees(page, unpack(pack(template)))
    assert {
        page_index: template_index
        for page_index, (template_index, _) in mapping.items()
    } == {1: 0, 2: 1, 4: 2}


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a &amp;amp; b&#33; &lt;i&gt;\n\t c&nbsp;d<b>e</b></p>",
            ["a &amp; b! <i> c de"],
        ),
        (
            '<title>t</title><script>var p="</p>";</script><style>p{}</style><!-- <p>x --><p><b>1<br><p>2',
            ["1", "2"],
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>a</aside><form>f</form><footer>c</footer>",
            ["text"],
        ),
        (
            '<div id="cookie-bar">c</div><div class="has-sidebar">text</div><div role="navigation">n</div>',
            ["text"],
        ),
        (
            '<div>x</div><article><header><h1>t</h1></header>a <i class="ad">b</i>c<ol class="comments"><li>d',
            ["t", "a c"],
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};<![odd]>", ["A \ufffd"]),
        (
            "<form><div><h1>whole page</h1><button>send</button></div></form>",
            ["whole page"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></div></div>f",
            list("abcdef"),
        ),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_html_like_a_browser(html, blocks):
    assert extract_visible_text(html) == blocks


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            '<div class="content-sidebar-wrap"><main>text</main><div class="sidebar">s</div></div>',
            ["text"],
        ),
        (
            '<div class="nav-open"><nav>n</nav><article><div class="post-header"><h1>t</h1></div>text',
            ["t", "text"],
        ),
        (
            '<div class="sidebar"><article><h1>teaser</h1></article></div><div><h1>t</h1>text</div>',
            ["t", "text"],
        ),
        ("<aside><article><h1>teaser</h1></article></aside><div>text</div>", ["text"]),
        (
            '<p>text<div id="comments"><article><h1>a</h1></article><article><h1>b</h1></article></div>',
            ["text"],
        ),
        (
            '<h2 id="related-work">Related work</h2><p>text<h2 class="related">Read on</h2>',
            ["Related work", "text"],
        ),
        ('<pre>x = 1 <span class="comment"># why</span></pre>', ["x = 1 # why"]),
    ],
)
def test_keeps_content_with_boilerplate_like_class_or_id(html, blocks):
    assert extract_visible_text(html) == blocks


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<div>one<button>send</div><p>two", ["one", "two"]),
        ("<div>one<select><option>a<option>b</div><p>two", ["one", "two"]),
        (
            "<div>one <noscript><div>enable</div> scripts</p></noscript>two</div>",
            ["one two"],
        ),
        (
            "<p>one</p><video><source src=v><p>Cannot play this</p></video><canvas>No canvas</canvas>two",
            ["one", "two"],
        ),
        ('<p hidden>a</p><p STYLE="Display: None">b</p><p>text', ["text"]),
        (
            '<div class="hasComments">text</div><div class="commentList">c</div><div id="sideBar">s</div>',
            ["text"],
        ),
    ],
)
def test_drops_non_content_elements_and_keeps_following_text(html, blocks):
    assert extract_visible_text(html) == blocks


def test_thousands_of_distinct_siblings_are_kept_but_excluded_from_layout():
    names = ["".join(letters) for letters in product("bcfgjkpq", repeat=4)]
    page = parse_html(
        "<div>menu</div>"
        + "".join(f'<section id="{name}">{name}</section>' for name in names)
    )
    assert page.layout() == [0]
    assert [
        block.text for _, _, block in iter_text_slots(page, match_trees(page, page)[1])
    ] == ["menu", *names]


@given(
    st.lists(
        st.sampled_from(
            [*'< > </ <![ <!-- p div script &# =" é'.split(), " ", "9" * 5000]
        )
    )
)
def test_parses_malformed_html_without_error(fragments):
    parse_html("".join(fragments))


def test_handles_edge_case_rows(spark):
    long_page = "<div>" * 3000 + "".join(f"<div>line {i}</div>" for i in range(5000))
    rows = [
        (1, None, "<p>no url</p>"),
        (2, "junk", None),
        (None, "", ""),
        *[(3, "http://a.example", long_page)] * 2,
    ]
    extracted_rows = extract_text(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA))
    ).collect()
    assert preserves_conflicting_columns(extracted_rows)
    long_text = "\n".join(f"line {i}" for i in range(5000))
    assert sorted(row.text for row in extracted_rows) == [
        "",
        "",
        long_text,
        long_text,
        "no url",
    ]
    assert extract_text(table(spark, [], PAGES_SCHEMA)).collect() == []
