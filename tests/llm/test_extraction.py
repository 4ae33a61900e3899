"""Tests for main text extraction on synthetic sites with known article text."""

import html
import math
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimlens.llm import extraction, page_pruning, queries
from claimlens.llm.page_outline import Outline
from claimlens.sources.tables import table_path
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows
from tests.llm import corpus

PAGE_SCHEMA = "page_id bigint, url string, html string"

# On these sites, only the style tree can distinguish articles from repeated boilerplate.
NON_SEMANTIC_TEMPLATES = {
    "opaque": """<div class=q1>{menu}</div><div class=w><div class=e><h1>{title}</h1>{body}<div class=z>{notice}</div>
                 </div><div class=r><p>{legal}</p></div></div><div class=t>{advert}</div>""",
    "bare": "<div>{menu}</div><div><p>{legal}</div><div><h1>{title}</h1>{body}</div><div>{notice}</div>",
    "table": "<table><tr><td colspan=2>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>{legal}</table>",
    "apart": """<div id=a><h1>Our site</h1>{menu}</div><div id=b><h1>{title}</h1><div class=k>{notice}</div>
                <div class=m>{body}</div><div class=n>{remarks}</div></div><p>{legal}</p>""",
}
SEMANTIC_TEMPLATES = {
    "semantic": """<header><h1>Our site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>
                   <aside>{advert}</aside>{body}<footer>{advert}</footer></article>
                   <section id=comments><article><p>{rant}</p></article></section></main><footer>{legal}</footer>""",
    "named": """<form><div class="page has-sidebar"><div id=cookieNotice>{notice}</div><div class=post><h1>{title}</h1>
                <div class=ad-slot>{advert}</div>{body}<form>{advert}<button>Go</button></form>{menu}</div>
                <div class=comment-list><p>{rant}</p></div><div class=sidebar>{advert}</div></div></form>""",
}

# Articles whose markup resembles boilerplate, each paired with the parts of its expected text.
MISLEADING_TEMPLATES = {
    "state": (
        '<article class="post comments-open"><h2>{title}</h2>{body}</article>',
        "title body",
    ),
    "form": (
        "<form id=aspnetForm>{menu}<div><h2>{title}</h2>{body}</div><div>{notice}</div></form>",
        "title body",
    ),
    "words": (
        """<article><h1>{title}</h1>{body}<section id=related-work><h2>Also</h2><p>{closing}</p></section>
        <h2 id=social-security>Also</h2><div class=ad>{advert}</div><table class=share-price><tr><th>Also<td>{closing}
        </table><div class=comments><p>{rant}</p></div></article>""",
        "title body Also closing Also Also closing",
    ),
    "boxed": (
        "<div><h1>{title}</h1>{body}<div class=related-work><p>{closing}</p></div></div>",
        "title body closing",
    ),
    "header": (
        "<article><header><h2>{title}</h2></header>{body}</article>",
        "title body",
    ),
    "split": (
        """<div><h2>{title}</h2><div class=text>{body}{body}</div><div class=advert>{advert}</div>
        <div class=text><p>{closing}</p></div></div>""",
        "title body body closing",
    ),
    "only": ("<div class=promo>{body}</div>", "body"),
}


def _make_page(template, seed):
    title = corpus.prose(5, seed)
    lines = [corpus.prose(30, 1000 * seed + line) for line in range(1, 3 + seed % 4)]
    items = ["Same on each page", corpus.prose(4, -seed - 5000)] * (seed % 2)
    parts = {
        "title": title,
        "body": "".join(f"<p>{line}</p>" for line in lines)
        + f"<ul>{''.join(f'<li>{item}' for item in items)}</ul>",
        "menu": f"<ul>{''.join(f'<li><a href=/{k}>{corpus.prose(2, seed + k)}</a>' for k in range(5))}</ul>",
        "notice": corpus.prose(15, 0, "zo"),
        "legal": corpus.prose(200, 0, "zo"),
        "advert": corpus.prose(8, seed, "zo"),
        # Synthetic reader comments.
        "remarks": "".join(
            f"<div class=v><p>{corpus.prose(25, seed + k, 'zo')}</p></div>"
            for k in range(seed % 7)
        ),
        "rant": corpus.prose(400, seed, "zo"),
        "closing": corpus.prose(6, seed + 9000),
    }
    markup, expected_parts = (
        (template, "title body") if isinstance(template, str) else template
    )
    texts = parts | {"body": "\n".join([*lines, *items])}
    return markup.format(**parts), "\n".join(
        texts.get(part, part) for part in expected_parts.split()
    )


def _make_site(templates, seeds):
    pages = [
        (host, *_make_page(template, seed))
        for host, template in templates.items()
        for seed in seeds
    ]
    rows = [
        (page_id, f"https://{host}.example/{page_id}", source)
        for page_id, (host, source, _) in enumerate(pages)
    ]
    return rows, [(*row[:2], text) for row, (_, _, text) in zip(rows, pages)]


def _extract_single_page(source):
    return page_pruning.main_text(
        Outline(source), page_pruning.SiteTree({}), trust_markup=True
    )


@pytest.mark.parametrize("broadcast_nodes", [0, extraction.BROADCAST_NODES])
def test_entropy_alone_extracts_articles_when_a_third_of_pages_are_duplicates(
    spark, broadcast_nodes
):
    rows, expected = _make_site(NON_SEMANTIC_TEMPLATES, [*range(1, 21), *[3] * 10])
    pages_df = make_dataframe(spark, PAGE_SCHEMA, rows).repartition(3)
    actual_df = extraction.extract_main_text(
        pages_df, extraction.build_site_trees(pages_df, False), False, broadcast_nodes
    )
    assert_same_rows(actual_df.collect(), expected)
    assert all(
        _extract_single_page(row[2]) != expected_row[2]
        for row, expected_row in zip(rows, expected)
    )


@pytest.mark.parametrize("broadcast_nodes", [0, extraction.BROADCAST_NODES])
def test_removes_template_used_by_under_one_percent_of_host_pages(
    spark, broadcast_nodes
):
    rows, expected = _make_site(
        {"opaque": NON_SEMANTIC_TEMPLATES["opaque"]}, [*range(1, 21), 3]
    )
    other_rows = [
        (n, f"https://opaque.example/{n}", corpus.prose(12, n))
        for n in range(100, 2600)
    ]
    pages_df = make_dataframe(
        spark,
        PAGE_SCHEMA,
        rows
        + [
            (n, url, f"<div class=other><p>{text}</div>") for n, url, text in other_rows
        ],
    )
    actual_df = extraction.extract_main_text(
        pages_df, extraction.build_site_trees(pages_df, False), False, broadcast_nodes
    )
    assert_same_rows(actual_df.collect(), expected + other_rows)


def test_rare_nodes_contribute_to_frequent_ancestor_total(spark):
    sources = [f"<p>{n:04}</p>{f'<h2>{n:0300}</h2>' * (n < 2)}" for n in range(300)]
    trees = extraction.build_site_trees(
        make_dataframe(spark, PAGE_SCHEMA, [(0, "//host/", page) for page in sources])
    ).collect()
    tags = {node.key: node.tag for node in Outline(sources[0]).nodes}
    actual = {
        tags[node.node]: (row.rare_node is not None, node.held)
        for row in trees
        for node in row.tree
    }
    assert actual == {"body": (False, 6), "p": (False, 0), "h2": (True, 0)}


@pytest.mark.parametrize("numbers", [[1], [1, 2], range(1, 12)])
def test_removes_marked_up_boilerplate_even_if_it_varies_and_exceeds_article_length(
    spark, numbers
):
    rows, expected = _make_site(SEMANTIC_TEMPLATES, numbers)
    pages_df = make_dataframe(spark, PAGE_SCHEMA, rows)
    assert_same_rows(
        extraction.extract_main_text(
            pages_df, extraction.build_site_trees(pages_df)
        ).collect(),
        expected,
    )


def test_misleading_markup_does_not_drop_article_text(spark):
    wrapped_templates = {
        host: (f"<nav>{{menu}}</nav>{source}<footer>{{notice}}</footer>", parts)
        for host, (source, parts) in MISLEADING_TEMPLATES.items()
    }
    rows, expected = _make_site(wrapped_templates, range(1, 21))
    pages_df = make_dataframe(spark, PAGE_SCHEMA, rows)
    assert_same_rows(
        extraction.extract_main_text(
            pages_df, extraction.build_site_trees(pages_df)
        ).collect(),
        expected,
    )
    # Single-page extraction may keep an unmarked notice, but must not drop any article text.
    assert all(
        _extract_single_page(source).startswith(text)
        for (_, _, source), (_, _, text) in zip(rows, expected)
    )


def test_site_tree_matches_page_by_page_reference(spark):
    rows, _ = _make_site({"apart": NON_SEMANTIC_TEMPLATES["apart"]}, range(1, 13))
    layout_counts = defaultdict(Counter)
    line_counts = defaultdict(Counter)
    for page in (Outline(source) for _, _, source in rows):
        nodes_with_text = set()
        for node, text, prose_chars in {block for block in page.blocks if block.prose}:
            line_counts[node.key][text, prose_chars] += 1
            while node:
                nodes_with_text.add(node)
                node = node.parent
        for node in nodes_with_text:
            layout_counts[node.key][tuple(node.layout)] += 1

    expected = []
    for key, styles in layout_counts.items():
        if (n_pages := styles.total()) > 1:
            presentation = -sum(
                k / n_pages * math.log(k / n_pages, n_pages) for k in styles.values()
            )
            total_chars = sum(
                k * prose_chars for (_, prose_chars), k in line_counts[key].items()
            )
            repeated_chars = sum(
                k * prose_chars * math.log(k, n_pages)
                for (_, prose_chars), k in line_counts[key].items()
            )
            expected.append(
                (
                    key,
                    n_pages / len(rows),
                    len(styles),
                    presentation,
                    1 - repeated_chars / max(total_chars, 1),
                )
            )
    (site,) = extraction.build_site_trees(
        make_dataframe(spark, PAGE_SCHEMA, rows), trust_markup=False
    ).collect()
    assert_same_rows([node[:5] for node in site.tree], expected)


def test_selects_first_branch_when_weights_tie():
    assert (
        _extract_single_page(
            "<div class=a><p>one text</div><div class=b><p>two text</div>"
        )
        == "one text"
    )


def test_content_importance_is_one_minus_entropy(spark):
    sources = [
        f"<h1>page {n}</h1><h2>{'ab'[n % 2]}</h2><h3>same</h3>{'<p>more' * (n == 3)}"
        for n in range(4)
    ]
    (site,) = extraction.build_site_trees(
        make_dataframe(
            spark, PAGE_SCHEMA, [(0, "//Host:80/", page) for page in sources]
        )
    ).collect()
    tags = {node.key: node.tag for node in Outline(sources[3]).nodes}
    tree = {tags[node.node]: node for node in site.tree}
    assert site.host == "host" and {tag: tree[tag].content for tag in tree} == {
        "body": 1,
        "h1": 1,
        "h2": 0.5,
        "h3": 0,
    }
    assert tree["body"].presentation == pytest.approx(
        -0.75 * math.log(0.75, 4) - 0.25 * math.log(0.25, 4)
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("just  text\n", "just text"),
        (
            "<P>a&nbsp;&amp;amp; &#233;&#x1F600;\n <B>bo</B>ld<br>b<p>1 < 2 &lt;p&gt;",
            "a &amp; é😀 bold\nb\n1 < 2 <p>",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>no --><p title='a>b'>yes</i></div>",
            "yes",
        ),
        (
            "<p>a<span hidden>no</span> <a href=/x/>to</a><svg/> b<p style='display: none'>no<p>c<a href=",
            "a to b\nc",
        ),
        ("<nav><a href=/>Home</a></nav><footer>Small print</footer>", ""),
        (
            "<article><section><p>a long first part</section><section><p>b</section></article>x",
            "a long first part\nb",
        ),
        (
            "<div class=x><div>one long line</div><div>two</div><div>3</div></div>",
            "one long line\ntwo\n3",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("a&#" + "9" * 5000 + ";", "a�"),
    ],
    ids=range(9),
)
def test_html_parsing_matches_browser_behavior(source, text):
    assert _extract_single_page(source) == text


_TAGS = (
    "p div li ul td tr table h1 a b nav article main section br script button".split()
)
_TAG_SOUP_FRAGMENTS = [
    "word ",
    "<",
    "&",
    "<!--",
    *(fmt % tag for tag in _TAGS for fmt in ("<%s>", "</%s>", "<%s class=ad href>")),
]


@given(st.lists(st.sampled_from(_TAG_SOUP_FRAGMENTS) | st.just("x"), max_size=60))
def test_tag_soup_yields_non_empty_normalized_lines(fragments):
    text = _extract_single_page("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_edge_cases_return_one_row_per_input_row(spark):
    rows, expected = _make_site({"bare": NON_SEMANTIC_TEMPLATES["bare"]}, range(1, 9))
    long_text = corpus.prose(200_000, 1)
    boilerplate_html = re.sub("<h1>.*</ul>", "", rows[0][2])
    edge_rows = [
        (None, None, None),
        (20, "no url", ""),
        (21, None, f"<p>{long_text}"),
        (22, rows[0][1], boilerplate_html),
        rows[0],
    ]
    expected += [
        (*row[:2], text)
        for row, text in zip(edge_rows, ["", "", long_text, "", expected[0][2]])
    ]
    pages_df = corpus.with_clashing_columns(
        make_dataframe(spark, PAGE_SCHEMA, rows + edge_rows), "host", "text", "tree"
    )
    assert_same_rows(
        extraction.extract_main_text(
            pages_df, extraction.build_site_trees(pages_df)
        ).collect(),
        expected,
    )

    empty_df = make_dataframe(spark, PAGE_SCHEMA, [])
    assert (
        extraction.extract_main_text(
            empty_df, extraction.build_site_trees(empty_df)
        ).collect()
        == []
    )


def test_query_returns_article_text_for_each_sample_page(spark, medium_tables):
    expected = []
    for page_id, url, source in spark.read.parquet(
        table_path(medium_tables, "pages")
    ).collect():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", source)[1]),
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.main_texts(spark, medium_tables).collect(), expected)
