from itertools import product

import pytest

from riskmart.llm.html_blocks import flatten
from riskmart.llm.html_text import extract_main_text, load_seed_pages, train_block_tree
from tests.llm.corpus import (
    PAGES_SCHEMA,
    TextGenerator,
    collect_by_id,
    table,
    with_conflicting_columns,
)
from tests.support import collect_tuples

LINKS = '<a href="/a">First link</a> | <a href="/b">Second link</a> | <a href="/c">Third link</a>'

# Layouts that the decision tree was not trained on.
LAYOUTS = [
    "<header>{other}</header><main>{article}</main><aside><article>{other}</article></aside>",
    "<div class='has-sidebar'><div class='mainNav'>{other}</div><div class='story-text'>{article}"
    "<div class='ad-slot'>{other}</div></div><div id='disqus'>{other}</div></div>",
    "<div role='banner'>{other}</div><article class='tag-social'>{article}<form>{other}</form>"
    "<ol class='comments'><li><article>{other}</article></ol></article><div>{other}</div>",
    "<form><div id='content'>{article}</div><div>{other}</div></form>",
    "<p class='notice'>{other}<article>{article}<div hidden>{other}</div></article><a href='/cut",
    "<div>{links}</div><div>{article}</div><div>{links}</div><div>Since 1999</div>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(load_seed_pages(spark))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n\t word<p>next", ["a bold word", "next"]),
        ("caf&eacute; &#x1F600; &amp;lt; 1 < 2 &", ["café 😀 &lt; 1 < 2 &"]),
        ("one<br>line<br> <br/>two<hr>three", ["one line", "two", "three"]),
        (
            '<title>t</title><script>var p = "</p>"</script><style>p {}</style><!-- <p>c -->x',
            ["x"],
        ),
        ('<p title="a > b">x</i></div><![odd]>y<!-- never closed', ["x", "y"]),
        ('<p>a <span class="ad">buy</span> <i style="display: none">no</i>b', ["a b"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(7),
)
def test_markup_is_flattened_into_blocks(html, blocks):
    assert [block.text for block in flatten(html)] == blocks


def test_link_density_is_fraction_of_words_in_links():
    (block,) = flatten('<p><a name="x">one</a> two three <a href="/">four</a>')
    assert (block.words, block.link_density) == (4, 0.25)


def test_extracts_articles_from_unseen_layouts(spark, tree):
    generator = TextGenerator(1)
    pages = []
    expected = {}
    for page_id, layout in enumerate(LAYOUTS * 20):
        title, paragraphs = generator.text(4), [
            generator.text(generator.randint(30, 90)) for _ in range(3)
        ]
        paragraphs.insert(
            generator.randint(1, 3), generator.text(generator.randint(1, 12))
        )
        article = f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)
        boilerplate = generator.text(generator.randint(2, 60))
        pages.append(
            (
                page_id,
                None,
                layout.format(article=article, other=boilerplate, links=LINKS),
            )
        )
        expected[page_id] = "\n".join([title, *paragraphs])
    extracted = collect_by_id(
        extract_main_text(table(spark, PAGES_SCHEMA, pages), tree), "page_id"
    )
    assert {page_id: row["text"] for page_id, row in extracted.items()} == expected


def test_keeps_article_blocks_regardless_of_adjacent_blocks(spark, tree):
    texts = ["a", "a few words", "many words " * 40]
    blocks = [f"<{tag}>{text}</{tag}>" for tag in ("p", "h2", "div") for text in texts]
    siblings = [
        "",
        f"<nav>{LINKS}</nav>",
        *(f"<aside>{text}</aside>" for text in texts),
    ]
    pages = [
        f"{before}<{tag}>{block}</{tag}>{after}"
        for before, tag, block, after in product(
            siblings, ["main", "article"], blocks, siblings
        )
    ]
    extracted_df = extract_main_text(
        table(spark, PAGES_SCHEMA, [(0, None, page) for page in pages]), tree
    )
    assert extracted_df.filter("text = ''").isEmpty()


def test_tree_learns_from_training_labels(spark):
    labelled_df = spark.createDataFrame(
        [
            ("<p>keep<p>drop these words<p>also<p>and drop these", "keep\nalso"),
            (None, None),
        ],
        "html string, text string",
    )
    pages_df = table(spark, PAGES_SCHEMA, [(1, None, "<p>short<p>a longer block")])
    assert collect_tuples(
        extract_main_text(pages_df, train_block_tree(labelled_df)), "text"
    ) == [("short",)]
    assert train_block_tree(labelled_df.limit(0)) is True


def test_handles_edge_case_rows_and_empty_input(spark, tree):
    long_html = "<article>" + "<p>again and again" * 50_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        *[(3, "u", "<main>x")] * 2,
        (None, None, long_html),
    ]
    pages_df = with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)).selectExpr(
        "*", "1 AS text"
    )
    assert collect_tuples(extract_main_text(pages_df, tree)) == [
        (1, None, ""),
        (2, "u", ""),
        *[(3, "u", "x")] * 2,
        (None, None, "\n".join(["again and again"] * 50_000)),
    ]
    assert extract_main_text(table(spark, PAGES_SCHEMA, []), tree).isEmpty()
