import html
import random
import re

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import create_df, random_text, read_sample_column
from tillstream.llm import queries
from tillstream.llm.articles import extract_article_text
from tillstream.llm.html_outline import Outline
from tillstream.llm.site_templates import extract_articles, detect_site_templates

SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just text", "just text"),
        ("<p>a<b>b</b>c<br>d \n\t e<p>f", "abc d e f"),
        (
            "<p>f&amp;g &lt;i&gt; &#233;&#x1F600;&nbsp;&bogus; 1 < 2",
            "f&g <i> é😀 &bogus; 1 < 2",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">kept',
            "kept",
        ),
        (
            "<nav>menu</nav><article><h1>Head</h1><p>body</article><footer>foot",
            "Head body",
        ),
        (
            "<header><h1>Site</h1></header><ARTICLE><header><h1>Head</h1></header><p>body</ARTICLE>",
            "Head body",
        ),
        (
            '<main><p>one<div class="ad-slot">buy</div><p>two <button>share</button><p hidden>no</main>',
            "one two",
        ),
        (
            '<article><p>short</p></article><div id="comments"><article><p>a much longer remark</article></div>',
            "short",
        ),
        (
            '<form><div class="has-sidebar"><h1>Head</h1><p>long</p><aside>side</aside></div></form>',
            "Head long",
        ),
        (
            "<article><p>see <a href=x>this</a><ul><li>one<li>two</ul><ul><li><a>next</a></ul>",
            "see this one two",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table></span></div><p>cut <a href='",
            "a b c cut",
        ),
        (
            "<div><section><p>the longest</section><section><p>second</section></div>",
            "the longest second",
        ),
        ("<nav>only a menu</nav>", ""),
        pytest.param("<div>" * 50_000 + "deep", "deep", id="deep"),
        pytest.param("<p>" + "<" * 100_000, "<" * 100_000, id="brackets"),
        pytest.param("<p>&#" + "9" * 10_000 + ";", "\ufffd", id="huge reference"),
    ],
)
def test_extracts_article_without_site_template(page, text):
    assert extract_article_text(Outline(page), {}) == (text, 0)


# The article text and reader comments are synthetic.
PASSAGES = {
    "a": "The council met on Monday and agreed after a long debate to rebuild the old bridge by next spring.",
    "b": "Work will begin in March, and the ferry is to run twice an hour for as long as the road stays closed.",
    "remarks": 5
    * f"<div class=r><p>{'In forty years I have never seen such a waste of money. ' * 2}</div>",
}
MISLEADING_MARKUP_CASES = {
    "heading id": (
        "<article><p>{a}<h2 id=related-work>Related work</h2><p>{b}",
        "{a} Related work {b}",
    ),
    "section id": (
        "<article><section id=social-history><p>{a}</section><section id=comments-area>{remarks}",
        "{a}",
    ),
    "coloured code": (
        '<article><p>{a}<pre>x = 1 <span class="token comment"># one</span></pre>',
        "{a} x = 1 # one",
    ),
    "topic class": (
        '<article class="post category-social tag-cookies"><h2>H</h2><p>{a}</article>{remarks}',
        "H {a}",
    ),
    "state class": (
        '<div class="content has-sidebar"><h2>H</h2><p>{a}<p>{b}</div>',
        "H {a} {b}",
    ),
    "numbered class": (
        "<article><p>{a}<div class=ad2>buy</div><p>{b}<ol class=commentlist><li>no</ol>",
        "{a} {b}",
    ),
    "page in a form": (
        "<form><nav>menu</nav><div><h2>H</h2><p>{a}<p>{b}</div></form>",
        "H {a} {b}",
    ),
    "only a form": ("<nav>menu</nav><form><h2>Write to us</h2><p>{a}</form>", ""),
    "wrapped main": (
        "<div class=sidebar-layout><main><h2>H</h2><p>{a}</main></div>{remarks}",
        "H {a}",
    ),
    "own header": (
        "<div><div class=entry-header><h1>H</h1></div><div class=e><p>{a}<p>{b}</div></div>",
        "H {a} {b}",
    ),
    "header in main": (
        "<header><h1>Site</h1></header><main><header><h1>H</h1></header><p>{a}</main>",
        "H {a}",
    ),
    "headline outside": ("<h1>H</h1><article><p>{a}</article>", "H {a}"),
    "site name outside": ("<h1>Site</h1><article><h2>H</h2><p>{a}</article>", "H {a}"),
    "linked cell": (
        "<article><p>{a}<table><tr><td><a href=x>Paris</a><td>a city</table>",
        "{a} Paris a city",
    ),
    "menu cell": (
        "<table><tr><td><a href=x>Home</a> <a href=y>News</a><td>{a}</table>",
        "{a}",
    ),
    "unclosed link": (
        "<article><div><p><a href=x>see <a href=y>also</a> {a}</div></article>",
        "see also {a}",
    ),
    "unclosed anchor": (
        "<a name=top><div><h1>H</h1></div><div><p>{a}<p>{b}</div>",
        "H {a} {b}",
    ),
    "misplaced end tag": ("<b><article><h1>H</b></h1><p>{a}</article>", "H {a}"),
    "teaser": (
        "<div><h1>H</h1><p>{a}<p>{b}</div><div><article><h3>Next</h3><p>teaser</article></div>",
        "H {a} {b}",
    ),
    "comment as article": (
        "<article><h1>H</h1><p>{a}</article><section><article>{remarks}</article>",
        "H {a}",
    ),
    "nested comments": (
        "<article><h1>H</h1><p>{a}<article><p>{b}</article><article><p>me too</article>",
        "H {a}",
    ),
    "nested body": (
        "<article><h1>H</h1><article><p>{a}<p>{b}</article></article>",
        "H {a} {b}",
    ),
    "counted comments": (
        "<article><h1>H</h1><p>{a}<h3>5 Comments</h3><p>{b}</p>{remarks}</article>",
        "H {a}",
    ),
    "boxed comments": (
        "<div><h1>H</h1><p>{a}<h3>Comments</h3>{remarks}</div>",
        "H {a}",
    ),
    "section on comments": (
        "<article><h1>H</h1><p>{a}<h2>Comments</h2><p>{b}</article>",
        "H {a} Comments {b}",
    ),
    "labelled advert": (
        "<article><p>{a}<div><small>Sponsored</small><p>Buy now</div><p>{b}</article>",
        "{a} {b}",
    ),
    "empty advert": (
        "<article><p>{a}<div><p>Advertisement<p>{b}<p>{a}</div></article>",
        "{a} {b} {a}",
    ),
    "self-closed": (
        "<script src='a.js'/><iframe src=x /><svg><title/></svg><p>{a}",
        "{a}",
    ),
}


@pytest.mark.parametrize(
    ("page", "text"), MISLEADING_MARKUP_CASES.values(), ids=MISLEADING_MARKUP_CASES
)
def test_extracts_exact_article_from_misleading_markup(page, text):
    assert extract_article_text(Outline(page.format(**PASSAGES)), {}) == (
        text.format(**PASSAGES),
        0,
    )


@pytest.mark.parametrize("max_broadcast_subtrees", [0, 1000])
def test_removes_recurring_subtrees_without_markup_hints(spark, max_broadcast_subtrees):
    rng = random.Random(1)
    boilerplate = random_text(rng, 300)
    inline_boilerplate = random_text(rng, 12)
    repeated_content = random_text(rng, 10)
    rows, expected = [], []
    for page_id in range(30):
        blocks = [
            random_text(rng, 5),
            random_text(rng, 40),
            repeated_content if page_id % 4 == 0 else random_text(rng, 30),
        ]
        body = "<h2>{}</h2><p>{}</p><p>{plea}</p><p>{}</p>".format(
            *blocks, plea=inline_boilerplate
        )
        page = f'<div class="k{page_id}"><p>{boilerplate}</p></div><div class="x">{body}</div>'
        rows.append(
            (
                page_id,
                f"https://{rng.choice(['big', 'BIG'])}.example:80/{page_id}",
                page,
            )
        )
        expected.append((page_id, " ".join(blocks)))
    rows.append((30, "https://small.example/", f"<div><p>{boilerplate}</p></div>"))

    articles = extract_articles(
        create_df(spark, rows, SCHEMA), max_broadcast_subtrees=max_broadcast_subtrees
    )

    assert_rows_equal(
        articles.select("page_id", "text"), [*expected, (30, boilerplate)]
    )


LAYOUTS = {
    "siblings": "<div class=a>{head}{paragraphs}</div><div class=b>{advert}</div><div class=c>{label}{remarks}</div>",
    "bare": "<div><div>{head}{paragraphs}</div><div>{advert}</div><div>{label}{remarks}</div></div>",
    "nested": "<div class=b>{advert}</div><div class=a>{head}{paragraphs}<div class=c>{label}{remarks}</div></div>",
    "marked": "<article>{head}{paragraphs}<section>{label}{remarks}</section></article><div>{advert}</div>",
    "main": "<main>{head}<div class=a>{paragraphs}</div><div class=c>{remarks}</div></main><div>{advert}</div>",
    "table": "<table><tr><td>{advert}<td>{head}{paragraphs}<tr><td><td>{label}{remarks}</table>",
    "split": "{head}<div class=a>{first}</div><div class=b>{advert}</div><div class=a>{second}</div>{remarks}",
}


def test_removes_page_specific_ads_and_long_comments(spark):
    rng, rows, expected = random.Random(3), [], []
    for page_id, layout in enumerate([*LAYOUTS] * 8):
        headline, first, second = (random_text(rng, n_words) for n_words in (5, 40, 30))
        body = LAYOUTS[layout].format(
            head=f"<h1>{headline}</h1>",
            first=first,
            second=second,
            paragraphs=f"<p>{first}<p>{second}</p>",
            advert=random_text(rng, 20),
            label="<h3>Your say</h3>",
            remarks="".join(
                f"<div class=r><b>{random_text(rng, 1)}</b><p>{random_text(rng, 50)}</div>"
                for _ in range(5)
            ),
        )
        page = f"<div><h1>The Site</h1><p>Welcome</div>{body}<div>Imprint</div>"
        rows.append((page_id, f"http://{layout}.example/", page))
        expected.append((page_id, f"{headline} {first} {second}"))

    assert_rows_equal(
        extract_articles(create_df(spark, rows, SCHEMA)).select("page_id", "text"),
        expected,
    )


@pytest.mark.parametrize("max_broadcast_subtrees", [0, 1000])
def test_removes_notice_shared_by_few_pages_of_large_host(
    spark, max_broadcast_subtrees
):
    rng = random.Random(5)
    notice = f"<div class=n><p>{random_text(rng, 15)}</p></div>"
    article_blocks = [
        [random_text(rng, n_words) for n_words in (5, 40, 30)] for _ in range(400)
    ]
    layout = "<article><h1>{}</h1><p>{}</p>{box}<p>{}</p></article><div>Imprint</div>"
    rows = [
        (
            page_id,
            "http://a.example/",
            layout.format(*blocks, box=notice * (page_id < 3)),
        )
        for page_id, blocks in enumerate(article_blocks)
    ]

    articles = extract_articles(
        create_df(spark, rows, SCHEMA), max_broadcast_subtrees=max_broadcast_subtrees
    )

    assert_rows_equal(
        articles.select("page_id", "text"), enumerate(map(" ".join, article_blocks))
    )


def test_duplicate_pages_are_not_detected_as_template(spark):
    rows = [
        (
            page_id,
            f"http://a.example/{page_id}",
            f"<nav>{page_id}</nav><p>the same story",
        )
        for page_id in range(20)
    ]

    assert detect_site_templates(create_df(spark, rows, SCHEMA)).isEmpty()


def test_preserves_duplicate_articles_with_different_ads(spark):
    rng = random.Random(4)
    article_blocks = [
        [random_text(rng, n_words) for n_words in (5, 40, 30)] for _ in range(12)
    ]
    article_blocks += [article_blocks[0]] * 5
    layout = "<div class=k>{}</div><div class=x><h1>{}</h1><p>{}<p>{}</div><div>Imprint</div>"
    rows = [
        (page_id, "http://a.example/", layout.format(random_text(rng, 20), *blocks))
        for page_id, blocks in enumerate(article_blocks)
    ]

    articles = extract_articles(create_df(spark, rows, SCHEMA))

    assert_rows_equal(
        articles.select("page_id", "text"), enumerate(map(" ".join, article_blocks))
    )


def test_returns_one_result_per_edge_case_row(spark):
    long_text = random_text(random.Random(2), 300_000)
    rows = [
        (1, None, "<p>a"),
        (2, "no url", "<p>b"),
        (3, "http://a.example", None),
        *[(None, "//b", f"<p>{long_text}")] * 2,
    ]
    pages = create_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS host", "NULL AS text", "'mine' AS template"
    )

    texts = ["a", "b", "", long_text, long_text]
    assert_rows_equal(
        extract_articles(pages), [(*row[:2], text, 0) for row, text in zip(rows, texts)]
    )
    assert extract_articles(create_df(spark, [], SCHEMA)).isEmpty()


def test_query_matches_article_elements_in_sample(spark, larger_archive):
    expected = []
    for page_id, page in read_sample_column(
        larger_archive, "pages", "page_id", "html"
    ).items():
        article_html = re.search("<article>.*</article>", page, re.DOTALL)[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page_id, text, len(text)))

    articles = queries.page_articles(spark, larger_archive)

    assert_rows_equal(articles.select("page_id", "text", "n_chars"), expected)
