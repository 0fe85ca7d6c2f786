"""Tests for main text extraction. All sites and pages are synthetic."""

import random
import re
from functools import reduce
from html import unescape

import pytest

from ringwright.llm import main_text, wrappers
from ringwright.llm.articles import extract_page_text
from ringwright.llm.jobs import page_texts
from ringwright.llm.main_text import extract_main_text
from ringwright.llm.markup import parse_page
from tests.llm.made_up import random_text, with_conflicting_columns
from tests.support import to_multiset, read_table_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"

LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{menu}</header><div class="cookie-notice">{aside}</div><main><article>{title}
        {body}<div class=ad>{aside}</div><form><p>{aside}</form><section id="comments">{comments}</section></article>
        </main><aside>{aside}</aside><footer>{fixed}</footer>""",
    "named": """<div id=page class="with-sidebar"><div id=topNav>{menu}</div><div class="post post-{number}">{title}
        <div class=entry>{body}</div></div><div class="comment-list">{comments}</div>
        <div class=sidebar>{aside}</div></div>""",
    "obscure": """<div class=q1>{menu}</div>{banner}<div class=q2><div class=q3>{title}{body}<div class=q7>{fixed}</div>
        <div class=q8>{menu}</div></div><div class=q4>{comments}</div><div class=q5><p>{aside}</p></div></div>""",
    "nameless": "<div>{menu}</div>{banner}<div>{title}{body}</div><div>{comments}</div><div><p>{fixed}<p>{fixed}</div>",
    "tables": "<table><tr><td>{fixed}<tr><td>{menu}<td>{title}{body}<td>{aside}<tr><td>{fixed}</table>",
    "form": """<form><nav>{menu}</nav><div class='layout sidebar-left'><main>{title}{body}</main>
        <aside>{aside}</aside></div></form>""",
    "comments-inside": "<div class=a>{menu}</div><div class=b>{title}{body}<div class=c>{comments}</div></div>",
    "comments-in-article": "<article>{title}{body}<section><h3>Your thoughts</h3>{comments}</section></article>",
    "bare-comments": "<div class=b>{title}{body}</div><div class=c><h3>Your thoughts</h3>{paragraphs}</div>",
    "teasers-around": "<div class=t>{teasers}</div><div class=b>{title}{body}</div><div class=u>{teasers}</div>",
    "teasers-inside": "<article>{title}{body}<div class=z><h3>Read next</h3>{teasers}</div></article>",
    "box-between": "<div class=h>{title}</div><div class=s><h3>More</h3><p>{aside}</div><div class=b>{body}</div>",
    "captioned": "<div class=b>{title}{start}<div class=x><span>Advertisement</span><p>{aside}</div>{end}</div>",
    "interrupted": "<div>{title}<div class=p>{start}</div><div class=ad>{aside}</div><div class=p>{end}</div></div>",
    "lesser-title": "<div><h1>Site</h1>{menu}</div><div>{subtitle}<div class='b comments-open'>{body}</div></div>",
    "byline": "<article><header>{title}<p class=meta>{number}</header>{body}<footer>{aside}</footer></article>",
}


def make_synthetic_page(rng: random.Random, layout: str) -> tuple[str, str]:
    """Return a page's HTML and expected main text. Some articles are much shorter than their boilerplate."""
    blocks = [
        random_text(rng, 5),
        *(random_text(rng, rng.randrange(2, 80)) for _ in range(rng.randrange(1, 12))),
    ]
    block_templates = ["<p>{}</p>", "<p>{}</p>", "<p>\n <i>{}</i>", "<h2>{}</h2>"]
    block_templates += ["<ul><li>{}</ul>", "<blockquote><p>{}</blockquote>"]
    body = [rng.choice(block_templates).format(block) for block in blocks[1:]]
    html = LAYOUTS[layout].format(
        title=f"<h1>{blocks[0]}</h1>",
        subtitle=f"<h2>{blocks[0]}</h2>",
        body="".join(body),
        start="".join(body[:2]),
        end="".join(body[2:]),
        paragraphs="".join(
            f"<p>{random_text(rng, 60)}" for _ in range(rng.randrange(14))
        ),
        teasers="".join(
            f"<article><h3><a>{random_text(rng, 4)}</a></h3><p>{random_text(rng, 30)}</article>"
            for _ in range(3)
        ),
        menu="<ul>"
        + "".join(
            f"<li><a href='/'>{random_text(rng, 2)}</a>"
            for _ in range(rng.randrange(2, 9))
        )
        + "</ul>",
        comments="".join(
            f"<div><h4>{random_text(rng, 2)}</h4><p>{random_text(rng, 50)}</div>"
            for _ in range(rng.randrange(9))
        ),
        banner=rng.choice(["", f"<div>{random_text(rng, 20)}</div>"]),
        aside=random_text(rng, 30),
        fixed="All rights are reserved by this site, and you agree to that by reading on.",
        number=rng.randrange(10**6),
    )
    return (
        f"<!DOCTYPE html><html><head><title>x</title></head><body>{html}",
        "\n\n".join(blocks),
    )


def build_wrapper(*pages: str) -> wrappers.Term:
    return reduce(
        wrappers.merged,
        (wrappers.build_literal_wrapper(parse_page(html)) for html in pages),
    )


def test_mismatches_become_slots_optionals_and_repetitions():
    wrapper = build_wrapper(
        "<h1>Books</h1><h2>Ann</h2><dl><dt>Title<dd>A</dl>",
        "<h1>Books</h1><h2>Bo</h2><p>New</p><dl><dt>Title<dd>B<dt>Title<dd>C<dt>Title<dd>D</dl>",
    )
    assert str(wrapper) == "html[h1[TEXT] h2[SLOT] p[TEXT]? dl[(dt[TEXT] dd[SLOT])+]]"
    assert wrappers.from_bytes(wrappers.to_bytes(wrapper)) == wrapper


def stored(wrapper: wrappers.Term) -> wrappers.Term:
    return wrappers.from_bytes(wrappers.to_bytes(wrapper))


def test_wrapper_serialization_preserves_rare_terms():
    pages = [
        f"<nav>Home</nav><article><p class={name}>{name}<p>More {name}</article>"
        for name in "abcdefghijkl"
    ]
    pages.append("<article>" + "".join(f"<p class=k{i}>Rare {i}" for i in range(2_500)))
    wrapper = stored(build_wrapper(*pages))
    assert (
        wrapper == build_wrapper(*pages)
        and extract_page_text(pages[2], wrapper) == "c\n\nMore c"
    )


def test_detects_template_despite_large_menu():
    rng = random.Random(20)
    menu = "".join(f"<li><a href=/>Topic {i}</a>" for i in range(2_100))
    articles = [(random_text(rng, 5), random_text(rng, 60)) for _ in range(5)]
    pages = [
        f"<ul>{menu}</ul><div><h1>{title}</h1><p>{body}<p>All rights reserved.</div>"
        for title, body in articles
    ]
    for wrapper in build_wrapper(*pages), stored(build_wrapper(*pages)):
        assert [extract_page_text(html, wrapper) for html in pages] == list(
            map("\n\n".join, articles)
        )


def test_merging_wrapper_of_single_long_page_preserves_text_of_other_pages():
    rng = random.Random(21)
    pages, texts = zip(*(make_synthetic_page(rng, "form") for _ in range(6)))
    extra_blocks = [random_text(rng, 20) for _ in range(2_100)]
    long_page = pages[0].replace(
        "</main>", "".join(f"<p>{block}" for block in extra_blocks) + "</main>"
    )
    for transform in (lambda wrapper: wrapper), stored:
        wrapper = transform(
            wrappers.merged(
                transform(build_wrapper(*pages)), transform(build_wrapper(long_page))
            )
        )
        assert [extract_page_text(html, wrapper) for html in (*pages, long_page)] == [
            *texts,
            "\n\n".join([texts[0], *extra_blocks]),
        ]


def test_extracts_main_text_across_layouts(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(main_text, "MERGE_GROUPS", 3)
    rng = random.Random(17)
    layouts = [*LAYOUTS] * 40 + ["obscure"] * 100
    pages = [
        (f"https://{layout}.example.org/{i}", *make_synthetic_page(rng, layout))
        for i, layout in enumerate(layouts)
    ]
    df = spark.createDataFrame(
        [(i, url, html) for i, (url, html, _) in enumerate(pages)], PAGES_SCHEMA
    )
    assert to_multiset(extract_main_text(df)) == to_multiset(
        [(i, url, text, len(text)) for i, (url, _, text) in enumerate(pages)]
    )


def test_preserves_text_shared_by_article_versions():
    shared = f"<p>{'Shared words. ' * 3}<p>{'More shared. ' * 3}"
    pages = [f"<article>{shared}<p>{'Version. ' * 5}{i}</article>" for i in range(5)]
    assert extract_page_text(pages[0], build_wrapper(*pages)).count("\n\n") == 2


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain &amp; simple, 1 < 2", "plain & simple, 1 < 2"),
        ("<P>a&nbsp;\n b&#233;<B>c</B>&lt;p&gt;<br>d<br> <br>e", "a béc<p> d\n\ne"),
        (
            "<p title='a>b'>x<!-- <p>no --><script>var t='</p>'</script>y<span class=ad>buy</span>z",
            "xyz",
        ),
        ("<article><p hidden>no<p>yes</div></span><style>p{}", "yes"),
        (
            "<article><header><h1>T</h1></header><section><p>a</section><section><p>b</section>",
            "T\n\na\n\nb",
        ),
        ("<div><div>" + "<a href=/>link</a>" * 99 + "</div><p>short</div>", "short"),
        ("<nav>menu</nav><footer>foot</footer>", ""),
        ("<div>" * 5_000 + "deep<p>er<a href=", "deep\n\ner"),
        (
            "<article><p>lead<div><h2>A</h2><p>a</div><div><h2>B</h2><p>b</div>",
            "lead\n\nA\n\na\n\nB\n\nb",
        ),
        (
            "<article><p>intro<ul><li>A<ul><li>a</ul><li>B<ul><li>b</ul></ul>",
            "intro\n\nA\n\na\n\nB\n\nb",
        ),
        (
            "<article><p>in<ol><li><h4>A</h4><p>a<li><h4>B</h4><p>b</ol><p>out",
            "in\n\nA\n\na\n\nB\n\nb\n\nout",
        ),
        ("<div><div>Advertisement</div><p>The only text</div>", "The only text"),
    ],
    ids=range(12),
)
def test_malformed_and_unusual_markup(html, text):
    assert extract_page_text(html) == text


def test_edge_case_rows(spark):
    paragraphs = [f"paragraph {i}" for i in range(30_000)]
    rows = [(None, None, "<p>a"), (1, "no url", None), (2, "http://a.example", "")]
    rows += [(3, "//A.example:80/x", "<p>b")] * 2
    rows += [
        (4, "http://a.example/long", "<p>".join(paragraphs)),
        (5, "http://b.example", "<div>" * 5_000 + "deep"),
    ]
    result = extract_main_text(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)).selectExpr(
            "*", "1 AS host"
        )
    )
    expected = [
        (None, "a"),
        (1, ""),
        (2, ""),
        (3, "b"),
        (3, "b"),
        (4, "\n\n".join(paragraphs)),
        (5, "deep"),
    ]
    assert to_multiset(result.select("page_id", "text")) == to_multiset(expected)
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []


def test_job_extracts_articles_from_sample_pages(spark, larger_data):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        page_id: extract_article_text(html)
        for page_id, html in read_table_rows(larger_data, "pages", "page_id", "html")
    }
    assert (
        dict(page_texts(spark, larger_data).select("page_id", "text").collect())
        == expected
    )
