"""Tests that articles embedded in synthetic page layouts are extracted unchanged."""

import random
from html import escape

import pytest

from parceltide.llm import html_extraction
from parceltide.llm.html_extraction import extract_main_text, main_text
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)

_LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><script>w("</p><p>x")</script></head><body>
        <header><h2>Daily</h2></header><nav><ul>{links}</ul></nav><main><article><header><h1>{title}</h1></header>
        {body}<aside>{noise}</aside></article><section id="comments"><article><p>{noise}</p></article></section></main>
        <form><p>Sign up now</p><input></form><footer>{noise}</footer>""",
    "named": """<body class="has-sidebar"><div class="wrap with-sidebar"><div id="cookieBanner">{noise}</div>
        <div class="post"><h1>{title}</h1><div class="ad-slot">{noise}</div>
        <div class="text">{body}</div></div></div>""",
    "unnamed": """<div><ul>{links}</ul></div><div><h1>{title}</h1>{body}<p>Thanks for reading, come again.</p></div>
        <div><p>This site is kept by volunteers, who give no warranty of any kind for anything said here.</p></div>
        <div>{noise}</div>""",
    "talkative": """<div><div><h1>{title}</h1>{body}</div><div><h3>Readers say</h3>
        <div><b>Ann</b><p>{noise} {noise} {noise} {noise} {noise} {noise}</div>
        <div><b>Bo</b><p>{noise} {noise} {noise} {noise} {noise} {noise} {noise}</div></div></div>""",
    "table": """<table><tr><td>Welcome to our pages<tr><td><ul>{links}</ul><td><h1>{title}</h1>{body}<td>{noise}
        <tr><td>Printed on recycled pixels</table>""",
}


def make_pages(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows)
    )


def generate_site(rng, host, num_pages):
    """Yield (url, html, article) for each page. A third of the articles share a paragraph that is not boilerplate."""
    shared_paragraph = generate_text(rng, 2)
    for page_index in range(num_pages):
        paragraphs = [f"{generate_text(rng, 3)} <&>" for _ in range(rng.randint(1, 5))]
        blocks = [
            generate_text(rng, 1),
            *paragraphs,
            *[shared_paragraph] * (page_index % 3 == 0),
        ]
        html = _LAYOUTS[host].format(
            title=blocks[0],
            body="\n".join(f"<p>{escape(block)}</p>" for block in blocks[1:]),
            links="".join(
                f"<li><a href='/'>{generate_text(rng, 1, 2)}</a>"
                for _ in range(rng.randint(3, 9))
            ),
            noise=generate_text(rng, 1),
        )
        yield f"https://{host}.test/{page_index}", html, "\n\n".join(blocks)


@pytest.mark.parametrize("broadcast_tokens", [10**6, 0], ids=["broadcast", "shuffled"])
def test_extracts_articles_from_every_layout(spark, monkeypatch, broadcast_tokens):
    monkeypatch.setattr(html_extraction, "_BROADCAST_TOKENS", broadcast_tokens)
    rng = random.Random(1)
    pages = [page for host in _LAYOUTS for page in generate_site(rng, host, 15)]
    extracted_df = extract_main_text(
        make_pages(
            spark,
            [(page_id, url, html) for page_id, (url, html, _) in enumerate(pages)],
        )
    )
    assert collect_by_id(extracted_df, "text") == dict(
        enumerate(article for _, _, article in pages)
    )


def test_keeps_unmarked_boilerplate_without_template():
    _, html, article = next(generate_site(random.Random(2), "unnamed", 1))
    assert main_text(html, {}) == f"{article}\n\nThanks for reading, come again."


def test_handles_duplicates_missing_values_and_hosts_without_template(spark):
    url, html, article = next(generate_site(random.Random(3), "semantic", 1))
    rows = [(page_id, url, html) for page_id in (0, *range(6))] + [
        (None, None, html),
        (7, url, None),
        (8, "", ""),
    ]
    assert sorted(
        row["text"] for row in records(extract_main_text(make_pages(spark, rows)))
    ) == ["", "", *[article] * 8]


def test_near_duplicate_pages_on_same_host_keep_shared_paragraphs(spark):
    rng = random.Random(4)
    shared_paragraphs = [generate_text(rng, 4) for _ in range(5)]
    articles = [
        [*shared_paragraphs[:2], generate_text(rng, 1), *shared_paragraphs[2:]]
        for _ in range(8)
    ]
    rows = [
        (
            page_id,
            f"https://a.test/{page_id}",
            f"<article><p>{'<p>'.join(blocks)}</article><div>{generate_text(rng, 1)}</div>",
        )
        for page_id, blocks in enumerate(articles)
    ]
    assert collect_by_id(extract_main_text(make_pages(spark, rows)), "text") == dict(
        enumerate(map("\n\n".join, articles))
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<P>a &amp;lt; b&#33; &eacute;&nbsp;\n c<BR>d<p><b>e</b>f",
            "a &lt; b! é c d\n\nef",
        ),
        (
            "<p title='a>b'>1 < 2 <!-- <p>no</p> --> 3</div></span><p>cut <a href=",
            "1 < 2 3\n\ncut",
        ),
        (
            "<p>a<span class='ad'>b<span>c</span>d</span>e<button>f</p><p>g<script>h",
            "ae\n\ng",
        ),
        (
            "<article><h1>T</h1><p><a href=x>link</a></p><ul><li>a<li>b</ul><p hidden>c</article>",
            "T\n\nlink\n\na\n\nb",
        ),
        (
            "<form><div><h1>Title</h1><p>All is in one form.</div></form>",
            "Title\n\nAll is in one form.",
        ),
        ("Plain<br>text<br> <br>in parts", "Plain text\n\nin parts"),
        (
            "<html class=nav><my-app class=menu><h1>T</h1><p>a&#" + "9" * 5000,
            "T\n\na\ufffd",
        ),
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000, "deep"),
        ("<p>" + "word " * 200_000, ("word " * 200_000).strip()),
    ],
    ids=[
        "references",
        "broken",
        "inline furniture",
        "lists",
        "wrapper",
        "line breaks",
        "odd roots",
        "deep",
        "long",
    ],
)
def test_handles_markup_edge_cases(html, text):
    assert main_text(html, {}) == text
