"""Tests that learned wrappers match their training pages and extract the article text. All pages are synthetic."""

import html
import random
import re
from string import ascii_lowercase

import pytest

from sellthrough.llm import html_extraction, queries
from sellthrough.llm.frames import read_table
from sellthrough.llm.html_extraction import extract_main_text
from sellthrough.llm.html_tokens import CLOSE_TOKEN, TEXT_TOKEN, tokenize
from sellthrough.llm.main_content import Article
from sellthrough.llm.wrappers import Term, build_page_pattern
from tests.llm.corpora import random_text, with_clashing_columns
from tests.support import assert_same_rows, make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"

LAYOUTS = {
    "semantic": """<header><h1>The Daily</h1></header><nav>{links}</nav><main><div class="cookie-notice">{noise}</div>
        <article class="post has-comments"><header><h1>{title}</h1><p>{noise}</p></header>{body}
        <div class="ad">{noise}</div><form><p>{noise}</p></form></article>
        <section id="comments">{comments}</section></main><aside><article><p>{noise}</p></article></aside>""",
    "opaque": """<div class="x"><ul>{links}</ul></div><div class="y">We store your choices on this device.</div>
        <div class="w"><div class="k post-{number}"><h1>{title}</h1>{body}<div class="s">Tell a friend</div></div>
        <div class="q"><p>{noise}</p></div><div class="r">{comments}</div></div><div class="z">{noise}</div>""",
    "bare": "<div>{links}</div><div><h1>{title}</h1>{body}</div><div>{noise}</div>",
    "apart": """<div id="top"><h1>The Daily</h1></div><h1>{title}</h1><div id="story">{body}</div>
        <div id="extra">{noise}</div>""",
    "table": "<form><table><tr><td>{links}<td><h1>{title}</h1>{body}<tr><td>All rights reserved</table></form>",
    "flat": "<p>Welcome to our site</p><h1>{title}</h1>{body}<div>{links}</div><footer>{noise}</footer>",
}

# Layouts where each paragraph, and any element using ``name``, has an ID or class unique to its page.
NAMED_LAYOUTS = {
    "body": '<article><h1>{title}</h1><div class="body">{body}</div></article>',
    "unmarked": '<h1>{title}</h1><div id="story">{body}</div><div id="extra">{noise}</div>',
    "article": '<article id="{name}"><h1>{title}</h1>{body}</article><article class="next">{noise}</article>',
    "header": '<article><header id="{name}"><h1>{title}</h1><p>{noise}</p></header><div>{body}</div></article>',
    "byline": '<article><header><h1>{title}</h1><p id="{name}">{noise}</p></header><div>{body}</div></article>',
    "title": '<article><header><h1 class="{name}">{title}</h1></header><div>{body}</div></article>',
    "title apart": '<h1 class="{name}">{title}</h1><div id="story">{body}</div><div id="extra">{noise}</div>',
    "advert": '<main><h1>{title}</h1><div>{body}<p class="ad {name}">{noise}<p class="s">Tell a friend</div></main>',
}


def page(rng: random.Random, layout: str) -> tuple[str, str]:
    """Generate a page with the given layout and return its HTML and expected article text."""
    templates = ["<p>{}</p>"] * 2 + rng.choices(
        ["<p>{}", "<h2>{}</h2>", "<ul><li>{}</ul>", "<p><i>{}</i><br></p>"], k=5
    )
    title, *blocks = [
        random_text(rng, 4),
        *(random_text(rng, 30) for _ in templates[: rng.randint(2, 7)]),
    ]
    comment = '<div class="c"><b>{}</b><p>{}</p></div>'
    rendered = LAYOUTS[layout].format(
        title=title,
        body="\n".join(
            template.format(block) for template, block in zip(templates, blocks)
        ),
        links="".join(
            f'<li><a href="/{n}">{random_text(rng, 2)}</a>'
            for n in range(rng.randint(2, 6))
        ),
        comments="".join(
            comment.format(random_text(rng, 1), random_text(rng, 40))
            for _ in range(rng.randrange(9))
        ),
        noise=random_text(rng, 8),
        number=rng.randrange(999),
    )
    return (
        f"<html><head><title>{title}</title></head><body>{rendered}</body></html>",
        " ".join([title, *blocks]),
    )


def learn_test_wrapper(*pages: str) -> Term:
    (batch,) = html_extraction._generalize_patterns(
        ("host", build_page_pattern(*tokenize(source))) for source in pages
    )
    return Term.from_json(batch["wrapper"][0].as_py())


def extract_article_texts(*pages: str) -> list[str]:
    article = Article(learn_test_wrapper(*pages))
    return [
        " ".join(
            blocks[n].text() for n in article.blocks(build_page_pattern(tokens, blocks))
        )
        for tokens, blocks in map(tokenize, pages)
    ]


def test_mismatches_generalize_to_slots_optionals_and_repeated_groups():
    wrapper = learn_test_wrapper(
        "<h1>a</h1><dl><dt>k<dd>1</dl>",
        "<h1>b</h1><h2>new</h2><dl><dt>k<dd>2<dt>k<dd>3</dl>",
    )
    assert (
        wrapper.expression()
        == "<page><h1>#text</>(<h2>#text</>)?<dl>(<dt>#text</><dd>#text</>)+</></>"
    )
    assert [
        slot.constant is None for slot in wrapper.walk() if slot.label == TEXT_TOKEN
    ] == [True, False, False, True]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_matches_training_pages_and_extracts_articles(layout):
    rng = random.Random(1)
    pages = dict(page(rng, layout) for _ in range(12))
    wrapper = learn_test_wrapper(*pages)
    for source, article in pages.items():
        tokens, blocks = tokenize(source)
        stream = "".join(
            token if token == TEXT_TOKEN else f"<{token}>"
            for token in ["page", *tokens, CLOSE_TOKEN]
        )
        assert re.fullmatch(wrapper.expression(), re.sub("<[^/>]+></>", "", stream))
        assert (
            " ".join(
                blocks[n].text()
                for n in Article(wrapper).blocks(build_page_pattern(tokens, blocks))
            )
            == article
        )


def test_duplicate_page_text_is_not_treated_as_boilerplate():
    duplicate_page = (
        "<h1>One</h1><p>a</p><h2>Only here</h2><ul><li>same<li>same<li>same</ul>"
    )
    wrapper = learn_test_wrapper(
        *[duplicate_page] * 5, "<h1>Two</h1><p>b</p>", "<h1>Three</h1><p>c</p>"
    )
    assert Article(wrapper).blocks(
        build_page_pattern(*tokenize(duplicate_page))
    ) == list(range(6))


def test_pruning_rare_wrapper_terms_preserves_text(monkeypatch):
    monkeypatch.setattr(html_extraction, "WRAPPER_TERMS", 12)
    pages = [
        f'<article><p>text {name}</p><div class="{name}">rare</div></article>'
        for name in "bcdefghijklmnopqrstu"
    ]
    wrapper = learn_test_wrapper(*pages)
    assert len(list(wrapper.walk())) <= 12
    assert all(
        Article(wrapper).blocks(build_page_pattern(*tokenize(source))) == [0, 1]
        for source in pages
    )


@pytest.mark.parametrize("layout", NAMED_LAYOUTS)
def test_large_site_extraction_is_unaffected_by_wrapper_pruning(monkeypatch, layout):
    rng, pages = random.Random(3), {}
    for _ in range(200):
        name, *paragraph_ids = (
            "".join(rng.choices(ascii_lowercase, k=9)) for _ in range(5)
        )
        title, blocks = random_text(rng, 4), [
            random_text(rng, 30) for _ in paragraph_ids
        ]
        body = "".join(
            f'<p id="{paragraph_id}">{block}</p>'
            for paragraph_id, block in zip(paragraph_ids, blocks)
        )
        source = NAMED_LAYOUTS[layout].format(
            title=title, body=body, name=name, noise=random_text(rng, 8)
        )
        pages[source] = " ".join([title, *blocks])
    assert len(list(learn_test_wrapper(*pages).walk())) <= html_extraction.WRAPPER_TERMS
    assert extract_article_texts(*pages) == list(pages.values())
    df = make_df(
        PAGES_SCHEMA, [(n, "large.invalid", source) for n, source in enumerate(pages)]
    )
    assert_same_rows(
        extract_main_text(df.repartition(3)).select("page_id", "text"),
        list(enumerate(pages.values())),
    )
    monkeypatch.setattr(html_extraction, "WRAPPER_TERMS", 10**9)
    assert extract_article_texts(*pages) == list(pages.values())


def test_removes_boilerplate_from_large_template():
    class_names = [
        "".join(random.Random(n).choices(ascii_lowercase, k=9)) for n in range(600)
    ]
    menu = "".join(
        f'<div class="{class_name}">entry</div>' for class_name in class_names
    )
    pages = [
        f"<nav>{menu}</nav><h1>Title {n}</h1><p>story {n}</p><div>Tell a friend</div>"
        for n in range(4)
    ]
    assert extract_article_texts(*pages) == [f"Title {n} story {n}" for n in range(4)]


@pytest.mark.parametrize("depth", [64, 400])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_unclosed_containers_do_not_affect_extraction(layout, depth):
    rng = random.Random(4)
    pages = dict(page(rng, layout) for _ in range(12))
    assert extract_article_texts(
        *("<div>" * depth + source for source in pages)
    ) == list(pages.values())


@pytest.mark.parametrize(
    "opening", ["<div>", "<form>", "<main>", '<div class="menu"><section>']
)
def test_removes_boilerplate_at_any_nesting_depth(opening):
    nested = "<div>" * 1000
    before = f'<nav>{nested}menu</nav><center>{nested}<a href="/">link</a></center><figure hidden>{nested}unseen</figure>'
    after = '<div class="comment"><p>reply' * 1000
    source = f"{opening * 3000}{before}<main><article><h1>Title</h1>{nested}<p>story</article>{after}"
    assert extract_article_texts(source) == ["Title story"]


def test_extracts_main_text_for_every_row(as_on_a_cluster):
    rng = random.Random(2)
    cases = [
        (f"https://{name}.invalid/{n}", *page(rng, name))
        for name in LAYOUTS
        for n in range(15)
    ]
    cases += [
        ("http://mixed.invalid/", *page(rng, name))
        for name in ["semantic"] * 5 + ["bare"] * 2
    ]
    cases += [
        (
            "http://apart.invalid/",
            "<h1>A title</h1><p>and a story elsewhere",
            "A title and a story elsewhere",
        )
    ]
    cases += [("http://copies.invalid/", *page(rng, "semantic"))] * 4
    edge_cases = {
        None: "",
        "": "",
        "just  text, 1 < 2": "just text, 1 < 2",
        '<P title="a>b">un<b>broken</b> &amp;lt; &#233;&nbsp;\n x<br>y<!-- <p>no --></p></div>': "unbroken &lt; é x y",
        '<script>a = "</p>"</script><p>shown</p><p hidden>not</p><style>p {': "shown",
        "<nav>only a menu</nav>": "",
        "<nav>unclosed<article><h1>A title</h1><p>and its story": "A title and its story",
        "<div>" * 3000 + "deep": "deep",
        "<article>" + "<p>again" * 30_000: " ".join(["again"] * 30_000),
    }
    cases += [(None, *case) for case in edge_cases.items()]
    cases += [(f"odd{n}.invalid", *case) for n, case in enumerate(edge_cases.items())]
    pages = with_clashing_columns(
        make_df(
            PAGES_SCHEMA,
            [(n % 100, url, source) for n, (url, source, _) in enumerate(cases)],
        )
    )
    actual = extract_main_text(pages.repartition(5)).select("page_id", "text", "host")
    assert_same_rows(
        actual, [(n % 100, article, "host") for n, (*_, article) in enumerate(cases)]
    )


def test_empty_input_returns_no_rows():
    assert extract_main_text(make_df(PAGES_SCHEMA, [])).collect() == []


def test_page_texts_report_matches_article_element_text(spark, medium):
    expected = []
    for page_id, url, source in read_table(spark, medium, "pages").collect():
        article = re.search("(?s)<article>.*</article>", source)[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.run_page_texts(spark, medium), expected)
