import pytest
from hypothesis import given
from hypothesis import strategies as st

from stemwood.llm import html_extraction
from stemwood.llm.html_blocks import Page
from stemwood.llm.html_extraction import extract_main_text, extract_page_text

FIRST_PARAGRAPH = "The oaks, planted long ago, still stand along the road, and they shade it all summer."
SECOND_PARAGRAPH = "In autumn, when the leaves have fallen, the crews come to measure them, one by one."
PARAGRAPHS_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = "".join(
    f'<li><a href="/{n}">Another story, with a long title</a></li>' for n in range(9)
)
FRAGMENTS = "<p> </p> <a> <div> </div> <li> <main> <article> <h1> <!-- < ' x &#".split()
# Synthetic reader comment.
COMMENT = "<p>Well, I think, honestly, that this, all of it, is wrong, wrong, wrong, and long.</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{LINKS}</nav><article><h1>Oaks</h1>{PARAGRAPHS_HTML}</article><footer>{FIRST_PARAGRAPH}</footer>",
        f"<div><ul>{LINKS}</ul></div><div><h1>Oaks</h1>{PARAGRAPHS_HTML}</div><div>Contact us</div>",
        f'<div><h1>Oaks</h1><div class="post">{PARAGRAPHS_HTML}</div><div id="comments">{COMMENT * 9}</div>',
        f'<h1>Oaks</h1><div class="part"><p>{FIRST_PARAGRAPH}</div><div>Buy</div><div class="part">{SECOND_PARAGRAPH}',
        f"<header>Site</header><article><header><h1>Oaks</h1></header><section>{PARAGRAPHS_HTML}</section>",
        f'<article><h1>Oaks<p>{FIRST_PARAGRAPH}<div class="adSlot">Buy</div><ul>{LINKS}</ul><p><b>{SECOND_PARAGRAPH}',
        f'<form><div class="sidebar-layout"><main><h1>Oaks</h1>{PARAGRAPHS_HTML}<button>Go</button></main>',
        f'<div class="sidebar-left"><div><h1>Oaks</h1>{PARAGRAPHS_HTML}</div><div id=sidebar>{FIRST_PARAGRAPH}</div>',
        f"<article><h1>Oaks</h1>{PARAGRAPHS_HTML}</article><div><h2>9 comments</h2><article>{COMMENT * 9}",
        f"<main><header><h1>Oaks</h1></header><div>{PARAGRAPHS_HTML}</div></main>",
        f"<table><tr><td><ul>{LINKS}</ul><td><h2>Oaks</h2>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table>",
        f'<title>No</title><script>"</p>"</script><!--<p>no--><h1>Oaks</h1><p hidden>No</p>{PARAGRAPHS_HTML}',
    ],
    ids="""landmarks bare comments siblings sections inserts wrappers misnamed headed_comments
        header table invisible""".split(),
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == f"Oaks\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    ("inside", "after"),
    [
        (f"<h3>3 Comments</h3>{COMMENT}<h4>Ann</h4>{COMMENT}", ""),
        (
            "<div><a href=1>Previous</a> | <a href=2>Next</a></div><div>Advertisement</div>",
            "",
        ),
        ("", f"<div><div><h2>Comments</h2></div><div>{COMMENT * 9}</div></div>"),
        ("", f"<div>{f'<div class=c><b>Ann, 2 May</b>{COMMENT}</div>' * 12}</div>"),
        (
            "",
            f"<div id=commentlist>{COMMENT * 4}</div><div class=sitefooter>{COMMENT}</div>",
        ),
        ("", f"<div itemprop=comment>{COMMENT * 4}</div>"),
        (f"<div id=comments><h2>4 comments on Oaks</h2>{COMMENT * 4}</div>", ""),
        ("", f"<section class=js-comments-v2>{COMMENT * 400}</section>"),
    ],
    ids="heading labels wrapped_heading thread glued_names itemprop titled prefixed".split(),
)
def test_removes_trailing_comments_and_boilerplate(tag, inside, after):
    page = f"<{tag}><h1>Oaks</h1>{PARAGRAPHS_HTML}{inside}</{tag}>{after}"
    assert extract_page_text(page) == f"Oaks\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{COMMENT}</div><article><header><h1>Oaks</h1></header>{PARAGRAPHS_HTML}</article>{COMMENT * 2}",
        f"<article><h1>Oaks</h1>{PARAGRAPHS_HTML}<section><article>{COMMENT}</article></section></article>",
        f"<article><h1>Oaks</h1>{PARAGRAPHS_HTML}</article><article><h2><a>Elms</a></h2>{COMMENT}</article>",
        f"<div class=entry-header><h1>Oaks</h1></div><div class=entry-content>{PARAGRAPHS_HTML}</div>",
        f"<div class=post><header><h1>Oaks</h1></header><div class=commentary>{PARAGRAPHS_HTML}</div></div>",
        f"<body class=single-post><header><h1>Site</h1></header><div><h1>Oaks</h1>{PARAGRAPHS_HTML}</div>",
        f"<article><h1>Oaks</h1><h4>3 comments</h4>{PARAGRAPHS_HTML}</article>",
    ],
    ids="notices nested teasers entry_header post_header site_header comment_count".split(),
)
def test_extracts_only_article_headline_and_body(page):
    assert extract_page_text(page) == f"Oaks\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_extraction_resumes_after_related_stories_section():
    page = f"<h1>Oaks</h1><p>{FIRST_PARAGRAPH}<h2>Related stories</h2><p>Elms<h2>Autumn</h2><p>{SECOND_PARAGRAPH}"
    assert (
        extract_page_text(page)
        == f"Oaks\n{FIRST_PARAGRAPH}\nAutumn\n{SECOND_PARAGRAPH}"
    )


def test_keeps_repeated_blocks_that_do_not_follow_an_article():
    steps = f"<div><b>Step</b><p>{SECOND_PARAGRAPH}</div>" * 3
    lines = ["Step", SECOND_PARAGRAPH] * 3
    assert extract_page_text(
        f"<div><h1>Oaks</h1><p>{FIRST_PARAGRAPH}{steps}"
    ).splitlines() == ["Oaks", FIRST_PARAGRAPH, *lines]
    assert (
        extract_page_text(
            f"<header><h1>Site</h1>{FIRST_PARAGRAPH}</header><div>{steps}"
        ).splitlines()
        == lines
    )


@pytest.mark.parametrize(
    "part",
    [
        f'<section id="social-impact"><h2>Autumn</h2><p>{SECOND_PARAGRAPH}</p></section>',
        f'<h2>Autumn</h2><section id="related-work"><p>{SECOND_PARAGRAPH}</p></section>',
        f'<h2 id="market-share">Autumn</h2><p class="share-price">{SECOND_PARAGRAPH}</p>',
        f'<div class="cookie-recipe"><h2>Autumn</h2><p>{SECOND_PARAGRAPH}</p></div>',
    ],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_topical_class_or_id_is_not_treated_as_boilerplate(tag, part):
    page = (
        f'<{tag}><h1 id="best-cookies">Oaks</h1><p>{FIRST_PARAGRAPH}</p>{part}</{tag}>'
    )
    assert (
        extract_page_text(page)
        == f"Oaks\n{FIRST_PARAGRAPH}\nAutumn\n{SECOND_PARAGRAPH}"
    )


def test_ignores_id_derived_from_heading():
    page = f'<article><p>{FIRST_PARAGRAPH}<section id="cookies"><h2>Cookies</h2><p>{SECOND_PARAGRAPH}'
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\nCookies\n{SECOND_PARAGRAPH}"


def test_removes_span_with_boilerplate_class_only_if_it_is_a_whole_block():
    page = '<p>Open the <span class="menu">File</span> menu<p> <span class="ad"><b>Buy</b></span>'
    page += '<p><span class="menu">Edit</span> comes next'
    assert extract_page_text(page) == "Open the File menu\nEdit comes next"


@pytest.mark.parametrize(
    "wrapper",
    ['article class="post comments-open"', 'div class="content-sidebar-wrap"', "form"],
)
@pytest.mark.parametrize("heading", ["h1", "h2", "h3"])
@pytest.mark.parametrize(
    "above", ["", f"<header><h1>Site</h1></header><p class=ad>{FIRST_PARAGRAPH}</p>"]
)
def test_keeps_top_candidate_inside_boilerplate_like_wrapper(wrapper, heading, above):
    article = f"<{heading}>Oaks</{heading}>{PARAGRAPHS_HTML}".replace(
        " the ", " <a href=x>the</a> "
    )
    boilerplate = (
        f"<div class=sidebar>{COMMENT}</div><div id=comments>{COMMENT * 30}</div>"
    )
    page = f"{above}<{wrapper}>{article}{boilerplate}</{wrapper.split()[0]}><div>Contact us</div>"
    assert extract_page_text(page) == f"Oaks\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize("tag", ["main", "article"])
def test_prefers_article_in_boilerplate_like_wrapper_over_plain_div(tag):
    page = f"<header><h1>Site</h1>{FIRST_PARAGRAPH}</header><div class=content-sidebar-wrap>"
    page += f"<{tag}><h2>Oaks</h2>{PARAGRAPHS_HTML * 2}</{tag}></div><div>{PARAGRAPHS_HTML}</div>"
    assert extract_page_text(page).splitlines()[:5] == [
        "Oaks",
        *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 2,
    ]


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f"<p class=ad>{FIRST_PARAGRAPH * 3}<article></article><footer>{SECOND_PARAGRAPH}</footer>"
        )
        == ""
    )


def test_breaks_score_ties_by_document_order():
    oaks, elms = (
        f"<article><h1>{title}</h1>{PARAGRAPHS_HTML}</article>"
        for title in ("Oaks", "Elms")
    )
    assert (extract_page_text(oaks + elms)[:4], extract_page_text(elms + oaks)[:4]) == (
        "Oaks",
        "Elms",
    )


# A paragraph node is (plain text, link text); a container node is (opening tag, children).
PRIORS = {
    "div": 5,
    "section": 5,
    "blockquote": 3,
    "div class=story": 30,
    "div class=promo": 5,
}
TREES = st.recursive(
    st.tuples(
        st.sampled_from(["Yes", FIRST_PARAGRAPH, SECOND_PARAGRAPH * 5]),
        st.sampled_from(["", "More", FIRST_PARAGRAPH]),
    ),
    lambda inner: st.tuples(
        st.sampled_from(list(PRIORS)), st.lists(inner, min_size=1, max_size=4)
    ),
)


def markup_of(node):
    head, rest = node
    if head not in PRIORS:
        return f"<p>{head}<a>{rest}</a></p>"
    return f"<{head}>{''.join(map(markup_of, rest))}</{head.split()[0]}>"


def iter_paragraphs(children, depth=0):
    for head, rest in children:
        if head not in PRIORS:
            yield head + rest, rest, depth
        elif "promo" not in head:
            yield from iter_paragraphs(rest, depth + 1)


def reference_scores(node, boilerplate_depth=0):
    head, children = node
    if head not in PRIORS:
        return
    boilerplate_depth += "promo" in head
    text_score = n_chars = n_link_chars = 0
    for text, link_text, depth in iter_paragraphs(children):
        weight = 0 if depth > 4 else 1 / (depth + 1 if depth < 2 else 3 * depth)
        text_score += weight * (
            min(len(text) / 25, 1) + min(len(text) // 100, 3) + text.count(",")
        )
        n_chars += len(text.replace(" ", ""))
        n_link_chars += len(link_text.replace(" ", ""))
    score = text_score and PRIORS[head] + text_score
    if boilerplate_depth:
        has_enough_text = n_chars >= 100 and markup_of(node).count("<p>") > 1
        score = (
            has_enough_text
            * min(score, 12 * score / (score + 8))
            / boilerplate_depth**2
        )
    yield score and score * (1 - n_link_chars / n_chars)
    for child in children:
        yield from reference_scores(child, boilerplate_depth)


@given(TREES)
def test_container_scores_match_recursive_reference(tree):
    page = Page(markup_of(tree))
    html_extraction._flag_boilerplate(page)
    scores = html_extraction._score_containers(page.elements, page.blocks)
    actual = [
        scores.get(element, 0) for element in page.elements[1:] if element.tag != "p"
    ]
    assert actual == pytest.approx(list(reference_scores(tree)))


def test_decodes_html_entities_and_normalizes_whitespace():
    page = '<p title="a > b">\n Fish &amp;\tch<i>ip</i>s,<br>&#233; &lt;b&gt; &amp;amp; 1 < 2 </p>'
    assert extract_page_text(page) == "Fish & chips, é <b> &amp; 1 < 2"


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_normalized_nonempty_lines(fragments):
    lines = extract_page_text("".join(fragments)).splitlines()
    assert all(line == " ".join(line.split()) != "" for line in lines)


def test_handles_empty_malformed_and_large_pages(spark):
    expected = {
        None: "",
        "": "",
        f"<nav><ul>{LINKS}</ul></nav>": "",
        "plain text": "plain text",
        "<div>" * 50_000 + "deep": "deep",
        "<p>cut off <a href='" + "<a " * 50_000: "cut off",
        "&#" + "9" * 5_000 + ";": "�",
        "<p>line" * 50_000: "\n".join(["line"] * 50_000),
    }
    rows = [(None, page, "extra") for page in [*expected, ""]]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert [row.text for row in extract_main_text(pages).collect()] == [
        *expected.values(),
        "",
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
