"""The HTML pages defined in this module are synthetic test data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultscope.llm.html_extraction import LineBlockConfig, extract_main_text
from faultscope.llm.html_lines import Line
from faultscope.llm.queries import page_texts
from tests.llm.support import collect_column, prose, run_sql, sample_dir, table

TITLE = "A headline"
FIRST = prose(1, 60)
SHORT = "Yes."
LAST = prose(2, 70)
BLOCKS = [TITLE, FIRST, SHORT, LAST, SHORT]
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
BODY = f"<h1>{TITLE}</h1>{PARAGRAPHS}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 4)}</a>' for n in range(6))
    + "</ul>"
)
NOISE, RANT = prose(3, 14), prose(4, 260)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NOISE}</header><nav>{LINKS}</nav><main><article>{BODY}
        <footer>{NOISE}</footer></article><aside><p>{RANT}</aside></main><footer>{RANT}</footer>""",
    "named": f"""<div id="cookie-bar"><p>{RANT}</div><div class="post">{BODY}
        <div class="shareButtons">{NOISE}</div></div><div id=comments><p>{RANT}</p></div>""",
    "anonymous": f"""<div>{LINKS}</div><div>{NOISE}</div><div>{BODY}</div>
        <div><div><b>ann</b><p>{RANT}</p></div><div><p>{NOISE}</p></div></div><div>{NOISE}</div>""",
    "site_name_as_headline": f"<div><h1>Site</h1></div><div>{BODY}</div><div><p>{RANT}</div>",
    "site_name_over_all": f"<div><h1>Site</h1><div><p>{NOISE}</div><div>{BODY}</div></div>",
    "table": f"""<table><tr><td colspan=2>{NOISE}<tr><td>{LINKS}<td>{BODY}<td><p>{NOISE}
        <tr><td>{NOISE}</table>""",
    "headline_apart": f"<div>{NOISE}</div><div><h1>{TITLE}</h1></div><div>{PARAGRAPHS}</div>",
    "byline_between": f"""<div>{NOISE}</div><div><h1>{TITLE}</h1><div class="by">Ann</div>
        <div>{PARAGRAPHS}</div></div><div><p>{NOISE}</div>""",
    "teaser_above": f"""<div class="head"><h1>{TITLE}</h1><p>{FIRST}</div>
        <div class="body"><p>{SHORT}<p>{LAST}<p>{SHORT}</div><div><p>{NOISE}</div>""",
    "body_inside": f"<div><h1>{TITLE}</h1><p>{FIRST}<p>{SHORT}<div><p>{LAST}<p>{SHORT}</div></div>",
    "wrapped_paragraphs": f"<div><h1>{TITLE}</h1>"
    + PARAGRAPHS.replace("<p>", "<div><p>").replace("</p>", "</p></div>")
    + f"</div><div><div><p>{NOISE}</div></div>",
    "bare_divs": f"<div>{NOISE}</div><div><h1>{TITLE}</h1>"
    + PARAGRAPHS.replace("p>", "div>")
    + f"</div><div>{NOISE}</div>",
    "line_breaks": f"{LINKS}<div>{'<br> <br/>'.join(BLOCKS)}</div>{LINKS}<p>{NOISE}",
    "interrupted": f"""<div><h1>{TITLE}</h1><p>{FIRST}<div class="ad"><p>{RANT}</div>{LINKS}
        <p>{SHORT}<form><label>{NOISE}</label><input></form><p>{LAST}{LINKS}<p>{SHORT}</div>""",
    "columns": f"""<div class="col"><h1>{TITLE}</h1><p>{FIRST}</div><div><p>{SHORT}</div>
        <div class="col"><p>{LAST}<p>{SHORT}</div><div class="end"><p>{NOISE}</div>""",
    "wrapped_in_a_form": f'<form><div class="sidebar-layout"><nav>{NOISE}</nav>{BODY}</div></form>',
    "replies_as_articles": f"<article>{BODY}<section><article><p>{RANT}</article></section>",
    "article_header": f'<article><header><h1><a href="/">{TITLE}</a></h1></header>{PARAGRAPHS}',
    "headed_comments": f"""<div>{BODY}<h3>2 Comments</h3><h4>Ann</h4><p>{RANT}<p>{NOISE}
        <h3>Leave a reply</h3><p>{NOISE}</div>""",
    "labelled": f"""<article>{BODY}<div aria-label="Advertisement">{NOISE}</div>
        <div itemprop="comment"><p>{RANT}</div><label>{NOISE}<input></label></article>""",
    "wrapper_beside_long_comments": f"""<div class="content-sidebar-wrap">
        <article>{BODY}</article></div><div id="comments"><p>{RANT}</div>""",
    "lesser_headline": f"""<header><h1>Site</h1></header><div class="layout-sidebar">
        <article class="post comments-open"><h2>{TITLE}</h2>{PARAGRAPHS}</article></div>""",
    "unclosed_frame": f"<header>{NOISE}<nav>{LINKS}<article>{BODY}</article><footer>{RANT}",
    "odd_comment_ends": f"<!-- {NOISE} --!><h1>{TITLE}</h1><!-->{PARAGRAPHS}",
    "self_closed_script": f'<script src="a.js" />{BODY}<script/async>{RANT}</script>',
    "unseen": f"""<head><title>{RANT}</title><style>p>b{{}}</style></head>
        <script>"<p>{RANT}"</script>
        <!-- <p>{RANT} --><P HIDDEN>{RANT}</P>{BODY}<div style="display: none">{RANT}</div>""",
    "sections_named_by_topic": f"""<article><h1>{TITLE}</h1><section id="binary-search">
        <p>{FIRST}<p>{SHORT}</section><div id="related-work"><p>{LAST}<p>{SHORT}</div></article>""",
    "body_in_a_widget": f'<div><h1>{TITLE}</h1></div><div class="text-widget">{PARAGRAPHS}</div>',
    "wrapper_without_h1": f"""<div class="content-sidebar-wrap"><div><h2><a href="/">{TITLE}</a>
        </h2>{PARAGRAPHS}</div></div><div>{NOISE}</div>""",
    "unlike_sections": f"""<main><div class="a"><h1>{TITLE}</h1><p>{FIRST}</div><div class="b">
        <p>{SHORT}<p>{LAST}</div><p>{SHORT}</main><div>{NOISE}</div>""",
    "beside_a_teaser": f"""<article><h1>Also read</h1><p>{NOISE}</article>
        <div><h2>{TITLE}</h2>{PARAGRAPHS}</div>""",
    "discussion_inside": f"""<article>{BODY}<section><h2>Discussion</h2><div><b>ann</b>
        <p>{RANT}</div><div><b>bob</b><p>Agreed.</div></section></article>""",
    "article_in_a_wrapper_article": f'<article class="page"><article>{BODY}</article></article>',
    "long_notice_above": f"<div><p>{RANT}</div><h1>{TITLE}</h1><div>{PARAGRAPHS}</div>",
    "lesser_headline_apart": f"<div><h2>{TITLE}</h2></div><div>{PARAGRAPHS}</div>",
    "header_of_a_post": f"""<header><h1>Site</h1></header><div><header><h1>{TITLE}</h1></header>
        <div>{PARAGRAPHS}</div><footer>{NOISE}</footer></div>""",
    "lesser_header_of_a_post": f"""<div id="header"><h1>Site</h1></div>
        <div><div class="header"><h2>{TITLE}</h2></div>{PARAGRAPHS}</div>""",
    "header_of_a_document": f"<header><h1>{TITLE}</h1></header>{PARAGRAPHS}<footer>{RANT}</footer>",
    "site_header_above_a_notice": f"""<header><h1>Site</h1></header><div><p>{RANT}</div>
        <div>{BODY}</div>""",
    "sidebar_in_main": f'<main><div>{BODY}</div><div class="sidebar"><h3>Me</h3><p>{RANT}</main>',
    "long_sidebar": f"""<div><h1>{TITLE}</h1></div><div>{PARAGRAPHS}</div>
        <div class="left-sidebar"><p>{RANT}</div>""",
}


def extract_article_text(page):
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    words = (html.unescape(re.sub("<.*?>", "", block)).split() for block in blocks)
    return "\n\n".join(" ".join(block) for block in words if block)


def reference_passages(lengths, config):
    """Expand each dense window to the gaps on both sides; merge spans not split by a long gap."""

    def text_length(start, stop):
        return sum(lengths[max(start, 0) : max(stop, 0)])

    window_starts = range(1 - config.window, len(lengths))
    max_length = max(
        (text_length(i, i + config.window) for i in window_starts), default=0
    )
    passages = []
    for i in window_starts:
        if 0 < text_length(i, i + config.window) >= min(config.surge, max_length):
            start = stop = next(
                line for line in range(max(i, 0), len(lengths)) if lengths[line]
            )
            while text_length(start - config.window, start):
                start -= 1
            while text_length(stop, stop + config.window):
                stop += 1
            gap = range(passages[-1][1], start) if passages else ()
            if passages and all(
                text_length(line, line + config.long_dive) for line in gap
            ):
                start = passages.pop()[0]
            passages.append((start, stop))
    return passages


def reference_main_text(page):
    """Run the standard line-block algorithm on a page whose only layout tags are bare divs."""
    page = re.sub(
        r"<head>.*</head>|<!--.*?-->|<ul>.*?</ul>", "", " ".join(page.split())
    )
    page = re.sub("</?div>", "\n\n", page).replace("<p>", "\n")
    lines = [
        html.unescape(re.sub("<.*?>", "", line)).strip() for line in page.split("\n")
    ]
    passages = reference_passages(list(map(len, lines)), LineBlockConfig())
    return "\n\n".join(filter(None, lines[passages[0][0] : passages[-1][1]]))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 0, 3, 60, 100, 200]), max_size=60),
    st.integers(1, 4),
)
def test_passages_match_reference_implementation(lengths, window):
    config = LineBlockConfig(window, long_dive=5)
    assert config.passages(
        [Line("", length) for length in lengths]
    ) == reference_passages(lengths, config)


def test_text_density_finds_sample_articles_without_semantic_tags():
    for (page,) in run_sql("SELECT html FROM pages", sample_dir()):
        div_page = re.sub(
            r"<(/?)(?:article|aside|div|footer|header|main|nav)\b.*?>", r"<\1div>", page
        )
        assert LineBlockConfig().main_text(div_page) == (
            article := extract_article_text(page)
        )
        assert LineBlockConfig(window=12, long_dive=20).main_text(div_page) != article
        assert len(article) < 200 or reference_main_text(div_page) == article


def test_article_continues_at_subheading_after_gap():
    page = f'<div class="a">{BODY}</div><div class="b"><h2>More</h2><p>{RANT}</div><div>{NOISE}'
    assert LineBlockConfig().main_text(page).split("\n\n") == [*BLOCKS, "More", RANT]


def test_prefers_short_article_over_long_cookie_notice():
    page = (
        f'<div class="cookie-bar"><p>{RANT}</div><div><h1>{TITLE}</h1><p>{SHORT}</div>'
    )
    assert LineBlockConfig().main_text(page).split("\n\n") == [TITLE, SHORT]


@pytest.mark.parametrize(
    "header",
    [
        f"<header><h1>Site</h1>{LINKS}</header>",
        '<header role="banner"><h1>Site</h1></header>',
    ],
    ids=["with a menu", "declared"],
)
def test_site_header_is_not_used_as_title_of_untitled_article(header):
    assert (
        LineBlockConfig().main_text(f"{header}<div>{PARAGRAPHS}</div>").split("\n\n")
        == BLOCKS[1:]
    )


def test_tie_resolves_to_first_passage():
    assert (
        LineBlockConfig().main_text("<article>one</article><article>two</article>")
        == "one"
    )


@pytest.mark.parametrize(
    ("ending", "blocks"),
    [
        (
            '<p>We saw the <span class="search-term">lynx</span> today.',
            ["We saw the lynx today."],
        ),
        (
            '<p>See <a href="/r">the whole of the report</a>',
            ["See the whole of the report"],
        ),
        (f"<h2>Comments</h2><p>{RANT}", ["Comments", RANT]),
        (
            f'<section id="code-comments"><h2>Comments</h2><p>{RANT}</section>',
            ["Comments", RANT],
        ),
        (
            '<section id="social-impact"><h2>Impact</h2><p>None.</section>',
            ["Impact", "None."],
        ),
        (
            "<div><table><tr><td>1<td>2</table></div><div><p>End.</div>",
            ["1", "2", "End."],
        ),
        (f"<div><h4>Step</h4><p>{LAST}</div>" * 2, ["Step", LAST] * 2),
    ],
    ids=range(7),
)
def test_preserves_trailing_article_content(ending, blocks):
    text = LineBlockConfig().main_text(
        f"<article>{BODY}{ending}</article><div>{NOISE}</div>"
    )
    assert text.split("\n\n") == BLOCKS + blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert LineBlockConfig().main_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\t&amp;lt;  b&nbsp;&#233;&#xE9; </p>", "a &lt; b éé"),
        (
            '<p>un<b>bro</b>ken <a href="x>y" title=\'">\'>link</a> in text',
            "unbroken link in text",
        ),
        ("<p>one<br>two<p><b>three<p>1 < 2", "one two\n\nthree\n\n1 < 2"),
        ("<p>kept</div></b> <script>never closed", "kept"),
        ("<p>cut off <a hre", "cut off"),
        (f"<p>&#{'9' * 5000};", "�"),
        ("<h1>Only a headline</h1>", "Only a headline"),
        (f"<nav>{NOISE}</nav>{LINKS}<footer>{NOISE}", ""),
        (
            f"<div id=masthead><h1>Site</h1></div><div id=sidebar><h2>About</h2>{NOISE}</div>",
            "",
        ),
        (
            "<p>one<h2>Comments</h2><p>two<h2>Loops</h2>",
            "one\n\nComments\n\ntwo\n\nLoops",
        ),
    ],
    ids=range(10),
)
def test_extracts_and_normalizes_block_text(page, text):
    assert LineBlockConfig().main_text(page) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "</p>", "<a b='", "<!--", "<", "<script>", "&"]
)
def test_repeated_malformed_markup_does_not_hang(piece):
    assert LineBlockConfig().main_text("<p>word " + piece * 20_000).startswith("word")


def test_repeated_unterminated_end_tags_do_not_hang():
    assert (
        LineBlockConfig().main_text("<p>word <script>" + "</script " * 200_000)
        == "word"
    )


@pytest.mark.side_by_side
def test_handles_edge_case_pages_and_column_name_collision(spark):
    paragraphs = [prose(seed, 100) for seed in range(1000)]
    pages = [None, "", "no markup", "no markup", "<p>".join(paragraphs)]
    schema = "id int, html string, text int"
    pages_df = table(spark, [(n, page, 7) for n, page in enumerate(pages)], schema)
    texts = collect_column(extract_main_text(pages_df), "text", order="id")
    assert texts == ["", "", "no markup", "no markup", "\n\n".join(paragraphs)]
    assert extract_main_text(pages_df.limit(0)).collect() == []


@pytest.mark.side_by_side
def test_sample_page_texts_match_article_elements(spark):
    expected = []
    for page_id, url, page in run_sql("SELECT * FROM pages ORDER BY 1", sample_dir()):
        text = extract_article_text(page)
        expected.append((page_id, url, text, len(text)))
    assert sorted(page_texts(spark, sample_dir()).collect()) == expected
