"""Tests for main-text extraction on synthetic HTML pages, some intentionally malformed."""

import time

import pytest

from decant.llm.extraction import extract_main_text, extract_page_text
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

FIRST_PARAGRAPH = "The river rose in the night, and by morning the lower fields, the road and the mill were all under water."
SECOND_PARAGRAPH = "Nobody was hurt, although the miller, who had stayed to watch the wheel, had to be fetched from the roof."
THIRD_PARAGRAPH = "The council will meet on Monday to decide, at last, whether the old dyke is to be raised or moved back."
COMMENT_HTML = (
    "<p>"
    + "I have said it before, and I will say it again, this was, is, and will be a disgrace. "
    * 9
    + "</p>"
)
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(9))
    + "</ul>"
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}"
ARTICLE_TEXT = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\n{THIRD_PARAGRAPH}"

PAGE_CASES = {
    "semantic": (
        f"<header><h1>Daily</h1></header><nav>{MENU_HTML}</nav><main><article><header><h1>Flood</h1></header>{ARTICLE_HTML}"
        f"<footer>Filed under weather</footer></article><aside>{COMMENT_HTML}</aside></main><footer>{COMMENT_HTML}</footer>",
        f"Flood\n{ARTICLE_TEXT}",
    ),
    "unnamed divisions": (
        f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>All rights reserved</div>",
        ARTICLE_TEXT,
    ),
    "table layout": (
        f"<table><tr><td>{MENU_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br>{THIRD_PARAGRAPH}<tr><td>Contact us</table>",
        ARTICLE_TEXT,
    ),
    "long comments": (
        f'<div class="post"><p>Short.</div><div id="comments"><article>{COMMENT_HTML}</article><div>{COMMENT_HTML}</div></div>',
        "Short.",
    ),
    "article in two parts": (
        f'<div><div>{ARTICLE_HTML}</div><div class="adSlot">Buy now</div><div>{ARTICLE_HTML}</div></div>',
        f"{ARTICLE_TEXT}\n{ARTICLE_TEXT}",
    ),
    "short last part": (
        f'<div class="x">{ARTICLE_HTML}</div><div class="x"><p>End</div><div class="y">Imprint</div>',
        f"{ARTICLE_TEXT}\nEnd",
    ),
    "lead beside the body": (
        f"<div><h1>Flood</h1><p>It was wet.</p><div>{ARTICLE_HTML}</div></div>",
        f"Flood\nIt was wet.\n{ARTICLE_TEXT}",
    ),
    "sections": (
        f"<article><section>{ARTICLE_HTML}</section><section><h2>More</h2>Soon</section></article>",
        f"{ARTICLE_TEXT}\nMore\nSoon",
    ),
    "furniture inside": (
        f'<article><p>{FIRST_PARAGRAPH}</p><div class="share-bar">Share</div><form><label>Mail</label>Sign up</form>'
        f'<div>{MENU_HTML}</div><p hidden>No</p><p style="display: none">No</p>'
        f'<p title="a hidden gem">{SECOND_PARAGRAPH}<button>More</button></article>',
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ),
    "misleading wrappers": (
        f'<form><div class="has-sidebar"><div id="sidebar-wrap"><main>{ARTICLE_HTML}</main></div></div></form>',
        ARTICLE_TEXT,
    ),
    "linked teasers": (
        f'<div><p><a href="/">{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {THIRD_PARAGRAPH}</a></div><div><p>{FIRST_PARAGRAPH}</div>',
        FIRST_PARAGRAPH,
    ),
    "inline markup": (
        '<P>Fish&nbsp;&amp; ch<B>ip</B>s &lt;b&gt;\n\t &#x1F375; <a href="?a>b">1 < 2</a><!-- <p>no --> &eacute;',
        "Fish & chips <b> 🍵 1 < 2 é",
    ),
    "lists and quotes": (
        f"<div><p>Two:<ul><li>{FIRST_PARAGRAPH}<li>{SECOND_PARAGRAPH}</ul><blockquote>So</blockquote></div>",
        f"Two:\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nSo",
    ),
    "scripts": (
        f'<title>No</title><style>p{{}}</style><p>{FIRST_PARAGRAPH}<script>x="</p><p>no"</SCRIPT ></p><script>cut off',
        FIRST_PARAGRAPH,
    ),
    "cut off in a tag": (
        f'<p>{FIRST_PARAGRAPH}</p><p class="unfinished',
        FIRST_PARAGRAPH,
    ),
    "only furniture": (
        f'<nav>{MENU_HTML}</nav><div class="cookie-notice">{COMMENT_HTML}</div><footer>{COMMENT_HTML}</footer>',
        "",
    ),
    "impossible references": (f"<p>&#{'9' * 5000};&#xD800;", "\ufffd\ufffd"),
    "anchors of headings": (
        f'<article><h2 id="related-work">Related work</h2>{ARTICLE_HTML}<h3 class="related">See also</h3></article>',
        f"Related work\n{ARTICLE_TEXT}",
    ),
    "highlighted code": (
        f'<article>{ARTICLE_HTML}<pre><code>x = 1 <span class="token comment"># one</span></code></pre></article>',
        f"{ARTICLE_TEXT}\nx = 1 # one",
    ),
    "oddly closed comments": (
        f"<div><!--><p>{FIRST_PARAGRAPH}<!---><p>{SECOND_PARAGRAPH}<!-- no --!><p>{THIRD_PARAGRAPH}</div>",
        ARTICLE_TEXT,
    ),
    "no markup": (" just\n words ", "just words"),
}


@pytest.mark.parametrize("name", PAGE_CASES)
def test_extracts_article_and_removes_boilerplate(name):
    html, expected = PAGE_CASES[name]
    assert extract_page_text(html) == expected


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "</div>", "<a href=x>", '<i x="', "<!--", "<", "<p>word"]
)
def test_deeply_nested_and_malformed_pages_take_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(f"<p>{FIRST_PARAGRAPH}</p>" + unit * 50_000)
    assert time.process_time() - start_time < 10


def test_extracts_text_for_every_row(spark):
    long_html = f"<article>{ARTICLE_HTML * 3000}</article>"
    rows = [
        (1, "u", ARTICLE_HTML),
        (1, "u", ARTICLE_HTML),
        (None, None, None),
        (2, "v", ""),
        (3, "w", long_html),
        (4, "x", "<p>🍵"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    ).selectExpr("*", "1 AS text")
    expected_texts = [
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "",
        "",
        "\n".join([ARTICLE_TEXT] * 3000),
        "🍵",
    ]
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    assert_same_rows(
        extracted_df,
        [(*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)],
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_replaces_invalid_utf8_bytes(spark):
    pages_df = create_df(spark, "html binary", [(b"<p>caf\xe9",)])
    assert_same_rows(extract_main_text(pages_df, keep=()), [("caf\ufffd", 4)])
