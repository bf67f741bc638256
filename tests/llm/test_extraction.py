"""Test wrapper inference and main text extraction, using synthetic pages and reader comments."""

import html
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sunloam.llm import queries
from sunloam.llm.extraction import extract_main_text, infer_host_wrappers
from sunloam.llm.html_blocks import Text, read_blocks
from sunloam.llm.wrappers import Field, infer_wrapper
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id long, url string, html string"

TAG_SOUP_STRATEGY = st.lists(
    st.sampled_from(
        ["<p>", "</p>", "<div>", "</div>", "<li>", "<h2>", "</h2>", "<hr>", "a", "b"]
    ),
    max_size=16,
).map("".join)


def infer_wrapper_from_html(pages):
    return infer_wrapper(map(read_blocks, pages))


def article_of(page):
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(fragment).split())
        for fragment in re.split("<.*?>", article)
    )
    return "\n\n".join(filter(None, blocks))


def plain_page(seed):
    """Return a page with no semantic tags or class names, and its expected article text."""
    blocks = [
        f"Title {seed}",
        *(generate_text(seed + i, 30) for i in range(1 + seed % 3)),
    ]
    paragraphs = "".join(f"<p>{block}" for block in blocks[1:])
    page = (
        '<div class="a"><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></div>'
        f'<div class="b">{generate_text(0, 200)}</div>'
        f'<div class="c"><h1>{blocks[0]}</h1>{paragraphs}<div class="d">Tell a friend</div></div>'
        f'<div class="e">Visitor number {seed}</div>'
    )
    return page, "\n\n".join(blocks)


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>x", "<h1>a</h1><p>y"], "<h1>'a'</h1><p>{slot}</p>"),
        (["<p>a", "<h1>b</h1><p>a"], "(<h1>'b'</h1>)?<p>'a'</p>"),
        (["<li>a", "<li>b<li>c"], "(<li>{slot}</li>)+"),
        (["<li>a<li>b", ""], "(<li>{slot}</li>)*"),
        (
            ["<dt>k<dd>1", "<dt>k<dd>2<dt>k<dd>3", "<dt>k<dd>4"],
            "(<dt>'k'</dt><dd>{slot}</dd>)+",
        ),
        (["<ul><li>a</ul><ul><li>b<li>c</ul>"], "(<ul>(<li>{slot}</li>)+</ul>)+"),
    ],
)
def test_mismatches_become_slots_optionals_and_repeats(pages, expression):
    assert str(infer_wrapper_from_html(pages)) == f"<body>{expression}</body>"


@given(st.lists(TAG_SOUP_STRATEGY, min_size=1, max_size=4))
def test_wrapper_matches_all_input_pages(pages):
    def serialize(node):
        if isinstance(node, Text):
            return f"'{node.text}'"
        return f"<{node.label}>{''.join(map(serialize, node.children))}</>"

    def to_regex(term):
        if isinstance(term, Field):
            return f"'{term.constant or '[ab]+'}'"
        groups = (
            f"(?:{''.join(map(to_regex, group.members))})"
            f"{{{1 - group.optional},{'' if group.repeated else 1}}}"
            for group in term.groups
        )
        return f"<{term.label}>{''.join(groups)}</>"

    pattern = to_regex(infer_wrapper_from_html(pages))
    assert all(re.fullmatch(pattern, serialize(read_blocks(page))) for page in pages)


SINGLE_PAGES = [
    ("just  text", "just text"),
    ("<p>a &amp; b&#233;&#x41;&lt;p&gt; &amp 1 < 2</p>", "a & béA<p> & 1 < 2"),
    ("<P>one\n <b>bo</b>ld<br>line<p>two", "one bold line\n\ntwo"),
    (
        '<script>var t="</p>";</script><!-- <p>no --><style>p{}</style><p title="a>b">yes',
        "yes",
    ),
    ("<p>cut <a href='x", "cut"),
    ("<nav>menu</nav><article></article><p>elsewhere", ""),
    ("<form>Search<main><p>Inside a form</main></form>", "Inside a form"),
    ("<form>Search<article><p>Inside a form</article></form>", "Inside a form"),
    (
        "<p>one <svg><svg/><text>icon</text></svg> <button>Go</button> block",
        "one block",
    ),
    ("<p>a <noscript><p>Enable scripts</p></noscript>b<video>No player</video>", "a b"),
    ("<p>a <span class=ad>Buy <span>it</span> now</span>b <img class=ad>c", "a b c"),
    ("<p>a<span hidden>never closed<p>b<i class=promo>nor this</p>c", "a\n\nb\n\nc"),
    ("<pre>x <span class=comment># code</span></pre>", "x # code"),
    ("<body class=ads><div style='display: none'>unseen</div><p>seen", "seen"),
    ("<article class='post comments-open ad-free'><p>Text</article>", "Text"),
    ("<div>" * 5000 + "deep<aside>not this</aside>down", "deep\n\ndown"),
    (f"<p>&#{'9' * 5000};", "\ufffd"),
    (
        "<header>Site</header><div id='cookie-bar'>Cookies!</div><article><header><h1>Title"
        "</h1></header><p>Text with a <a href=x>link</a>.<div class='ad wide'>Buy</div><ul><li>"
        "Point</ul><form>Sign up</form><section class=comments><article><p>First, and longer "
        "than the article itself!</article></section></article><footer>Bye</footer>",
        "Title\n\nText with a link.\n\nPoint",
    ),
]

# Each SITE_TEMPLATES entry is (page template, expected article blocks, page count). The
# placeholders N, HEAD, BODY, MORE and REPLIES are filled with different values on each page.
SHARED_TEXT = generate_text(0, 40)
SITE_TEMPLATES = {
    "a box named after its sidebar": (
        "<div class='layout sidebar-right'><article><h1>HEAD</h1><p>BODY</article>"
        "<div class=sidebar><p>MORE</div></div>",
        "HEAD|BODY",
        5,
    ),
    "such a box without an article": (
        "<div class=sidebar-left><div><h1>HEAD</h1><p>BODY</div></div><div>Page N</div>",
        "HEAD|BODY",
        5,
    ),
    "one body under three headlines": (
        f"<article><h1>HEAD</h1><p>{SHARED_TEXT}",
        f"HEAD|{SHARED_TEXT}",
        3,
    ),
    "the same without an article": (
        f"<div class=a><h1>HEAD</h1></div><div class=b><p>{SHARED_TEXT}</div>",
        f"HEAD|{SHARED_TEXT}",
        3,
    ),
    "copies": (
        "<div class=ad>N</div><article><h1>A</h1><p>Same</article>",
        "A|Same",
        9,
    ),
    "telling words within names": (
        "<article><p>BODY<section id=related-work><h2 id=social-impact>HEAD</h2><p>MORE</section>"
        "<div class=related-posts>Also N</div></article>",
        "BODY|HEAD|MORE",
        4,
    ),
    "linked lists and shared table heads": (
        "<article><p>BODY<ul><li><a href=x>Source N</a><li><a href=y>Atlas</a></ul>"
        "<table><tr><th>Crop<th>Yield<tr><td><a href=z>Rye N</a><td>N</table></article>",
        "BODY|Source N|Atlas|Crop|Yield|Rye N|N",
        3,
    ),
    "constant first and last paragraphs": (
        "<article><h1>HEAD</h1><p>Dear reader<p>BODY<p>MORE<p>No copying!</article>",
        "HEAD|BODY|MORE",
        9,
    ),
    "unnamed comments in an article": (
        "<article><h1>HEAD</h1><p>BODY<div class=talk><h3>Talk</h3>REPLIES</div></article>",
        "HEAD|BODY",
        5,
    ),
    "unnamed comments that outweigh the body": (
        "<div><h1>HEAD</h1><p>BODY</div><div class=x>REPLIES</div>",
        "HEAD|BODY",
        5,
    ),
    "comments without names": (
        "<article><p>BODY<p>MORE<div><div><p>Great N</div><div><p>Thanks N</div></div></article>",
        "BODY|MORE",
        3,
    ),
    "a body in boxes is no comments": (
        "<article><p>Lead N<div><div><p>BODY</div><div><p>MORE</div></div>",
        "Lead N|BODY|MORE",
        3,
    ),
    "a headline and lead before the body's box": (
        "<div class=top><h1>HEAD</h1><p>Lead N</div><div class=b><p>BODY<p>MORE</div><div>Seen N",
        "HEAD|Lead N|BODY|MORE",
        3,
    ),
    "a constant headline above a misleading name": (
        "<h1>Site</h1><p>Motto<div class=sidebar-right><article><p>BODY</article></div>",
        "BODY",
        3,
    ),
    "links between paragraphs of a bare page": (
        "<ol><li><a href=/>Home</a></ol><p>BODY<ul><li><a href=x>Source N</a></ul><p>MORE",
        "BODY|Source N|MORE",
        3,
    ),
    "an unnamed teaser": (
        "<div><h1>HEAD</h1><p>BODY</div><div class=x><article><p>MORE</article></div>",
        "HEAD|BODY",
        3,
    ),
    "notes in a section are no comments": (
        "<article><p>BODY<section><p>MORE<div class=n>a N</div><div class=n>b N</div></section>",
        "BODY|MORE|a N|b N",
        3,
    ),
    "chapters are no comments": (
        "<div><p>BODY<div><div><h2>One</h2><p>MORE</div><div><h2>HEAD</h2><p>N</div></div></div>",
        "BODY|One|MORE|HEAD|N",
        4,
    ),
    "successive articles": (
        "<article><p>BODY</article><article><p>MORE</article>",
        "BODY|MORE",
        2,
    ),
    "articles of equal weight": (
        "<article id=a><p>aN</article><article id=b><p>bN",
        "aN",
        2,
    ),
    "teasers beside a plain article": (
        "<div><h1>HEAD</h1><p>N</div><div class=related><article><p>BODY</article></div>",
        "HEAD|N",
        3,
    ),
}


def fill_template(template, seed):
    replies = (
        f"<div><div class=by>Ann {n}</div><p>{generate_text(n, 50)}</div>"
        for n in range(seed % 4)
    )
    replacements = {
        "HEAD": f"Title {seed}",
        "BODY": generate_text(seed + 1, 30),
        "MORE": generate_text(seed + 99, 20),
    }
    replacements |= {"REPLIES": "".join(replies), "N": str(seed), "|": "\n\n"}
    return re.sub(
        r"HEAD|BODY|MORE|REPLIES|N\b|\|", lambda match: replacements[match[0]], template
    )


CASES_BY_HOST = {
    **{f"single page {i}": [case] for i, case in enumerate(SINGLE_PAGES)},
    **{
        name: [
            (fill_template(page, seed), fill_template(text, seed))
            for seed in range(count)
        ]
        for name, (page, text, count) in SITE_TEMPLATES.items()
    },
    "a template that no markup names": list(map(plain_page, range(1, 6))),
}


@pytest.fixture(scope="module")
def extracted(frame):
    hosts = {**CASES_BY_HOST, "alone": [plain_page(1)]}
    rows = [
        (n, f"x://{host}", page)
        for host in hosts
        for n, (page, _) in enumerate(hosts[host])
    ]
    results = sorted(extract_main_text(frame(PAGES_SCHEMA, rows)).collect())
    return lambda host: [row.text for row in results if row.url == f"x://{host}"]


@pytest.mark.parametrize("host", CASES_BY_HOST)
def test_extracts_articles_for_each_host(extracted, host):
    assert extracted(host) == [text for _, text in CASES_BY_HOST[host]]


def test_cannot_infer_template_from_single_page(extracted):
    assert extracted("alone") != [plain_page(1)[1]]


def test_edge_case_rows_and_skewed_host(cluttered):
    long_text = generate_text(1, 3000) * 60
    cases = [
        *(
            (seed, f"http://big.example/{seed}", *plain_page(seed))
            for seed in range(1, 121)
        ),
        (None, None, None, ""),
        (200, "no host", "", ""),
        *[(201, "http://small.example/", f"<p>{long_text}", long_text)] * 2,
    ]
    pages = cluttered([case[:3] for case in cases], PAGES_SCHEMA)
    actual = extract_main_text(pages, batch_pages=30).collect()
    assert Counter(actual) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    (row,) = infer_host_wrappers(pages).filter("host = 'big.example'").collect()
    assert row.n_pages == 120 and "<p>{slot}</p><div.d>'constant'</div>" in row.wrapper


@pytest.mark.parametrize("batch_pages", [5, 100, 10_000])
def test_extracted_text_is_independent_of_batch_size(frame, batch_pages):
    cases = []
    for seed in range(400):
        item = "<a href=x>Point N</a>" if seed % 6 else "Point N"
        extra = f"<div class={'abcdefgh'[seed % 8]}{'xyz'[seed % 3]}>MORE</div>"
        page = f"<div><h1>HEAD</h1><p>BODY<ul><li>{item}</ul>{extra}<p class=q>The end</div>"
        cases.append(
            (fill_template(page, seed), fill_template("HEAD|BODY|Point N|MORE", seed))
        )
    rows = [
        (page_id, "http://big.example/", page)
        for page_id, (page, _) in enumerate(cases)
    ]
    actual = sorted(
        extract_main_text(frame(PAGES_SCHEMA, rows), batch_pages=batch_pages).collect()
    )
    assert [row.text for row in actual] == [text for _, text in cases]


def test_boilerplate_support_is_counted_across_whole_host(frame):
    extras = {
        **dict.fromkeys((3, 23, 43), ("a", "From our archive")),
        **dict.fromkeys((5, 25), ("b", "On two pages and their copies")),
        **dict.fromkeys((7, 27, 47), ("c", "Five stars")),
        57: ("c", "One star"),
    }
    pages, expected = [], []
    for host, seed in [*(("big", seed) for seed in [*range(60), 5, 25]), ("other", 3)]:
        (css_class, extra), text = extras.get(seed, ("d", "")), generate_text(seed, 20)
        page = f"<article><p>{text}<div class={css_class}>{extra}</div></article>"
        pages.append((len(pages), f"http://{host}.example/{len(pages)}", page))
        expected.append(
            f"{text}\n\n{extra}"
            if extra and (host, css_class) != ("big", "a")
            else text
        )
    actual = extract_main_text(
        frame(PAGES_SCHEMA, pages), batch_pages=1, backbone_outlines=1
    ).collect()
    assert [row.text for row in sorted(actual)] == expected


def test_empty_table(cluttered):
    assert extract_main_text(cluttered([], PAGES_SCHEMA)).collect() == []


def test_query_returns_each_article(spark, tables):
    expected = []
    for page in pq.read_table(f"{tables}/pages.parquet").to_pylist():
        text = article_of(page["html"])
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.page_texts(spark, tables).collect()) == sorted(expected)


def test_wrapper_finds_articles_without_semantic_markup(spark, tables, tmp_path):
    pages = pq.read_table(f"{tables}/pages.parquet").sort_by("page_id")
    non_semantic_html = [
        re.sub(r"<(/?)(nav|article|footer)\b", r"<\1div", page).replace('ss="', 'ss="q')
        for page in pages["html"].to_pylist()
    ]
    pq.write_table(
        pages.set_column(2, "html", pa.array(non_semantic_html)),
        tmp_path / "pages.parquet",
    )
    actual = [
        row.text for row in sorted(queries.page_texts(spark, str(tmp_path)).collect())
    ]
    assert actual == list(map(article_of, pages["html"].to_pylist()))
