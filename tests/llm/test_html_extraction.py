"""Test main text extraction on synthetic sites, and the suffix array against a naive count."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from signalwatch.llm.html_blocks import split_blocks
from signalwatch.llm.html_extraction import extract_main_text
from signalwatch.llm.suffix_array import find_shared_shingles
from tests.comparison import assert_same_rows
from tests.llm.texts import random_text

COLUMNS = ("page_id", "url", "html")


@given(st.lists(st.lists(st.integers(0, 2), min_size=1), min_size=1), st.integers(1, 6))
def test_shared_shingles_are_counted_once_per_stream(streams, length):
    streams_by_shingle = defaultdict(set)
    stream_ids = []
    for stream_id, stream in enumerate(streams):
        for start in range(len(stream)):
            fits = start + length <= len(stream)
            stream_ids.append(stream_id if fits else -1)
            streams_by_shingle[tuple(stream[start : start + length])] |= (
                {stream_id} if fits else set()
            )
    tokens = np.concatenate(streams)
    actual = zip(
        *find_shared_shingles(tokens, np.array(stream_ids), length), strict=True
    )
    assert sorted(
        (tuple(tokens[start : start + length]), n) for start, n in actual
    ) == sorted(
        (shingle, len(ids))
        for shingle, ids in streams_by_shingle.items()
        if len(ids) > 1
    )


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &;#p", "<p", "</", "li", "main", "<!--", "<script"])
    )
)
def test_split_blocks_handles_arbitrary_input(parts):
    assert all(block.words for block in split_blocks("".join(parts)))


@pytest.mark.parametrize("shard_pages", [256, 12])
def test_detects_template_without_semantic_markup(documents, shard_pages):
    rng = random.Random(0)
    header, promo, footer, quotation, *ads = (
        random_text(rng, n) for n in (150, 12, 9, 30, 10, 10)
    )
    articles = [
        [random_text(rng, 4), random_text(rng, 40), random_text(rng, 25)]
        for _ in range(40)
    ]
    articles[1] = articles[0]
    for article in articles[2:12]:
        article[2] += f" {quotation}"
    pages = [
        f"<div>Home</div><div>{header}</div><div>{ads[n % 2]}</div><div><h2>{title}</h2>"
        f"<p>{first} {promo}</p><p>Share this</p><p>{second}</p></div>"
        f"<div><h3>Readers say</h3><div>{random_text(rng, 15)}</div></div><div>{footer}</div>"
        for n, (title, first, second) in enumerate(articles)
    ]
    rows = [
        (n, f"https://News.example.org:443/{n}", page) for n, page in enumerate(pages)
    ]
    expected = [(n, " ".join(article)) for n, article in enumerate(articles)]
    rows.append((99, "https://other.example.org/", f"<p>{header}</p>"))
    extracted = extract_main_text(documents(rows, COLUMNS), shard_pages=shard_pages)
    assert_same_rows(extracted.drop("url").collect(), [*expected, (99, header)])


@pytest.mark.parametrize("shard_pages", [10_000, 256, 30, 1])
def test_extracted_text_is_independent_of_shard_size(documents, shard_pages):
    rng = random.Random(2)
    story, promo, quotation, *ads = (random_text(rng, n) for n in (40, 12, 12, 10, 10))
    pages = [
        (
            "copies",
            f"<div>{ads[n % 2]}</div><!-- {n} --><article>{story}</article>",
            story,
        )
        for n in range(600)
    ]
    # The promo's page frequency is exactly at the template threshold; the quotation is one short.
    for n in range(100):
        content = [random_text(rng, 20), *[quotation] * (n < 79)]
        paragraphs = "<p>".join([*content, *[promo] * (n >= 20)])
        pages += [("news", f"<article>{paragraphs}", " ".join(content))] * (
            300 if n == 0 else 1
        )
    rows = [
        (n, f"//{host}.example.org/{n}", page)
        for n, (host, page, _) in enumerate(pages)
    ]
    extracted = extract_main_text(documents(rows, COLUMNS), shard_pages=shard_pages)
    expected = [(n, text) for n, (*_, text) in enumerate(pages)]
    assert_same_rows(extracted.drop("url").collect(), expected)


def test_removes_boilerplate_of_small_site_sections(documents):
    rng = random.Random(3)
    notices = [random_text(rng, 20) for _ in range(15)]
    articles = [[random_text(rng, count) for count in (4, 60, 12)] for _ in range(90)]
    # The first article has five extra variants, which must not make its text count as boilerplate.
    rows, expected = [], []
    for n, article_index in enumerate([*range(90), *[0] * 5]):
        (title, text, ending), notice = (
            articles[article_index],
            notices[article_index % 15],
        )
        page = f"<nav>{n}</nav><h1>{title}</h1><p>{notice}<div>{text}</div><p>{ending}"
        rows += [(n, "https://news.example.org/", page)] * 2
        expected += [(n, f"{title} {text} {ending}")] * 2
    extracted = extract_main_text(documents(rows, COLUMNS), shard_pages=8)
    assert_same_rows(extracted.drop("url").collect(), expected)


def test_handles_malformed_markup_and_edge_case_rows(documents):
    lead, long_text = (random_text(random.Random(1), count) for count in (20, 100_000))
    # Synthetic, deliberately malformed markup.
    expected_by_html = {
        None: "",
        "": "",
        "plain  1 < 2": "plain 1 < 2",
        "<title>T</title><script>'</p>'</script><style>p{}</style><nav>Menu</nav>": "",
        '<P title="a>b">un<b>bro</b>ken<br>caf&eacute;&nbsp;&amp;lt;<!-- <p>no --><p>end': (
            "unbroken café &lt; end"
        ),
        "<div>Site</div><article><h1>Title</h1><p class=cookie-notice>Accept<p>Text <span "
        "class='ad'>Buy</span>goes on<form>Mail</form><div id=comments><article>Nice</article>"
        "</div></article><footer>(c)": "Title Text goes on",
        "<form class=has-sidebar><main><p>Kept</main><aside>More</aside></form>": "Kept",
        f"<main><article><h1>T</h1>{lead}<article>{lead} {lead}</article></article>": f"T {lead}",
        f"<h1>T</h1><div class=x3ad9><p>{lead}</div><div class=y>Buy</div><div class=x3ad9><p>On"
        f"</div><div class=z><p>{lead}<p>{lead}</div><ul><li><a>Link</a>": f"T {lead} On",
        f"<p>&#{'9' * 5000};": "�",
        "<div>" * 20_000 + long_text: long_text,
    }
    rows = [(n, None, page) for n, page in enumerate(expected_by_html)]
    duplicates = [
        (n, "http://copies.example.org/", "<p>Same page") for n in (None, 50, 50, 51)
    ]
    assert_same_rows(
        extract_main_text(documents([*rows, *duplicates], COLUMNS)).collect(),
        [
            (*row[:2], expected_by_html.get(row[2], "Same page"))
            for row in [*rows, *duplicates]
        ],
    )


def test_empty_input_returns_no_rows(documents):
    assert extract_main_text(documents([], COLUMNS)).isEmpty()
