import html
import random
import re

import numpy as np
import pytest

from rodovia.llm import extraction as ex
from rodovia.llm.boosting import fit
from rodovia.llm.pages import Page, made_up_page


@pytest.fixture(scope="module")
def trees():
    return ex.train()


def text_of(page, trees):
    tree = ex.read_tree(page)
    x, parent, levels = ex.features([tree])
    return ex.main_text(tree, ex.decode(trees.score(x), parent, levels))


def test_held_out_pages(trees):
    rng = random.Random(99)
    pages = [ex.read_tree(made_up_page(rng)) for _ in range(200)]
    x, parent, levels = ex.features(pages)
    truth, kept = ex.has_main_text(pages, parent, levels), ex.decode(trees.score(x), parent, levels)
    some = x[:, -1] == 0
    assert (kept[some] == truth[some]).mean() > 0.97
    assert kept[parent[kept & (parent >= 0)]].all()


#: Blocks an article can hold; what stands in @ must stay.
BLOCKS = ["<p>@</p>", "<blockquote><p>@</p></blockquote>", "<blockquote><p>@</p><p>Of two.</p></blockquote>", "<blockquote>@</blockquote>",
          "<table><tr><th>@</th><th>Year</th></tr><tr><td>One</td><td>1990</td></tr></table>",
          "<table><tr><th>Name</th></tr><tr><td>@</td></tr></table>", "<dl><dt>@</dt><dd>What it means in a few words.</dd></dl>",
          "<dl><dt>Term</dt><dd>@</dd></dl>", "<h2>@</h2>", "<h3>@</h3>", "<h4>@</h4>", "<h5>@</h5>", "<h6>@</h6>",
          "<figure><img src='a.png'><figcaption>@</figcaption></figure>", "<p><a href='/x'>@</a></p>", "<ol><li>@</li><li>Second.</li></ol>",
          "<pre>@</pre>"]


@pytest.mark.parametrize("block", BLOCKS)
def test_blocks_of_articles_stay(trees, block):
    """In 99 of 100 invented articles, on pages whose surroundings still go."""
    rng, kept = random.Random(block), 0
    stock = ("The river rose after three days of rain and the old bridge was closed to all buses, so drivers took the road by the mill. "
             "Река поднялась после трёх дней дождя, и старый мост закрыли. Passengers waited, read, talked and went home late.").split()

    def some(low, high):
        return " ".join(rng.choices(stock, k=rng.randint(low, high)))

    for _ in range(200):
        want = f"Kept {some(1, 12)}"
        body = [f"<p>{some(15, 90)}.</p>" for _ in range(rng.randint(2, 8))]
        body.insert(rng.randint(1, len(body)), block.replace("@", want))
        open_, close = rng.choice([("<article>", "</article>"), ("<main>", "</main>"), ('<div class="post-content">', "</div>")])
        links = "".join(f"<li><a href='/{k}'>Gone {some(1, 2)}</a></li>" for k in range(rng.randint(3, 7)))
        page = (f"<html><head><title>Gone</title></head><body><nav><ul>{links}</ul></nav>{open_}<h1>{some(3, 9)}</h1>{''.join(body)}{close}"
                f'<aside class="sidebar"><h3>Gone</h3><ul>{links}</ul></aside><footer>Gone {some(2, 9)}</footer></body></html>')
        text = text_of(page, trees)
        kept += want in text.split("\n") and "Gone" not in text
    assert kept >= 198


def article_lines(page):
    """The article of the stored pages, whose markup is simple, by regular expressions."""
    inner = re.search(r"<article>(.*)</article>", page, re.S)[1]
    blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", inner.replace("<br>", " ")))
    return "\n".join(t for t in (" ".join(html.unescape(b).split()) for b in blocks) if t)


def test_stored_pages(spark, sf_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf_dir}/pages.parquet").collect()}
    got = {r.page_id: r.text for r in ex.page_texts(spark, sf_dir).collect()}
    wrong = [i for i, t in got.items() if t != article_lines(pages[i])]
    assert got.keys() == pages.keys() and not wrong


# Invented page with the parts that surround articles.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div class="cookie-notice">We use cookies</div>
<header><a href="/">Home</a></header><div class="wrapper"><main><h1>Big &amp; small</h1><p>One&nbsp; <i>two</i> three,
and some more words to read here.<br>Next line &#233;.</p><div class="ad">Buy now</div><p>Last part of it, which goes on for a
while.</p></main><aside class="sidebar"><ul><li><a>More</a></li><li><a>Links</a></li></ul></aside></div><section class="comments">
<p>Nice read!</p></section><script>var a = "<p>no</p>";</script><footer>(c) Us</footer></body></html>"""


def test_parts_around_the_article(trees):
    assert text_of(PAGE, trees) == ("Big & small\nOne two three, and some more words to read here. Next line é.\n"
                                    "Last part of it, which goes on for a while.")


@pytest.mark.parametrize("between", ["<body>", "", "<noscript><link><body>"])
def test_head_without_closing_tag(trees, between):
    assert text_of(PAGE.replace("</head><body>", between), trees) == text_of(PAGE, trees) != ""


def test_text_ends_an_open_head():
    assert [t for _, _, t in Page("<head><title>T</title>\n<meta>Some text").texts] == ["Some text"]


def test_odd_pages(spark, trees):
    deep = "<div>" * 3000 + "deep text" + "</div>" * 3000
    rows = [(1, None, None, "x"), (2, "u", "", "x"), (3, "u", "<<<>&&amp;</p></x>", "x"), (4, "u", deep, "x"), (None, "u", "<p", "x"),
            (5, "u", "<script>never closed", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in ex.extract_text(df, trees).collect()}
    assert len(got) == 6 and got[1].text == "" == got[2].text == got[5].text
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert ex.extract_text(df.limit(0), trees).collect() == []


def test_boosting_learns_an_interaction():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    trees = fit(x[:3000], y[:3000])
    assert ((trees.score(x[3000:]) > 0) == y[3000:]).mean() > 0.97
