"""The block labeller: gradients, blocks, and pages of other layouts than those it was trained on."""

from __future__ import annotations

import os
import re
from html import unescape

import numpy as np
import pytest

from hirescope.llm import main_text
from hirescope.session import table


def test_blocks_of_awkward_markup():
    html = ('<head><title>t</title></head><body><!-- c --><script>var t="</p>";</script><p>One <b>bo</b>ld &amp;  a&nbsp;b<br>next<p>Two'
            "<ul><li>x<li>y</ul><noscript>no</noscript>tail &#8377;")
    assert [text for _, text in main_text.text_blocks(html)] == ["One bold & a b next", "Two", "x", "y", "tail ₹"]
    assert main_text.text_blocks(None) == main_text.text_blocks("") == main_text.text_blocks("<p></p>") == []


def test_gradients_by_differences():
    pages = [[(("nav", "li"), "home page"), (("article", "in-p"), "some words here"), (("footer",), "x")], [(("div", ".ad"), "buy")]]
    model, b = main_text.Labeller.start(), main_text.batch_of(pages)
    labels = np.array([[0, 0], [1, 0], [0, 0.0]])

    def loss():
        p = main_text.chances(model, b)
        return -(np.where(labels == 1, np.log(p), np.log(1 - p)) * b.mask).sum() / b.mask.sum()

    for array, slope in zip(model.arrays(), main_text.gradients(model, b, labels)):
        flat, at = array.reshape(-1), int(np.abs(slope).argmax())
        old = flat[at]
        flat[at] = old + 1e-5
        up = loss()
        flat[at] = old - 1e-5
        assert (up - loss()) / 2e-5 == pytest.approx(slope.reshape(-1)[at], abs=1e-6)
        flat[at] = old


def test_articles_of_the_given_pages_and_of_another_layout(spark, data_root):
    pages = table(spark, os.path.join(data_root, "sf0.01"), "pages")
    model = main_text.fit(pages)
    rows = {r.page_id: r.html for r in pages.collect()}
    for r in main_text.extract(pages, model).collect():
        article = re.search("<article>(.*)</article>", rows[r.page_id], re.S)[1]
        assert r.text == " ".join(unescape(re.sub("</?(?:p|h1|br)>", " ", article).replace("<b>", "").replace("</b>", "")).split())
        assert r.n_chars == len(r.text)
    # A made-up page with surroundings that the given pages do not have.
    other = ('<body><header class="masthead"><h2>Site</h2></header><div class="cookie-notice">We use cookies</div><aside><p>More to read</p></aside>'
             '<main><article><h1>Headline</h1><p>First words.</p><div class="ad">Buy now</div><p>Last words.</p></article>'
             '<section id="comments"><h3>Comments</h3><p>Nice text!</p></section></main><form><label>Mail</label></form><footer><p>(c)</p></footer>')
    odd = spark.createDataFrame([(1, "u", other, 3), (2, None, None, 3), (None, "u", "", 3), (4, "u", "<nav>a</nav>", 3), (4, "u", "<nav>a</nav>", 3),
                                 (5, "u", "<article>" + "<p>long words</p>" * 20_000, 3)], "page_id long, url string, html string, n_chars int")
    got = {r.page_id: r.text for r in main_text.extract(odd, model).collect()}
    assert got[1] == "Headline First words. Last words."
    assert got[2] == got[None] == got[4] == "" and len(got[5]) == 11 * 20_000 - 1
    assert main_text.extract(odd.limit(0)).count() == 0
    # The same made-up article in containers that do not say what they hold.
    paragraphs = [f"Paragraph number {i} of the story has some words." for i in range(6)]
    story = "<h1>Headline</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs)
    page = '<body><nav><a>Home</a></nav>{}<div class="sidebar"><p>More to read</p></div><footer><p>(c)</p></footer></body>'
    shells = ["{}", "<div>{}</div>", '<div id="content">{}</div>', "<table><tr><td>{}</td></tr></table>"]
    bare = spark.createDataFrame([(i, "u", page.format(shell.format(story))) for i, shell in enumerate(shells)], "page_id long, url string, html string")
    assert {r.text for r in main_text.extract(bare, model).collect()} == {" ".join(["Headline", *paragraphs])}
