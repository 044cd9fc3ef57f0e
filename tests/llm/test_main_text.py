"""Main text of made-up pages: left-out end tags, names of classes, very long pages, and the best region by brute force."""

from __future__ import annotations

import random
import time

import pytest

from priceflow.llm.html_text import Block, main_region, main_text

WEIGHTS = {"#word": 0.7, "p": 0.1, "div": -0.5, "li": -1.0, "nav": -3.0}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<div class="page has-sidebar"><p>The whole article.</p><div class="left-sidebar">Links</div></div>', "The whole article."),
        ('<p class="ad">Buy<p>The article follows.', "The article follows."),
        ('<ul><li class="ad">Buy<li>One thing<li>Another thing</ul>', "One thing\n\nAnother thing"),
        ('<h2 id="market-share">Market share</h2><p>It grew.</p>', "Market share\n\nIt grew."),
        ('<h2 id="comments">Comments</h2><p>On the law.</p>', "Comments\n\nOn the law."),
        ('<p>Some <span class="ad">Buy <span>this</span> now</span> words <b>in bold</b> stay.</p>', "Some\n\nwords in bold stay."),
        ('<p>A table:<table><tr><td>one<td class="ad">Buy<tr><td>two</table>', "A table:\n\none\n\ntwo"),
        ("<p>Stray </span></div></li>end tags.", "Stray end tags."),
        ('<div class="site-footer">Us</div><div class="ad-banner">Buy</div>', ""),
        ("", ""),
    ],
)
def test_what_belongs_to_the_article(page, text):
    assert main_text(page, WEIGHTS) == text


@pytest.mark.parametrize("piece", ["<li><a href=x>link</a> text", "<div>deep </b>", "<p><span class=ad>Buy", "<dd><i>word"])
def test_time_is_linear_in_the_size_of_the_page(piece):
    def seconds(pieces):
        page, start = piece * pieces, time.process_time()
        main_text(page, WEIGHTS)
        return time.process_time() - start

    assert seconds(40_000) < 10 * seconds(10_000) + 0.5


def test_region_is_the_best_of_all():
    draw = random.Random(5)
    word = WEIGHTS["#word"]
    for _ in range(300):
        blocks = [
            Block(draw.choices(["p", "div", "li", "nav"], k=draw.randrange(6)), ["word " * draw.randrange(3)], draw.random() < 0.5, draw.random() < 0.2)
            for _ in range(draw.randrange(1, 9))
        ]
        marked = any(block.content for block in blocks)

        def score(region):
            tags = sum(min(WEIGHTS[tag], 0) for block in region for tag in block.tags) / 8
            return tags + sum(word * len(b.words) * (1 if b.content or not marked else -1) for b in region if not b.furniture)

        best = max(score(blocks[start:end]) for start in range(len(blocks)) for end in range(start, len(blocks) + 1))
        assert score(main_region(blocks, WEIGHTS)) == pytest.approx(best)
