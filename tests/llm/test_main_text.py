"""Article extraction on pages whose article is known. All pages are made up."""

import itertools
import random

import numpy as np

from lapse.llm.html_tree import parse_page
from lapse.llm.main_text import DROP_PRICE, fit_trees, kept_elements, with_main_text


def sentence(rng):
    words = ["".join(rng.choices("aeiounrst", k=rng.randrange(2, 9))) for _ in range(12)]
    return " ".join(words).capitalize() + "."


def page(rng):
    blocks = [" ".join(sentence(rng) for _ in range(rng.randrange(1, 5))) for _ in range(6)]
    blocks.insert(3, sentence(rng).split(" ")[0] + ".")
    links = "".join(f'<li><a href="/{i}">{sentence(rng)[:9]}</a>' for i in range(8))
    body = "".join(f"<p>{b}</p>" if rng.random() < 0.7 else f"<p>{b}" for b in blocks[1:])
    html = (f'<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body>'
            f"<nav><ul>{links}</ul></nav><div class='ad'>{sentence(rng)}</div>"
            f"<article><h1>{blocks[0]}</h1>{body}</article><footer>&copy; {sentence(rng)}</footer>")
    return html, " ".join(blocks)


def test_marked_and_unmarked_pages(spark):
    rng = random.Random(14)
    made = [page(rng) for _ in range(80)]
    frame = spark.createDataFrame(
        [(i, html, "x") for i, (html, _) in enumerate(made)], "page_id long, html string, n_chars string")
    trees = fit_trees(frame, "page_id")
    got = with_main_text(frame, trees).orderBy("page_id").collect()
    assert [r.main_text for r in got] == [text for _, text in made]
    assert all(r.n_chars == len(r.main_text) for r in got)

    long = " ".join(sentence(rng) for _ in range(4))
    menu = "".join(f"<li><a href={i}>Go {i}</a></li>" for i in range(9))
    odd = {
        "": "", "only text": "only text", "<article><p>a &lt; b &amp c": "a < b & c",
        f"<div><ul>{menu}</ul></div><div><p>{long}</p><p>Yes.</p><p>{long}</p></div>":
            f"{long} Yes. {long}",
        f'<div class="post-body"><p>{long}<div class="reader-comments"><p>{long}</div></div>': long,
        f'<div class="layout with-sidebar"><p>{long}</p></div>': long,
        f'<div class="post has-comments"><p>{long}</p></div>': long,
        f'<div class="post"><p title="5"" class="a">{long}</p></div>': long,
        f"<div class='post'><p it's title='5 > 4'>{long}</p></div>": long,
        f"<main><p>x<b>y</b>\n z<br>w</p><form>Name</form><p>{long}</p></main>": f"xy z w {long}",
        '<p title="a>b>': 'b>',
    }
    rows = [(i, html) for i, html in enumerate(odd)] + [(99, None)]
    got = with_main_text(spark.createDataFrame(rows, "page_id long, html string"), trees)
    texts = [r.main_text for r in got.orderBy("page_id").collect()]
    assert texts[:-2] == list(odd.values())[:-1] and texts[-1] == ""


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, html string")
    assert fit_trees(none, "page_id") is None
    assert with_main_text(none, None).count() == 0


def test_consistent_choice_is_the_best():
    rng = np.random.default_rng(5)
    for _ in range(50):
        parents = [-1] + [int(rng.integers(0, i)) for i in range(1, 8)]
        scores = rng.normal(scale=2, size=8)

        def value(kept, parents=parents, scores=scores):
            if not kept[0] or any(kept[i] and not kept[parents[i]] for i in range(1, 8)):
                return -np.inf
            return sum(scores[i] for i in range(8) if kept[i]) - DROP_PRICE * sum(
                not kept[i] and kept[parents[i]] for i in range(1, 8))

        best = max(map(value, itertools.product((True, False), repeat=8)))
        assert abs(value(kept_elements(parents, scores)) - best) < 1e-9


def test_hidden_elements_without_end_tag():
    for html in ("<html><head><title>T</title><meta charset=utf-8><body><p>one</p><p>two</p>",
                 "<head><title>T</title><script>'<p>no'</script><p>one</p><p>two</p>",
                 '<p>one</p><svg class="x" /><p>two</p>',
                 "<p>one</p><math/><p>two</p><svg><text>no</text></svg>"):
        assert [text for _, text, _ in parse_page(html).blocks] == ["one", "two"]


def test_long_and_deep_pages():
    assert len(parse_page("<div>" * 20_000 + "x").blocks) == 1
    assert parse_page("<p>" + "a " * 100_000).blocks[0][1].count("a") == 100_000
