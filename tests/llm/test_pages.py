"""Main text of made-up web pages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from slopekit.llm.boilerplate import extract_main_text, pack_sorted, suffix_order, unpack_sorted
from slopekit.llm.markup import APART, ARTICLE, PLAIN, page_blocks


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>\n c<p>d<br>e</p>f", [(PLAIN, "a b c"), (PLAIN, "d e"), (PLAIN, "f")]),
        ('<article class="post"><header><h1>A &amp; B&nbsp;</h1></header><p>x</p><footer>by</footer></article>',
         [(ARTICLE, "A & B"), (ARTICLE, "x"), (APART, "by")]),
        ('<div class="has-sidebar"><article>a<div id="comments"><p>hi</div></article><div class="SideBar">s</div>',
         [(ARTICLE, "a"), (APART, "hi"), (PLAIN, "s")]),
        ('<script>var t="</p>";</script>a<!-- <p>no</p> --> b<style>p{}</style>', [(PLAIN, "a b")]),
        ('<nav><ul><li>a<li>b</ul></nav><div role="main">m</div>', [(APART, "a"), (APART, "b"), (ARTICLE, "m")]),
        ('<p>see <a class="ad" href="?a>b">buy <i>now</i></a>this', [(PLAIN, "see this")]),
        ("a < b and <3 </p></div>c &lt;p&gt; &#x41;", [(PLAIN, "a < b and <3"), (PLAIN, "c <p> A")]),
        ("<p>cut <a href='x", [(PLAIN, "cut")]),
        ("", []),
    ],
)
def test_blocks(html, blocks):
    assert page_blocks(html) == blocks


def test_suffixes_are_sorted_by_their_beginnings():
    rng = random.Random(5)
    tokens = [rng.randrange(3) for _ in range(300)]
    order, rank = suffix_order(np.array(tokens, np.uint64), 6)
    begin = [tokens[i : i + 6] for i in range(300)]
    assert [begin[i] for i in order] == sorted(begin)
    assert all((begin[i] == begin[j]) == (rank[i] == rank[j]) for i in range(0, 300, 7) for j in range(300))


def _said(seed: str, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(99)) for _ in range(n))


def test_repeated_blocks_go_and_unique_ones_stay(spark, monkeypatch):
    monkeypatch.setattr("slopekit.llm.boilerplate.SHARD_BYTES", 4000)
    notice = _said("notice", 20)
    rows = []
    for host in ("one.example", "two.example"):
        for i in range(12):
            own = _said(f"{host} {i}", 40)
            rows.append((i, f"https://{host}/{i}", f"<div>{host} {notice}</div><div>{own}</div>", own))
    article = _said("shared", 30)
    rows += [(90 + i, "https://one.example/x", f"<div>unique {i} {_said(str(i), 9)}</div><article>{article}</article>", article) for i in range(3)]
    alone = _said("alone", 30)
    rows += [(95, "https://three.example/", f"<div>{notice}</div><div>{alone}</div>", f"{notice}\n{alone}")] * 2  # the same page twice
    rows += [(96, None, None, ""), (97, "no address", "", ""), (98, "https://one.example/", "<nav>menu</nav>", "")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, page string").repartition(5)
    got = extract_main_text(pages, "html", "url", keep=["page_id", "page"]).collect()
    assert len(got) == len(rows)
    assert all(r["main_text"] == r["page"] for r in got)
    assert {r["n_repeated"] for r in got if r["page_id"] < 12} == {21}


def test_passages_of_other_pages_articles_count_as_repeated(spark):
    article, own = _said("story", 40), _said("index", 30)
    teaser = " ".join(article.split()[5:25])
    rows = [
        (1, f"<article><p>{article}</p></article>", article, 0),
        (2, f"<div>{teaser}</div><div>{own}</div>", own, 20),
        (3, f"<nav>print</nav><div>{article}</div>", article, 40),
    ]
    pages = spark.createDataFrame([(i, "https://one.example/", html) for i, html, *_ in rows], "page_id int, url string, html string")
    got = {r["page_id"]: (r["main_text"], r["n_repeated"]) for r in extract_main_text(pages, "html", "url", keep=["page_id"]).collect()}
    assert got == {i: (text, again) for i, _, text, again in rows}


@pytest.mark.parametrize(("n", "width"), [(1, 64), (1, 3), (8, 3), (1000, 12), (5000, 64)])
def test_packed_numbers_come_back(n, width):
    rng = random.Random(n)
    values = np.array(sorted({(1 << width) - 1, *(rng.getrandbits(width) for _ in range(n - 1))}), np.uint64)
    packed = pack_sorted(values, width)
    assert unpack_sorted(packed, len(values), width).tolist() == values.tolist()
    assert 8 * len(packed) <= len(values) * (width - len(values).bit_length() + 5) + 8 * (width + 1)


def _shuffle_files(spark) -> dict[str, int]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    found = (files.apply(i) for i in range(files.size()))
    return {f.getName(): f.length() for f in found if f.getName().startswith("shuffle_")}


def test_pages_of_a_large_host_take_less_disk_than_their_text(spark, monkeypatch):
    monkeypatch.setattr("slopekit.llm.boilerplate.SHARD_BYTES", 400_000)
    notice = _said("notice", 20)
    rows = [(i, f"https://one.example/{i}", f"<div>{notice}</div><div>{_said(str(i), 500)}</div>") for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    before = _shuffle_files(spark)
    got = extract_main_text(pages, "html", "url", keep=["page_id"])
    assert [notice in r["main_text"] for r in got.collect()] == [False] * len(rows)
    written = sum(size for name, size in _shuffle_files(spark).items() if name not in before)
    assert 0 < written < sum(len(html) for *_, html in rows)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    assert extract_main_text(pages, "html", "url", keep=["page_id"]).collect() == []
