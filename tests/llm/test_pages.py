"""Page texts: differencing, markup and odd pages; common subsequences."""

import base64
import os
import random
import time

from hypothesis import given
from hypothesis import strategies as st

from tillroll.llm import pages
from tillroll.llm.alignment import common_length, common_places
from tillroll.llm.pages import extract_pages, page_lines
from tillroll.session import materialize


def longest(one, two):
    table = [[0] * (len(two) + 1) for _ in range(len(one) + 1)]
    for i, a in enumerate(one):
        for j, b in enumerate(two):
            table[i + 1][j + 1] = table[i][j] + 1 if a == b else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


@given(st.text("abcd", max_size=14), st.text("abcd", max_size=14))
def test_common_subsequence(one, two):
    places = common_places(one, two)
    rest = iter(two)
    assert all(one[at] in rest for at in sorted(places))
    assert len(places) == common_length(one, two) == longest(one, two)


def extract(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path string")
    return {row.page_id: row for row in extract_pages(pages).collect()}


def test_lines_shared_with_the_nearest_page_go(spark):
    page = "<div><p>Site name</p></div><div><p>{}</p><p>{}</p></div><div>All rights kept</div>"
    rows = [(k, f"http://a.org/news/{k}.html", page.format(f"Story {k}", f"End of {k}"), "clash")
            for k in range(9)]
    found = extract(spark, rows)
    assert {k: row.text for k, row in found.items()} == {k: f"Story {k}\nEnd of {k}" for k in range(9)}


def test_marked_articles_are_whole(spark):
    page = (
        "<html><head><title>T</title><script>var t='</p>'</script></head><body><header>Top</header>"
        "<nav><ul><li><a href=/x>X</a></ul></nav><!-- <p>no</p> --><div class='ad box'>Buy {0}</div>"
        "<article><header><h1>Head &amp; {0}</h1></header><p><b>One<br>two\n three<p>a &lt; b &#233;"
        "<p>MIT License</p><div id=comments><p>First!</p></div><form>Mail <input></form></article>"
        "<footer>{0}</footer>")
    rows = [(k, "https://b.org/same?x=1", page.format(k), None) for k in range(3)]
    for k, row in extract(spark, rows).items():
        assert row.text == f"Head & {k}\nOne two three\na < b é\nMIT License"
        assert row.n_chars == len(row.text)


def test_wrappers_and_names_that_contain_a_marker_keep_the_article(spark):
    pages = [
        '<div class="has-sidebar"><article><p>{0} story</p></article></div>',
        '<article class="post no-comments"><p>{0} story</p></article>',
        '<div class="site with-banner"><main><p>{0} story</p></main></div>',
        '<div class="banner"><article><p>{0} story</p></article></div>',
        '<form id=page><article><p>{0} story</p></article></form>',
        '<article><h2 class="related-work">{0} story</h2></article>',
        '<article><p class="market-share">{0} story</p></article>',
        '<article><p>{0} story</p><section class="responses"><p>First!</p></section></article>',
        '<article><p>{0} story</p></article><div class=comments><article>First!</article></div>',
        '<article><p>{0} story</p><div class="share-buttons">Send this on</div></article>',
    ]
    rows = [(10 * k + at, f"http://{k}.org/{at}", page.format(at), None)
            for k, page in enumerate(pages) for at in range(3)]
    assert {k: row.text for k, row in extract(spark, rows).items()} == {row[0]: f"{row[0] % 10} story" for row in rows}


def test_result_does_not_depend_on_partitions(spark):
    page = "<div>Menu of {0}</div><div>Story {1}</div>"
    # Two pages on each host, and one host with many, a third of them copies.
    rows = [(k, f"http://h{k // 2}.org/{k}", page.format(k // 2, k)) for k in range(200)]
    rows += [(1000 + k, f"http://big.org/{k}", page.format("big", k if k % 3 else 0)) for k in range(3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (1, 8, 64):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found = {row.page_id: row.text for row in extract_pages(pages.repartition(partitions)).collect()}
            assert found == {k: "Story " + html.split("Story ")[1][:-6] for k, _, html in rows}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_the_nearest_different_page_is_found_on_a_host_of_any_size(spark):
    # Each menu is on two neighbouring pages only. Many copies lie between two different pages.
    page = "<div>Menu {}</div><div>{}</div>"
    rows = [(k, f"http://big.org/{k // 2:05}/{k % 2}", page.format(k // 2, f"Story {k}")) for k in range(2400)]
    rows += [(k, f"http://big.org/zz/{k}", page.format("z", "Copy")) for k in range(2400, 4800)]
    rows += [(4800, "http://big.org/zzz", page.format("z", "Last")), (4801, "http://other.org/", page.format("z", "Alone"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    try:
        for value in ("false", "true"):
            spark.conf.set(coalesce, value)
            found = [(row.page_id, row.text) for row in extract_pages(pages).collect()]
            assert sorted(found) == [(k, f"Story {k}" if k < 2400 else "Copy") for k in range(4800)] \
                + [(4800, "Last"), (4801, "Menu z\nAlone")]
    finally:
        spark.conf.set(coalesce, before)


def test_pages_are_sorted_without_their_text(spark, monkeypatch):
    stored = []

    def store(rows, *args, **kwargs):
        stored.append(materialize(rows, *args, **kwargs))
        return stored[-1]

    monkeypatch.setattr(pages, "materialize", store)
    # Random letters, made up for the test, so that texts can't be stored in less space.
    story = [base64.b64encode(random.Random(k).randbytes(3000)).decode() for k in range(300)]
    rows = [(k, f"http://a.org/{k}", f"<div>Menu</div><p>{text}</p>", None) for k, text in enumerate(story)]
    rows += rows[:20]
    found = extract(spark, rows)
    assert [found[k].text for k in range(300)] == story
    size = sum(os.path.getsize(name.removeprefix("file://")) for part in stored for name in part.inputFiles())
    assert stored and size < sum(map(len, story)) / 5


def test_time_grows_with_length_only():
    start = time.perf_counter()
    page_lines("<" + "a" * 1_000_000)
    page_lines("<b>" * 100_000 + "</i>" * 100_000)
    page_lines("<p class" + " " * 1_000_000 + ">x")
    assert time.perf_counter() - start < 10


def test_odd_pages(spark):
    rows = [
        (1, None, None, None), (2, "", "", None), (3, "x", "plain 1 < 2", None), (4, "y", "<", None),
        (5, "z", "<p " * 20_000, None), (6, "c.org/a", "<p>same", None), (7, "c.org/b", "<p>same", None),
        (8, "w", "<article>" + "<p>long line</p>" * 20_000, None), (9, "v", "<!-- open", None),
    ]
    found = extract(spark, rows)
    assert [found[k].text for k in (1, 2, 3, 4, 6, 7, 9)] == ["", "", "plain 1 < 2", "<", "same", "same", ""]
    assert found[8].text.count("\n") == 19_999
    assert len(found) == 9
    assert extract(spark, []) == {}


def test_unclosed_tags():
    assert [line.text for line in page_lines("<ul><li>a<li>b</ul><p>c<b>d</p>e<a title='x>y'>f</a>")] \
        == ["a", "b", "cd", "ef"]
