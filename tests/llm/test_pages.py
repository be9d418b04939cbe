import base64
import hashlib
import random

import pytest

from changeloom.llm.archives import archived, merged_order, url_key
from changeloom.llm.webtext import common_lines, main_texts, page_lines

PAGE = (
    '<!DOCTYPE html><html><head><title>Site</title><script>var t="</p>";</script></head><body class="has-sidebar"><nav><ul><li>Menu</ul></nav>'
    '<div class="ad">Buy &amp; save</div><article><h1>Title &lt;1&gt;</h1><p><b>First\n  line.<br>Same&nbsp;block<p>Second</p>'
    '<div id="comments"><p>A reader</p></div></article><footer>&copy; Site</footer></body></html>'
)


@pytest.fixture(scope="module")
def pages(spark):
    def plain(k):
        return f"<body><div>Welcome to the site</div><p>Story {k}</p><div>Read more</div><p>End {k}</p></body>"

    rows = [(k, f"https://www.site.example/news/{k}.html", plain(k)) for k in range(6)]
    rows += [(10, "https://other.example/a", PAGE), (11, "https://other.example/b", PAGE), (12, None, None), (13, "http://[bad", ""), (14, None, "plain text")]
    table = spark.createDataFrame([*rows, rows[0], rows[0]], "page_id long, url string, html string")
    return table.repartition(3).cache()


def test_markup_settles_a_page_with_an_article():
    assert page_lines(PAGE) == (["Title <1>", "First line. Same block", "Second"], True)


@pytest.mark.parametrize("layout", ["no-sidebar", "has-sidebar", "comments-open"])
def test_names_of_a_layout_hide_no_article(layout):
    assert page_lines(f'<div class="page {layout}"><article class="post {layout}"><p>Text</p></article></div>') == (["Text"], True)


def test_a_longer_name_hides_no_article():
    assert page_lines('<article class="post-and-related"><p>Text</p></article>') == (["Text"], True)


def test_an_article_that_is_a_comment_goes():
    assert page_lines('<article><p>Text</p></article><article class="comment"><p>A reader</p></article>') == (["Text"], True)


def test_lines_shared_with_the_neighbouring_page_go(pages):
    found = {r.page_id: r for r in main_texts(pages).collect()}
    assert [found[k].text for k in range(6)] == [f"Story {k}\n\nEnd {k}" for k in range(6)]
    assert found[10].text == "Title <1>\n\nFirst line. Same block\n\nSecond"
    assert (found[12].text, found[12].n_chars, found[13].text, found[14].text) == ("", 0, "", "plain text")
    assert main_texts(pages).count() == pages.count()


def test_copies_at_other_urls_keep_their_text(spark):
    """Copies next to each other, more of them than a task holds, and a host with nothing but copies."""
    def page(k):
        return f"<body><div>Welcome to the site</div><p>Story {k}</p><div>Read more</div></body>"

    rows = [(k, f"https://site.example/{k:03}", page(k // 50)) for k in range(150)]
    rows += [(200 + k, f"https://copies.example/{k}", page("alone")) for k in range(2)]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {k: found[k] for k in range(150)} == {k: f"Story {k // 50}" for k in range(150)}
    assert found[200] == found[201] == "Welcome to the site\n\nStory alone\n\nRead more"


def test_lines_around_an_article_tell_the_frame(spark):
    frame = "<div>Welcome to the site</div>{}<div>Read more</div>"
    rows = [(1, "https://site.example/1", frame.format("<article><p>One</p></article>")), (2, "https://site.example/2", frame.format("<p>Two</p>"))]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "One", 2: "Two"}


def test_articles_are_compared_too_and_keep_what_they_repeat(spark):
    page = "<body><div>Welcome to the site</div><article><p>Story {0}</p><p>Free to copy</p><p>End {0}</p></article></body>"
    rows = [(k, f"https://site.example/{k}", page.format(k)) for k in range(3)] + [(3, "https://other.example/3", page.format(3))]
    found = {r.page_id: r for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {k: r.text for k, r in found.items()} == {k: f"Story {k}\n\nFree to copy\n\nEnd {k}" for k in range(4)}
    assert {k: r.n_repeated for k, r in found.items()} == {0: 1, 1: 1, 2: 1, 3: 0}


def longest(a, b):
    rows = [[0] * (len(b) + 1)]
    for x in a:
        rows.append([0])
        for j, y in enumerate(b):
            rows[-1].append(rows[-2][j] + 1 if x == y else max(rows[-2][j + 1], rows[-1][j]))
    return rows[-1][-1]


def test_common_lines_are_a_longest_common_subsequence():
    draw = random.Random(1)
    for _ in range(2000):
        a, b = ([draw.randrange(5) for _ in range(draw.randrange(12))] for _ in "ab")
        found, rest = common_lines(a, b), iter(b)
        assert len(found) == longest(a, b)
        assert found == sorted(set(found))
        assert all(any(a[k] == y for y in rest) for k in found)


@pytest.mark.parametrize("runs", [1, 2, 3, 5, 8])
def test_loser_tree_merges_like_a_stable_sort(runs):
    draw = random.Random(runs)
    keys, bounds = [], [0]
    for _ in range(runs):
        keys += sorted((draw.randrange(9),) for _ in range(draw.randrange(7)))
        bounds.append(len(keys))
    assert merged_order(keys, bounds) == sorted(range(len(keys)), key=lambda k: keys[k])


def test_archives_return_what_was_written(pages):
    distinct = pages.distinct()
    rows = {r.page_id: (r.url, (r.html or "").encode()) for r in distinct.collect()}
    kept = {}
    for k, (_, payload) in rows.items():
        kept[payload] = max(k, kept.get(payload, k))
    history = archived(distinct).collect()
    assert len(history) == len(rows)
    for r in history:
        payload = rows[r.page_id][1]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if kept[payload] == r.page_id else ("revisit", kept[payload]))
    order = [(r.url_key, r.captured) for r in history]
    assert order == sorted(order)


def test_url_keys_put_a_host_together():
    assert url_key("https://www.site.example/a/?q=1") == "example,site)/a?q=1"
    assert url_key(None) == ""


def test_empty_tables_stay_empty(pages):
    assert main_texts(pages.filter("page_id < 0")).count() == 0
    assert archived(pages.filter("page_id < 0")).count() == 0
