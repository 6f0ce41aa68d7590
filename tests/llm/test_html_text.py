import random
import re
import time
from html import unescape

from tessera.llm import common_lines as C
from tessera.llm import html_text as H


def _longest(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


def test_common_places_are_a_longest_common_subsequence(monkeypatch):
    rng = random.Random(2)
    for limit in (1 << 28, 20):
        monkeypatch.setattr(C, "TABLE_BITS", limit)
        for _ in range(150):
            a, b = (rng.choices("abcd", k=rng.randrange(14)) for _ in range(2))
            places = C.common_places(a, b)
            assert places == sorted(set(places)) and len(places) == _longest(a, b)
            rest = iter(b)
            assert all(a[k] in rest for k in places)


def test_articles_of_stored_pages(spark, sf001):
    got = {r.page_id: r for r in H.page_texts_job(spark, sf001).collect()}
    pages = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    assert len(got) == len(pages)
    for p in pages:
        article = re.search("(?s)<article>(.*?)</article>", p.html)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", " ", x)).split()) for x in re.split("</?(?:p|h1)>", article.replace("<b>", "").replace("</b>", ""))]
        assert got[p.page_id].text == "\n".join(x for x in blocks if x)
        assert got[p.page_id].n_chars == len(got[p.page_id].text) and got[p.page_id].url == p.url


# Pages made up for the test: a site without article elements.
def _page(k, body):
    return f"<html><body><div>Our site</div><div><a href=x>Home</a> <a>About</a></div>{body}<p>Copyright &copy; us</p></body></html>"


def test_shared_lines_go_without_any_markup_to_tell(spark):
    rows = [(k, f"http://a.com/x/{k}", _page(k, f"<p>Text {k}.<br>More  of it &lt;{k}&gt;</p><div class='user-comments'><p>Nice!</p></div>")) for k in range(9)]
    rows += [(20, "http://b.com/1", _page(20, "<p>Alone</p>")), (21, None, None), (22, "http://a.com/y", ""), (None, "http://c.com/", "<p>No id")]
    rows += [(30, "http://d.com/1", _page(30, "<p>Copied</p>")), (31, "http://d.com/1#a", _page(30, "<p>Copied</p>"))] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = H.extract_text(pages).collect()
    got = {r.page_id: r.text for r in found}
    assert len(found) == len(rows)
    assert all(got[k] == f"Text {k}. More of it <{k}>" for k in range(9))
    alone = "Our site\nHome About\n{}\nCopyright © us"
    assert got[20] == alone.format("Alone") and got[30] == got[31] == alone.format("Copied")
    assert got[21] == got[22] == "" and got[None] == "No id"
    assert H.extract_text(pages.limit(0)).count() == 0


def test_odd_markup():
    texts = lambda page: [t for t, _, furniture in H.text_lines(page) if not furniture]
    assert texts("a<b>c</b>d<!-- x --><p title='>'>e &amp; f<script>if (a<b) '</p>'</script> g <nav>menu<p>x</nav>h < i") == ["acd", "e & f g", "h < i"]
    assert texts("<article><header><h1>T</h1></header><aside>no</aside>x</b></article><footer>f") == ["T", "x"]
    assert texts("<div id=sidebar>s</div><p class=\"lead\">t<") == ["t<"]
    assert texts("<p>" * 2000 + "deep") == ["deep"]


def test_time_grows_with_the_length_of_odd_pages():
    # Made up for the test: deep nesting, quotes and tags that stay open.
    texts = lambda page: [t for t, _, furniture in H.text_lines(page) if not furniture]
    started = time.monotonic()
    assert texts("<div>" * 200_000 + "deep" + "</div>" * 200_000) == ["deep"]
    assert texts("text<a '" * 100_001) == ["text<a '" * 100_001]
    assert texts("<a" * 200_000) == ["<a" * 200_000]
    assert texts("text<script>" + "</script" * 100_000) == ["text"]
    assert texts("<b class=ad>" * 100_000 + "</i>" * 100_000 + "advert") == []
    assert time.monotonic() - started < 60


def test_pages_that_share_an_id_have_neighbours_of_their_own(spark):
    rows = [(1, f"http://{host}.com/{k}", f"<p>{host} notice</p><p>{host} text {k}</p>") for host in "abc" for k in range(2)]
    got = H.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in got) == sorted(f"{host} text {k}" for host in "abc" for k in range(2))
