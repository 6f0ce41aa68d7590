import re

import pytest
from pyspark.sql import functions as F

from tessera.plans import documents as D
from tests.helpers import assert_same_as_sql

FENCE = re.compile(r"```([A-Za-z]*)\n(.*?)```", re.S)


def ref_split(text):
    title, sep, body = text.partition("\n")
    return title, body


def ref_escape(s):
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;").replace("'", "&#x27;")


def ref_blocks(name, text):
    _, body = ref_split(text)
    return [(name, i, m[1] or D.NO_LANGUAGE, m[2], ref_escape(m[2])) for i, m in enumerate(FENCE.finditer(body))]


def ref_outline(name, text):
    title, body = ref_split(text)
    spans = [(m.start() + len(title) + 1, m.end() + len(title) + 1) for m in FENCE.finditer(body)]
    out, pos = [], 0
    for line in text.split("\n"):
        start = pos
        pos += len(line) + 1
        if any(a < start < b for a, b in spans):
            continue
        line = line[:-1] if line.endswith("\r") else line
        m = re.fullmatch(r"(#{1,5}) (.+)", line, re.S)
        if m:
            out.append((name, len(out), len(m[1]), m[2].strip(" ")))
    return out


def _docs(spark, d):
    df = spark.read.parquet(f"{d}/markdown_files.parquet")
    return df, [(r.name, r.text) for r in df.collect()]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_titles_against_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_as_sql(D.markdown_titles_job(spark, d), d, D.MARKDOWN_TITLES_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_blocks_outline_counts_match_plain_python(spark, request, which):
    df, docs = _docs(spark, request.getfixturevalue(which))
    want_blocks = sorted(b for n, t in docs for b in ref_blocks(n, t))
    assert sorted(map(tuple, D.code_blocks(df).collect())) == want_blocks
    want_outline = sorted(o for n, t in docs for o in ref_outline(n, t))
    assert sorted(map(tuple, D.outline(df).collect())) == want_outline
    counts = {}
    for n, _, lang, _, _ in want_blocks:
        c = counts.setdefault(lang, [0, set()])
        c[0] += 1
        c[1].add(n)
    assert {r.language: (r.blocks, r.documents) for r in D.code_block_language_counts(df).collect()} == {k: (v[0], len(v[1])) for k, v in counts.items()}


def test_fence_rules_and_rendering(spark):
    # made-up document for the test
    text = (
        "# Title\n## Intro\n\nSome `code` and **bold** {{code_block_0}}.\n\n"
        "1. one\n2. two\n\n"
        "  ```\nplain <b> & 'q'\n```\n\n```python\n# not a heading\nprint(\"x\")\n```\n###### six\n##### five\n```sql\nopen"
    )
    df = spark.createDataFrame([("a.md", text)], "name string, text string")
    blocks = D.code_blocks(df).orderBy("block_index").collect()
    assert [b.language for b in blocks] == ["No language specified", "python"]
    assert blocks[0].escaped_code == "plain &lt;b&gt; &amp; &#x27;q&#x27;\n"
    heads = [(r.level, r.heading) for r in D.outline(df).orderBy("position").collect()]
    assert heads == [(1, "Title"), (2, "Intro"), (5, "five")]
    html = D.markdown_render_body(df).first().html
    assert "<h2>Intro</h2>" in html and "<code>code</code>" in html and "<strong>bold</strong>" in html
    assert "<ol>\n<li>one</li>\n<li>two</li>\n</ol>" in html
    assert '<pre><code class="language-python"># not a heading\nprint(&quot;x&quot;)\n</code></pre>' in html
    assert "{{code_block_0}}" in html
    page = D.pages(df).first().html
    assert "<title>Title</title>" in page and html in page


def test_cpp_fence_opens_no_block_but_its_close_does(spark):
    # made-up document for the test
    df = spark.createDataFrame([("c.md", "T\n```c++\nint x;\n```\nmid\n```\n")], "name string, text string")
    assert [(r.language, r.code) for r in D.code_blocks(df).collect()] == [(D.NO_LANGUAGE, "mid\n")]


def test_one_line_document(spark):
    df = spark.createDataFrame([("b.md", "# Only")], "name string, text string")
    r = D.markdown_titles(df).first()
    assert (r.title, r.body) == ("# Only", "")
    assert D.code_blocks(df).count() == 0


def _outline_with_html_parser(html):
    """Headings h1-h5 in order using the standard library's HTML parser."""
    from html.parser import HTMLParser

    class P(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.out, self.level, self.buf, self.skip = [], None, [], 0

        def handle_starttag(self, tag, attrs):
            if tag in ("script", "style"):
                self.skip += 1
            elif tag in ("h1", "h2", "h3", "h4", "h5") and self.level is None:
                self.level, self.buf = int(tag[1]), []

        def handle_endtag(self, tag):
            if tag in ("script", "style"):
                self.skip -= 1
            elif self.level is not None and tag == f"h{self.level}":
                self.out.append((self.level, "".join(self.buf).strip(" \t\n\r")))
                self.level = None

        def handle_data(self, data):
            if self.level is not None and not self.skip:
                self.buf.append(data)

    p = P()
    p.feed(html)
    return p.out


def test_page_outline_matches_html_parser(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    got = {}
    for r in D.html_outline(pages, key="page_id").collect():
        got.setdefault(r.page_id, []).append((r.position, r.level, r.heading))
    for r in pages.collect():
        want = [(i, lvl, h) for i, (lvl, h) in enumerate(_outline_with_html_parser(r.html))]
        assert sorted(got.get(r.page_id, [])) == want


def test_rendered_page_outline_and_export(spark, tmp_path):
    # made-up document for the test
    df = spark.createDataFrame([("a/b.md", "# T & U\n## Part 2 & more\n\ntext\n\n<!-- ## no -->\n")], "name string, text string")
    page = D.pages(df)
    heads = [(r.level, r.heading) for r in D.html_outline(page).orderBy("position").collect()]
    assert heads == [(1, "T & U"), (2, "Part 2 & more")]
    out = str(tmp_path / "site")
    D.export_pages(page, out)
    back = spark.read.text(out, wholetext=True).collect()
    assert len(back) == 1 and back[0].name == "a/b.md" and back[0].value == page.first().html


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_article_index_against_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_as_sql(D.article_index_job(spark, d), d, D.ARTICLE_INDEX_SQL)


def test_home_page_lists_links_in_order(spark, tmp_path):
    index = spark.createDataFrame([(2, "b", "B <x>", "../html/b.html"), (1, "a", "A", "../html/a.html")], "position long, name string, title string, href string")
    D.write_home_page(index, str(tmp_path / "home"))
    page = "".join(p.read_text() for p in sorted((tmp_path / "home").glob("part-*")))
    assert page.index("<ol>") < page.index('<a href="../html/a.html">A</a>') < page.index("B &lt;x&gt;") < page.index("</html>")


@pytest.mark.parametrize("text,html", [
    ("## Setup\nInstall it.\n### Next", "<h2>Setup</h2>\n<p>Install it.</p>\n<h3>Next</h3>"),
    ("Use `<div>` and `a **b** c`, **not `x`**.", "<p>Use <code>&lt;div&gt;</code> and <code>a &#42;&#42;b&#42;&#42; c</code>, <strong>not <code>x</code></strong>.</p>"),
    ("1. one\n\n   more\n\n   ```sql\nSELECT 1\n```\n\n2. two\n3. three\n\nend",
     '<ol>\n<li>one\n<p>more</p>\n<pre><code class="language-sql">SELECT 1\n</code></pre></li>\n<li>two</li>\n<li>three</li>\n</ol>\n<p>end</p>'),
    ("   indented\n\n1. one", "<p>indented</p>\n<ol>\n<li>one</li>\n</ol>"),
])
def test_rendered_structure(spark, text, html):
    # made-up documents for the test
    got = spark.createDataFrame([(text,)], "body string").select(D.render_body(F.col("body"))).first()[0]
    assert re.sub(r"\n+", "\n", got) == html


def test_articles_without_a_title_are_listed_by_name(spark):
    import datetime

    docs = spark.createDataFrame([(n, t, datetime.datetime(2024, 1, 1)) for n, t in [("a.md", "# \nx"), ("b.md", "###"), ("c.md", "# ok")]], "name string, text string, modified_at timestamp_ntz")
    assert {r.name: r.title for r in D.article_index(docs).collect()} == {"a.md": "a.md", "b.md": "b.md", "c.md": "ok"}
