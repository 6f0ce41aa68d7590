"""Markdown documents to HTML pages, as column expressions over a table of
``(name, text)`` rows.

Every step is a Spark string or array function (``split``,
``regexp_extract_all``, ``transform``, ``array_join``), so a folder of
documents renders in one narrow stage with no Python workers and no
shuffle; only the per-language counts aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.numbering import number_rows
from tessera.session import materialize, new_table_path, read_table

# A fenced block: three backticks, an ASCII-letter language (maybe empty), a
# line feed, then the shortest run up to the next three backticks.
FENCE = r"(?s)```([A-Za-z]*)\n(.*?)```"
NO_LANGUAGE = "No language specified"
# A character that never occurs in documents, used to mark where a block began.
BLOCK_MARK = "\uffff"
# Another one, which stands for the end of a list while a page is rendered.
LIST_END = "\ufffe"

PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<head>
<meta charset="utf-8">
<title>{{title}}</title>
</head>
<body>
<article>
<h1 class="page-title">{{title}}</h1>
{{body}}
</article>
</body>
</html>
"""


def split_title(docs: DataFrame) -> DataFrame:
    """``title`` = text before the first line feed, ``body`` = the rest."""
    parts = F.split(F.col("text"), "\n", 2)
    return docs.select("*", F.get(parts, 0).alias("title"), F.coalesce(F.get(parts, 1), F.lit("")).alias("body"))


def markdown_titles(docs: DataFrame) -> DataFrame:
    return split_title(docs).select("name", "title", "body")


def markdown_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markdown_titles(read_table(spark, tables_dir, "markdown_files"))


MARKDOWN_TITLES_SQL = r"""
SELECT name,
       CASE WHEN strpos(text, chr(10)) > 0 THEN substr(text, 1, strpos(text, chr(10)) - 1) ELSE text END AS title,
       CASE WHEN strpos(text, chr(10)) > 0 THEN substr(text, strpos(text, chr(10)) + 1) ELSE '' END AS body
FROM markdown_files
"""


def html_escape(c: Column) -> Column:
    """Escape ``& < > " '`` for HTML, ampersand first."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def _blocks(body: Column) -> Column:
    """Array of ``struct(language, code)`` for the fenced blocks of ``body``."""
    return F.arrays_zip(
        F.regexp_extract_all(body, F.lit(FENCE), 1).alias("language"),
        F.regexp_extract_all(body, F.lit(FENCE), 2).alias("code"),
    )


def code_blocks(docs: DataFrame) -> DataFrame:
    """One row per fenced block of each body, in order."""
    b = split_title(docs).select("name", F.posexplode(_blocks(F.col("body"))).alias("block_index", "blk"))
    lang = F.col("blk.language")
    return b.select(
        "name",
        F.col("block_index").cast("int").alias("block_index"),
        F.when(lang == "", F.lit(NO_LANGUAGE)).otherwise(lang).alias("language"),
        F.col("blk.code").alias("code"),
        html_escape(F.col("blk.code")).alias("escaped_code"),
    )


def markdown_code_blocks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_blocks(read_table(spark, tables_dir, "markdown_files"))


def code_block_language_counts(docs: DataFrame) -> DataFrame:
    return code_blocks(docs).groupBy("language").agg(
        F.count(F.lit(1)).alias("blocks"), F.countDistinct("name").alias("documents")
    )


def code_block_language_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_block_language_counts(read_table(spark, tables_dir, "markdown_files"))


HEADING = r"(?s)^(#{1,5}) (.+?)\r?\z"


def outline(docs: DataFrame) -> DataFrame:
    """Headings of levels 1-5 of each document, in order, skipping code.

    Each block is replaced by its opening fence line plus a mark; a line that
    starts inside the block lies after the mark on the same line or on later
    removed lines, so cutting every line at the mark drops exactly the lines
    that begin inside code.
    """
    d = split_title(docs)
    masked_body = F.regexp_replace("body", F.lit(FENCE), F.lit("```$1" + BLOCK_MARK))
    text = F.concat(F.col("title"), F.lit("\n"), masked_body)
    lines = F.transform(F.split(text, "\n"), lambda ln: F.regexp_replace(F.split_part(ln, F.lit(BLOCK_MARK), F.lit(1)), r"\r$", ""))
    heads = F.filter(lines, lambda ln: ln.rlike(HEADING))
    ex = d.select("name", F.posexplode(heads).alias("position", "ln"))
    return ex.select(
        "name",
        F.col("position").cast("int").alias("position"),
        F.length(F.regexp_extract("ln", HEADING, 1)).cast("int").alias("level"),
        F.trim(F.regexp_extract("ln", HEADING, 2)).alias("heading"),
    )


def markdown_outline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outline(read_table(spark, tables_dir, "markdown_files"))


# --------------------------------------------------------------------------
# Rendering


def _inline(c: Column) -> Column:
    """Inline code, escaped and with no markup of its own, then bold."""
    codes = F.regexp_extract_all(c, F.lit(r"`([^`\n]+)`"), 1)
    code = lambda i: F.concat(F.lit("<code>"), F.replace(html_escape(F.get(codes, i)), F.lit("*"), F.lit("&#42;")), F.lit("</code>"))
    c = F.array_join(F.transform(F.split(c, r"`[^`\n]+`"), lambda t, i: F.concat(t, F.coalesce(code(i), F.lit("")))), "")
    return F.regexp_replace(c, r"\*\*([^*\n]+)\*\*", "<strong>$1</strong>")


def _inside_item(html: Column) -> Column:
    """A part that belongs to the list item before it, if there is one (see :func:`_join_lists`)."""
    return F.concat(F.lit(BLOCK_MARK), html, F.lit(LIST_END))


def _join_lists(html: Column) -> Column:
    """Put indented parts into the list item before them, and make adjacent lists one.

    Such a part starts with a mark and ends its list again, so the end before
    the mark is dropped.  Without a list before it, its own end is dropped.
    """
    html = F.regexp_replace(html, rf"{LIST_END}\s*{BLOCK_MARK}", "\n")
    html = F.regexp_replace(html, f"{BLOCK_MARK}([^{LIST_END}]*){LIST_END}", "$1")
    html = F.regexp_replace(html, rf"{LIST_END}\s*<ol>\n", "</li>\n")
    return F.replace(html, F.lit(LIST_END), F.lit("</li>\n</ol>"))


def _render_chunk(chunk: Column) -> Column:
    """One blank-line-separated chunk to a heading, ordered list or paragraph."""
    t = F.regexp_replace(F.regexp_replace(chunk, r"\r", ""), r"^\n+|\n+$", "")
    level = F.length(F.regexp_extract(t, r"^(#{1,6}) ", 1))
    heading = F.format_string("<h%d>%s</h%d>", level, _inline(F.trim(F.regexp_extract(t, r"^#{1,6} (.*)$", 1))), level)
    items = F.transform(F.split(t, "\n"), lambda ln: F.concat(F.lit("<li>"), _inline(F.regexp_replace(ln, r"^\s*[0-9]+\.\s+", ""))))
    is_list = t.rlike(r"^(\s*[0-9]+\.\s+[^\n]*)(\n\s*[0-9]+\.\s+[^\n]*)*$")
    paragraph = F.concat(F.lit("<p>"), _inline(F.trim(t)), F.lit("</p>"))
    return (
        F.when(F.trim(t) == "", F.lit(""))
        .when(t.rlike(r"^#{1,6} [^\n]*$"), heading)
        .when(is_list, F.concat(F.lit("<ol>\n"), F.array_join(items, "</li>\n"), F.lit(LIST_END)))
        .when(t.rlike(r"^(\t|   )"), _inside_item(paragraph))
        .otherwise(paragraph)
    )


def _render_text(segment: Column) -> Column:
    apart = F.regexp_replace(segment, r"(?md)^(#{1,6} [^\n]*)$", "\n\n$1\n\n")  # a heading needs no blank line around it
    chunks = F.transform(F.split(apart, r"\n[ \t\r]*\n"), _render_chunk)
    return F.array_join(F.filter(chunks, lambda h: h != ""), "\n")


def _render_block(blk: Column) -> Column:
    lang = F.when(blk["language"] == "", F.lit(NO_LANGUAGE)).otherwise(blk["language"])
    return F.concat(
        F.lit('<pre><code class="language-'), html_escape(lang), F.lit('">'), html_escape(blk["code"]), F.lit("</code></pre>")
    )


def render_body(body: Column) -> Column:
    """HTML for a Markdown body: the text between code blocks is rendered,
    and the i-th styled block is put back between segment i and i + 1."""
    body = F.translate(body, BLOCK_MARK + LIST_END, "")
    segments = F.split(body, FENCE)
    blocks = _blocks(body)

    def placed(seg: Column, i: Column) -> Column:
        block = _render_block(F.get(blocks, i))
        block = F.when(seg.rlike(r"(^|\n)(\t|   )[ \t]*\z"), _inside_item(block)).otherwise(block)
        return F.concat(_render_text(seg), F.when(i < F.size(blocks), F.concat(F.lit("\n"), block)).otherwise(F.lit("")))

    return F.trim(_join_lists(F.array_join(F.transform(segments, placed), "\n")))


def markdown_render_body(docs: DataFrame) -> DataFrame:
    return split_title(docs).select("name", render_body(F.col("body")).alias("html"))


def markdown_render_body_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markdown_render_body(read_table(spark, tables_dir, "markdown_files"))


def render_title(title: Column) -> Column:
    """Title text without a leading ``# `` and trailing carriage return, escaped."""
    return html_escape(F.regexp_replace(F.regexp_replace(title, r"\r$", ""), r"^#+\s*", ""))


def page_html(title: Column, body: Column, template: str = PAGE_TEMPLATE) -> Column:
    """The template with the rendered title and body in their slots."""
    title_slot, body_slot = "{{title}}", "{{body}}"
    head, _, tail = template.partition(body_slot)
    t = render_title(title)
    return F.concat(
        F.replace(F.lit(head), F.lit(title_slot), t),
        render_body(body),
        F.replace(F.lit(tail), F.lit(title_slot), t),
    )


def pages(docs: DataFrame, template: str = PAGE_TEMPLATE) -> DataFrame:
    """One HTML page per document: the template with title and body filled."""
    d = split_title(docs)
    return d.select("name", page_html(F.col("title"), F.col("body"), template).alias("html"))


def publish_pages(docs: DataFrame, target: str, template: str = PAGE_TEMPLATE) -> None:
    """Write one ``(name, html)`` row per document to the table at ``target``."""
    pages(docs, template).write.mode("overwrite").parquet(target)


def publish_markdown_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(pages(read_table(spark, tables_dir, "markdown_files")), spark, "pages")


def export_pages(pages_df: DataFrame, folder: str) -> None:
    """Write each page's HTML as a text file under ``folder/name=<name>/``,
    one folder per document, for serving as static files.

    The text writer ends every record with a line feed, so one trailing line
    feed is taken off first: a page ending in a line feed is copied exactly.
    """
    body = F.regexp_replace("html", r"\n$", "")
    pages_df.select("name", body.alias("html")).write.mode("overwrite").partitionBy("name").text(folder)


# --------------------------------------------------------------------------
# Outline of rendered pages

# Markup that is not page text: scripts, styles and comments.
NON_TEXT = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
# An h1 to h5 element and its inner markup.
HTML_HEADING = r"(?is)<h([1-5])(?:\s[^>]*)?>(.*?)</h\1\s*>"


def html_text(c: Column) -> Column:
    """Inner markup to text: tags removed, the basic entities decoded
    (ampersand last, so ``&amp;lt;`` stays ``&lt;``), spaces trimmed."""
    t = F.regexp_replace(c, r"<[^>]*>", "")
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&#39;", "'"), ("&amp;", "&")):
        t = F.replace(t, F.lit(ent), F.lit(ch))
    return F.trim(t)


def html_outline(pages_df: DataFrame, key: str = "name", html: str = "html") -> DataFrame:
    """Headings h1 to h5 of each page in document order, with level and text."""
    cleaned = F.regexp_replace(F.col(html), NON_TEXT, "")
    found = F.arrays_zip(
        F.regexp_extract_all(cleaned, F.lit(HTML_HEADING), 1).alias("level"),
        F.regexp_extract_all(cleaned, F.lit(HTML_HEADING), 2).alias("inner"),
    )
    ex = pages_df.select(key, F.posexplode(found).alias("position", "h"))
    return ex.select(
        key,
        F.col("position").cast("int").alias("position"),
        F.col("h.level").cast("int").alias("level"),
        html_text(F.col("h.inner")).alias("heading"),
    )


def page_outline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outline of every raw web page in the ``pages`` table."""
    return html_outline(read_table(spark, tables_dir, "pages"), key="page_id")


# --------------------------------------------------------------------------
# Home page


def article_index(docs: DataFrame) -> DataFrame:
    """Every article with its place in the home page list (latest first), title and link.

    An article whose title line holds only marks is listed by its name.
    """
    blanks = F.lit(" \t\r")
    title = F.btrim(F.regexp_replace(F.btrim("title", blanks), r"^#+", ""), blanks)
    articles = split_title(docs).select("name", "modified_at", F.coalesce(F.nullif(title, F.lit("")), "name").alias("title"))
    ranked = number_rows(articles, [F.col("modified_at").desc(), F.col("name")], "position")
    href = F.concat(F.lit("../html/"), F.regexp_replace("name", r"\.md\z", ""), F.lit(".html"))
    return ranked.select("position", "name", "title", href.alias("href"))


def write_home_page(index: DataFrame, folder: str) -> None:
    """The list of links as HTML text; the part files in name order make up the page."""
    link = F.concat(F.lit('<li><a href="'), html_escape(F.col("href")), F.lit('">'), html_escape(F.col("title")), F.lit("</a></li>"))
    ends = index.sparkSession.createDataFrame(
        [(0, '<!DOCTYPE html>\n<html lang="en">\n<head><meta charset="utf-8"><title>Articles</title></head>\n<body>\n<ol>'), (2**62, "</ol>\n</body>\n</html>")],
        "position long, line string",
    )
    index.select("position", link.alias("line")).unionByName(ends).orderBy("position").select("line").write.text(folder)


def article_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the home page and return its entries."""
    index = materialize(article_index(read_table(spark, tables_dir, "markdown_files")), spark, "article_index")
    write_home_page(index, new_table_path(spark, "home_page"))
    return index


ARTICLE_INDEX_SQL = f"""
WITH titles AS ({MARKDOWN_TITLES_SQL})
SELECT row_number() OVER (ORDER BY modified_at DESC, name) AS position, name,
       coalesce(nullif(trim(ltrim(trim(title, chr(32) || chr(9) || chr(13)), '#'), chr(32) || chr(9) || chr(13)), ''), name) AS title,
       '../html/' || CASE WHEN suffix(name, '.md') THEN left(name, length(name) - 3) ELSE name END || '.html' AS href
FROM titles JOIN markdown_files USING (name)
"""
