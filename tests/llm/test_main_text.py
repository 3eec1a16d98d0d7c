"""Main text of pages: exact on the tables' layout, and on templates made up for the test."""

from __future__ import annotations

import html
import re

from pyspark.sql import functions as F

from marketlake.llm.main_text import extract, induce, main_texts, matched, page_texts, parse, skeleton


def article_by_pattern(page: str) -> str:
    inner = re.search(r"<article>(.*?)</article>", page, re.S)[1]
    parts = [" ".join(html.unescape(re.sub(r"<[^>]*>", " " if "<br>" in x else "", x)).split()) for x in re.split(r"</?(?:p|h1)>", inner)]
    return "\n\n".join(x for x in parts if x)


def test_whole_table(spark, sf001):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    got = page_texts(spark, sf001).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: article_by_pattern(p) for i, p in pages.items()}
    assert all(r["n_chars"] == len(r["text"]) for r in got)


def made_up_page(i: int) -> str:
    # No element names its purpose, so only a comparison of pages can tell the parts.
    return (f"<html><body><div id=top><ul><li>Home<li>Products<li>About us</ul></div><table><tr><td><p>Always the same words here</td></tr></table>"
            f"<div id=x{i}><h2>Title {i}</h2><p>First &amp; foremost text number {i} of the page.<p>Second <i>part</i>{'!' * i}"
            f"<div class='reader-comments'>Nice {i}</div><form>mail {i}</form></div><div id=end>All about the company</div>")


def test_unnamed_parts_are_told_apart_by_comparison():
    wrapper = induce([skeleton(parse(made_up_page(i))) for i in (1, 2, 3)])
    assert extract(made_up_page(7), wrapper) == "Title 7\n\nFirst & foremost text number 7 of the page.\n\nSecond part!!!!!!!"
    assert matched(skeleton(parse("<div><p>a<ul><li>b</ul></div>")), skeleton(parse("<div><ul><li>x</ul></div>")))[0] == 4


def test_constant_elements_among_the_text_are_template():
    def page(i: int) -> str:
        return (f"<body><div class='page has-sidebar'><h2>Title {i}</h2><p>First text {i}<p>Always said<div class=z>Read <b>on</b> daily</div>"
                f"<h3>Part {i}</h3><p>Second text {i * 7}</div></body>")

    trees = [skeleton(parse(page(i))) for i in (1, 2, 3)]
    assert extract(page(8), induce(trees)) == "Title 8\n\nFirst text 8\n\nAlways said\n\nPart 8\n\nSecond text 56"
    # Two pages can have a text in common by chance.
    assert "Read on daily" in extract(page(8), induce([*trees[:2], trees[0]]))


def test_title_and_lead_beside_the_largest_container_stay():
    def page(i: int) -> str:
        return (f"<body><div class=top><ul><li>Home<li>Products</ul></div><div class=post><h1>Title {i}</h1><div class=lead><p>Lead {i}</div>"
                f"<ul><li>Print<li>Save</ul><div class=entry><p>{f'Long text {i} ' * 20}</div></div><div class=end>All about us</div></body>")

    wrapper = induce([skeleton(parse(page(i))) for i in (1, 2, 3)])
    assert extract(page(8), wrapper) == "Title 8\n\nLead 8\n\n" + " ".join(["Long text 8"] * 20)


def test_an_articles_header_holds_its_title():
    page = "<div class=site-header>Shop</div><article><div class=entry-header><h1>Title</h1></div><p>Text<div class=share-bar>Send</div></article>"
    assert extract(page, induce([skeleton(parse(page))])) == "Title\n\nText"


def test_drawings_and_formulas_do_not_cut_the_text():
    page = ("<article><h1>Title</h1><svg class=icon /><p>For <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> it holds.</p>"
            "<svg><text>drawn</text></svg><math/><p>Then</p><iframe src='x'/><object data=y><p>Last</p></article>")
    assert extract(page, induce([skeleton(parse(page))])) == "Title\n\nFor x=2 it holds.\n\nThen\n\nLast"


def test_odd_pages(spark):
    rows = [(1, "http://a.example/1", None), (2, None, ""), (3, "::", "no markup &lt;b&gt;\n at  all"), (4, "http://a.example/2", "<nav>x</nav>"),
            (5, "http://a.example/3", "<article><p>" + "long " * 50_000 + "</article>"), (6, "http://a.example/3", "<div></p></b><p>open <b>text"),
            (6, "http://a.example/3", "<div></p></b><p>open <b>text"), (7, "http://b.example", "<div>" * 3000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    got = sorted((r["whole"]["page_id"], r["text"][:20]) for r in main_texts(pages).collect())
    assert got == [(1, ""), (2, ""), (3, "no markup <b> at all"), (4, ""), (5, "long long long long "), (6, "open text"), (6, "open text"), (7, "deep")]
    assert main_texts(pages.limit(0)).collect() == []


def test_a_page_that_many_copy_keeps_its_text(spark):
    page = "<html><body><nav>menu</nav><article><h1>T</h1><p>The same text</article></body></html>"
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", page) for i in range(50)], "page_id long, url string, html string")
    assert {r["text"] for r in main_texts(pages).collect()} == {"T\n\nThe same text"}


def own_text(page: str) -> str:
    return extract(page, induce([skeleton(parse(page))]))


def test_headings_may_have_any_id():
    page = "<article><h1>T</h1><h2 id='side-effects'>Side effects</h2><p id=search>How to search<h3 id=related-work>Related</h3><div id=related>More</div></article>"
    assert own_text(page) == "T\n\nSide effects\n\nHow to search\n\nRelated"


def test_a_form_around_the_page_is_no_form():
    page = "<body><form id=page><nav>Home</nav><div><h1>T</h1><p>Text</p><select><option>x</select></div><form>Mail <input></form></form></body>"
    assert own_text(page) == "T\n\nText"
    assert own_text("<div><p>Text</p><form><p>Write to us <input></form></div>") == "Text"


def test_quotes_count_after_an_equals_sign_only():
    assert own_text("<p title=it's>One<p title='a > b' class=\"x\">Two<p data-x = \"q>\">It's <a href=x?a=b>three</a>") == "One\n\nTwo\n\nIt's three"


def test_long_tables_are_matched_in_linear_time():
    def table(rows: int, n: int) -> list:
        return skeleton(parse("<table>" + "".join(f"<tr><td>{i * n}</td><th>x</th></tr>" for i in range(rows)) + "<tr><td colspan=2 class=end>sum</td></tr></table>"))

    assert matched(table(4000, 2), table(3900, 3))[0] == 2 + 3 * 3900 + 2


def test_fixed_texts_of_a_rare_layout_are_found_among_all_pages(spark):
    def common(i: int) -> str:
        return f"<body><div class=a><p>Menu of all pages</div><div class=b><h2>Title {i}</h2><p>Common text {i}, {i * i}</div><div class=c>All rights</div>"

    def rare(i: int) -> str:
        return (f"<body><div class=b><p>Our winter offers</div><table><tr><td><h2>Story {i}</h2><p>Rare text {i}, which is longer than the rest</table>"
                "<div class=z>Made with love</div>")

    rows = [(i, f"http://a.example/{i}", rare(i) if i % 20 == 0 else common(i)) for i in range(1, 101)]
    got = {r["whole"]["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}\n\nRare text {i}, which is longer than the rest" if i % 20 == 0 else f"Title {i}\n\nCommon text {i}, {i * i}" for i in got}
    assert len(got) == 100
