"""Main text of made-up pages with known articles."""

from graphloom.llm import main_text

SCHEMA = "page_id long, url string, html string, host string, template int"


def texts(spark, pages):
    frame = spark.createDataFrame([(i, url, html, "old", 1) for i, (url, html) in enumerate(pages)], SCHEMA).repartition(3)
    rows = main_text.extract_text(frame).collect()
    assert len(rows) == len(pages) and all(r.host == "old" and r.template == 1 for r in rows)
    return {r.page_id: r.main_text for r in rows}


def story(i):
    return [f"Story {i} begins with number {i * 7919}.", f"Then it goes on to {i * 104729} and ends."]


def test_what_pages_of_a_host_share_is_no_content(spark):
    page = "<body><div><div>Read all about it</div><div><p>{}</p><p>{}</p></div><p>Printed in May</p></div>"
    pages = [("http://a.example/%d" % i, page.format(*story(i))) for i in range(12)]
    # Two pages are too few to tell, and copies tell nothing.
    pages += [("http://b.example/%d" % i, page.format(*story(i))) for i in range(2)]
    pages += [("http://c.example/%d" % i, page.format(*story(1))) for i in range(9)]
    got = texts(spark, pages)
    whole = lambda i: "\n".join(["Read all about it", *story(i), "Printed in May"])
    assert [got[i] for i in range(12)] == ["\n".join(story(i)) for i in range(12)]
    assert [got[i] for i in range(12, 23)] == [whole(0), whole(1)] + [whole(1)] * 9


def test_marked_parts_markup_and_odd_pages(spark):
    page = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script><style>p{}</style>
    <body class="no-sidebar"><header><h1>Site</h1></header><nav><ul><li>Menu<li>More</ul></nav><div class="ad-slot">Buy</div>
    <article class="post"><header><h1>Title &amp; more</h1></header><p><b>First&nbsp;line<br>goes
      on.<p>Caf&eacute; &#x41;</p><ul><li>One<li>Two</ul><form>Send</form><table><tr><td>x<td>y</table>
    <div id="comments"><p>Nice!</p></div></article><aside>Also</aside><div class="cookie-notice">Agree?</div><footer>End"""
    want = "Title & more\nFirst line goes on.\nCafé A\nOne\nTwo\nx\ny"
    long = " ".join(["word"] * 300_000)
    odd = [None, "", "   ", "plain text", "<p>a<p>", f"<p>{long}</p>", "</div></p><b>x</i></b>", "<script>never closed", "<div hidden>x</div>"]
    got = texts(spark, [("https://d.example/", page), *[(None, html) for html in odd], ("not a url", "<p>z</p>")])
    assert list(dict(sorted(got.items())).values()) == [want, "", "", "", "plain text", "a", long, "x", "", "", "z"]


def test_empty_table(spark):
    assert main_text.extract_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_matching_keeps_order_and_elements():
    tree = lambda html: main_text.block_tree(main_text.Blocks(html))
    label = main_text.block_hash
    one = tree("<div><p>a</p><p>b</p><p>own words of the first page</p></div><p>c</p>")
    two = tree("<div><p>b</p><p>a</p><p>and those of the second</p><p>c</p></div>")
    found = main_text.fixed_blocks(one, two)
    assert 0 in found and len(found) == 2 and found - {0} < {label("p", "a"), label("p", "b")}
    assert main_text.fixed_blocks(one, one) == set()
