import time

from carebeam.llm.labelled_pages import labelled_pages
from carebeam.llm.page_text import extract_main_text, main_text, page_blocks, train_extractor

# A page made up for the test, with unclosed tags, a script holding markup and every part to leave out.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies. Accept?</div><script>var x = "</p><p>no</p>";</script>
<article><h1>Tea &amp; cake</h1><p>One  <b>bold</b>
line.<p>Two<br>parts &lt;here&gt;</p><div class="advert">Buy this great thing now.</div><p>Third one.</p></article>
<section id="comments"><p>Nice article, thank you.</p></section><form><label>Mail</label></form>
<aside><a href=/x>More</a></aside><footer>&copy; 2020 Someone</footer></body></html>"""


def test_keeps_the_article_only():
    assert main_text(PAGE, train_extractor()) == "Tea & cake\nOne bold line.\nTwo parts <here>\nThird one."


def test_held_out_pages():
    field = train_extractor(labelled_pages(300))
    right = total = 0
    for html, labels in labelled_pages(200, seed=1234):
        found = field.decode(field.pulls(page_blocks(html)))
        right += sum(a == b for a, b in zip(found, labels))
        total += len(labels)
    assert right / total > 0.98


def test_odd_pages(spark):
    pages = spark.createDataFrame(
        [(1, None, "a"), (2, "", "b"), (3, "<p>" * 3000 + "deep", "c"), (4, "plain < text", "d"), (4, "plain < text", "d")],
        "page_id long, html string, text string",
    )
    field = train_extractor(labelled_pages(50))
    found = extract_main_text(pages, field)
    assert found.columns == ["page_id", "text"]
    rows = sorted(map(tuple, found.collect()))
    assert rows[:2] == [(1, ""), (2, "")] and rows[3] == rows[4]
    assert extract_main_text(pages.limit(0), field).count() == 0


def test_time_grows_with_the_length_of_broken_pages():
    # Many open elements and as many end tags of elements that were never opened.
    started = time.process_time()
    assert page_blocks("<div>" * 50_000 + "</section>" * 50_000 + "end")[-1][0] == "end"
    assert time.process_time() - started < 10
