"""Page extraction and chat rendering on small rows made up for the test."""

from splitlab.llm.chats import format_chats
from splitlab.llm.pages import extract_main_text, main_text

PROSE = "The story of the town is one that many of the people in the valley have heard from their parents and friends."
PAGE = f"""<!doctype html><html><head><title>T</title><script>var a="</p><p>no</p>";</script></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a href=/a>A</a></ul></nav><div class="cookie-notice">We use cookies</div>
<!-- <p>hidden</p> --><article><h1>Tom &amp; Ann</h1><p>{PROSE}<p>Short <b>on</b>e.</p><p>Line<br>break&nbsp;&eacute;</p>
<form><p>Your mail</p></form><div class=comments><p>{PROSE}</p></div></article><aside>Side</aside>
<footer>&copy; 2024</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == f"Tom & Ann {PROSE} Short one. Line break é"
    assert main_text("") == main_text("<nav>x</nav>") == ""
    plain = f'<body><ul><li><a href=1>One</a><li><a href=2>Two</a></ul><div id=content><p>{PROSE}</p><p>End.</p></div></body>'
    assert main_text(plain) == f"{PROSE} End."
    assert main_text("<p>a < b <unclosed") != ""


def test_articles_survive_common_markup():
    for mark in ('main class="has-sidebar"', 'article class="post tag-social"', 'div class="content-with-comments"'):
        assert main_text(f"<body><{mark}><p>{PROSE}</p></{mark.split()[0]}></body>") == PROSE
    assert main_text(f'<nav><svg/></nav><p>{PROSE}<svg width="1"/></p><div class="site-comments"><p>{PROSE}</p></div>') == PROSE
    finnish = "Kaupungin tarina on sellainen, jonka monet laakson asukkaat ovat kuulleet vanhemmiltaan ja ystäviltään."
    links = "<ul><li><a href=1>Etusivu</a><li><a href=2>Uutiset</a></ul>"
    assert main_text(f"<body>{links}<p>{finnish}</p>{links}</body>") == finnish
    report = "See <a href=1>the full report on the state of the valley and its people</a>."
    assert main_text(f"<article><p>{PROSE}</p><p>{report}</p></article>").endswith("its people.")


def test_pages_keep_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (1, PAGE, "y"), (2, "", None)], "page_id long, html string, text string")
    assert sorted(len(r.text) > 0 for r in extract_main_text(pages).collect()) == [False, False, True]


def test_snapshots_collapse(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), (None, None)]
    rows = [(c, k, *talk[k]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for k in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "other"), (5, 1, "assistant", "other"), (None, 0, "user", "hi")]
    rows += [(6, k, "user", str(k)) for k in range(600)] + [(7, k, "user", str(k)) for k in range(300)]
    found = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    text = {(r.conv_id, r.part): r.text for r in found}
    assert sorted(text) == [(2, 0), (5, 0), (6, 0), (6, 1), (6, 2)]
    assert text[5, 0] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"
    assert text[2, 0].endswith("<|im_start|>unknown\n<|im_end|>\n")
    assert "".join(text[6, k] for k in range(3)).count("<|im_start|>") == 600
