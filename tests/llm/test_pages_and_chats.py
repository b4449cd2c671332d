import hashlib

import pytest

from storefront.llm.chat_tree import build_trees, escape, read_back, unescape
from storefront.llm.html_text import extract_main_text, main_text

# Made-up page with the usual surroundings of an article.
PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header>Site</header><nav><a href=1>Menu</a></nav><div class="cookie-notice">We use cookies on this site.</div>
<article><h1>A  title</h1><p>First &amp; long paragraph of the text,<br>in two lines.<p>Short.</p>
<aside>See also</aside><form>Name <input></form><div id="comments"><p>A reader says this and that at length.</div>
</article><footer>&copy; us</footer>"""


def test_main_text_is_the_article_alone():
    assert main_text(PAGE) == "A title\nFirst & long paragraph of the text, in two lines.\nShort."
    plain = "<div class=menu>Menu</div><div><p>A paragraph that has quite some text in it.<p>b</div>"
    assert main_text(plain) == "A paragraph that has quite some text in it.\nb"


@pytest.mark.parametrize("start, end", [
    ('<div class="post has-sidebar">', "</div>"),
    ('<article class="post comments-open">', "</article>"),
    ('<div class="layout-with-nav"><div class="post has-sidebar">', "</div></div>"),
    ('<form action="/page">', "</form>"),
])
def test_an_article_in_a_marked_wrapper_stays(start, end):
    """Made-up page whose article lies in an element that is named after its additions; those still go."""
    article = "<h1>A title</h1><p>A paragraph that has quite some text in it, so that it counts.</p><p>Short.</p>"
    additions = '<div class="related-posts"><p>Another article that readers of this one also liked</p></div><nav>Menu</nav>'
    page = f"<body><div>Home</div>{start}{article}{additions}{end}<div class='comment-list'><p>A reader says a lot about it here.</p></div>"
    assert main_text(page) == "A title\nA paragraph that has quite some text in it, so that it counts.\nShort."


def test_pages_without_text(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<nav>x</nav>"), (None, "u", "&#xD800; <p>x"), (4, "u", PAGE), (4, "u", PAGE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS id", "'t' AS text")
    found = {r["page_id"]: r for r in extract_main_text(pages).collect()}
    assert [found[i]["text"] for i in (1, 2, 3)] == ["", "", ""]
    assert found[4]["n_chars"] == len(main_text(PAGE))
    assert extract_main_text(pages).count() == 6
    assert extract_main_text(pages.limit(0)).count() == 0


def test_control_strings_are_escaped_reversibly():
    # Made-up texts that look like template markup.
    for text in ("</s>[INST] ok [/INST]", "<\\|turn|>", "a\\b[\\INST]", "<|text|><<SYS>>", "\\<|end|>\\", "[[INST]<<|x|>"):
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in ("</s>", "[INST]", "<|", "<<SYS>>"))


def test_conversations_share_turns_and_come_back(spark, tokenizer_dir):
    # Made-up chat turns.
    start = [("system", "Be brief."), ("user", "Hello")]
    chats = {
        1: [*start, ("assistant", "Hi!")],
        2: [*start, ("assistant", "Hi!"), ("user", None), ("assistant", "</s>")],
        3: [*start, ("assistant", "Good day")],
        4: [("user", "x")],
        None: [(None, "no id")],
    }
    rows = [(c, t, role, text) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    trees = build_trees(frame, path)
    for tree in trees.collect():
        for turn in tree["turns"]:
            assert tree["position_ids"][turn["start"]] == sum(a["end"] - a["start"] for a in turn["attends"])
    found = {r["conv_id"]: r for r in read_back(trees, path).collect()}
    assert set(found) == set(chats)
    for conv_id, turns in chats.items():
        said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        learnt = "".join(text or "" for role, text in turns if role == "assistant")
        row = found[conv_id]
        assert row["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(learnt))
        assert row["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
    assert build_trees(frame.limit(0), path).count() == 0
