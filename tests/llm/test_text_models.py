"""Quality model on held-out labels, page text, chat round trips and token counts."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from plantpulse.llm.chat_format import conversation_digests, format_conversations
from plantpulse.llm.html_text import content_side, extract_pages, main_text
from plantpulse.llm.quality_model import score, train
from plantpulse.llm.token_counts import attribute, encoder, read_vocabulary, section_tokens


def test_quality_model_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, labels.where(~held_out).withColumnRenamed("quality", "label"))
    rows = score(docs, model).join(labels.where(held_out), "doc_id").collect()
    assert len(rows) > 40 and sum((r.score >= 0.3) == (r.quality == 1) for r in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame([(None, None, 5), (1, "", 5), (1, "", 5), (2, "word " * 50000, 5)], "doc_id long, text string, score int")
    assert all(0 <= r.score <= 1 for r in score(odd, model).collect())
    assert score(odd.limit(0), model).collect() == []
    assert {r.score for r in score(odd, train(docs, labels.limit(0).withColumnRenamed("quality", "label"))).collect()} == {0.5}


def test_labels_of_least_cost():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randrange(1, 9)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(i, j, rng.uniform(0, 2)) for i in range(n) for j in range(i) if rng.random() < 0.5]
        cost = lambda side: sum(abs(s) for s, x in zip(scores, side) if x != (s > 0)) + sum(w for a, b, w in edges if side[a] != side[b])
        assert abs(cost(content_side(scores, edges)) - min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))) < 1e-6


def test_page_text(spark):
    # Made-up pages.
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>A &amp; B</h1><p>First  paragraph\nwith <b>bold</b> text &eacute;.<p>Second paragraph.</article><div id="comments"><p>Nice post, I liked it a lot.</p></div>
    <footer>Copyright</footer><script>var x = "<p>no</p>"</script></body></html>"""
    pages = spark.createDataFrame([(1, "u", page, 0), (2, None, None, 0), (3, "u", "", 0), (None, "u", "<p", 0)], "page_id long, url string, html string, text int")
    got = {r.page_id: r.text for r in extract_pages(pages).collect()}
    assert got[1] == "A & B\n\nFirst paragraph with bold text é.\n\nSecond paragraph." and got[2] == got[3] == ""
    assert extract_pages(pages.limit(0)).collect() == []


def test_marks_around_the_whole_page():
    # Made-up pages.
    body = [f"Paragraph {i} tells at some length what happened on the {i}th day of the journey through the hills." for i in range(4)]
    text, comment = "".join(f"<p>{b}</p>" for b in body), "<p>I read this with great pleasure and would like to add that I was there too.</p>"
    comments = f'<div id="comments"><article>{comment * 5}</article></div>'
    notice = '<div class="cookie-notice">We use cookies to make this site better for all of its readers.</div>'
    for start, end in (('<div class="content no-sidebar">', "</div>"), ("<form action=x>", "</form>"), ('<div class="has-sidebar"><main>', "</main></div>"), ('<div class="with-sidebar"><div>', "</div></div>")):
        assert main_text(f"<body>{start}{notice}{text}{comments}{end}<footer>Copyright</footer></body>") == "\n\n".join(body)
    assert main_text(f"<body><div>{text}</div>{notice}{comments}<aside><article>{comment}</article></aside></body>") == "\n\n".join(body)


def test_chat_round_trip(spark):
    # Made-up turns, some with the template's own control strings and escapes.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "é\n", "", None, "a" * 100000]
    rows = [(c, t, role, text) for c in (1, 2) for t, (role, text) in enumerate(zip(["system", "user", "assistant", "tool\nx\\n", "assistant", "user", "assistant"], texts[c - 1 :] + texts[: c - 1]))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(format_conversations(turns.repartition(4))).collect()}
    for c in (1, 2):
        own = [(role, text or "") for conv, _, role, text in rows if conv == c]
        learnt = "".join(text for role, text in own if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (got[c].n_turns, got[c].turns_sha256) == (7, digest("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learnt), digest(learnt))
    assert conversation_digests(format_conversations(turns.limit(0))).collect() == []


def test_section_tokens(spark):
    texts = {1: "One line\nand another, längere one.\n\n", 2: None, 3: "", 4: "\n\n\nx", 5: "word " * 20000}
    vocabulary = read_vocabulary()
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, n_tokens int")
    for r in section_tokens(docs, vocabulary).collect():
        text = texts[r.doc_id] or ""
        assert r.n_tokens == len(encoder(vocabulary)[0].encode_ordinary(text)) == sum(r.section_tokens)
        assert r.n_sections == len(text.splitlines())
    starts, ends, sections = np.array([0, 2, 6]), np.array([2, 6, 8]), np.array([0, 3])
    assert attribute(starts, ends, sections, "first").tolist() == [2, 1]
    assert attribute(starts, ends, sections, "most").tolist() == [1, 2]
    assert section_tokens(docs.limit(0), vocabulary).collect() == []
