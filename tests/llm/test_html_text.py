"""Whole made-up pages against their known text."""

import time

import pytest

from plantpulse.llm.html_text import main_text

MENU = '<ul class="menu"><li><a href="/">Home</a></li><li><a href="/a">About</a></li></ul>'
POEM = [f"Line {k} of it" for k in range(24)]


@pytest.mark.parametrize("start, end", [("<div>", "</div>"), ("<article>", "</article>"), ('<div class="content">', "</div>"), ("", "")])
def test_short_lines_stay(start, end):
    lines = "".join(f"<p>{line}</p>" for line in POEM)
    page = f"<html><head><title>T</title></head><body><nav>{MENU}</nav>{start}{lines}{end}<footer>Imprint</footer></body></html>"
    assert main_text(page) == "\n\n".join(POEM)


def test_dialogue_after_long_text_and_one_line_pages():
    story = "They met at the gate in the evening and spoke about the harvest for a long while. " * 4
    assert main_text(f"<div><p>{story}</p><p>Yes.</p><p>No.</p></div>") == "\n\n".join([story.strip(), "Yes.", "No."])
    assert main_text("<p>Hi.</p>") == "Hi." and main_text("Hi.") == "Hi."
    assert main_text(f'<div>{MENU}</div><p>Hi.</p><div class="cookie-notice">We use cookies</div>') == "Hi."


def test_text_outside_a_marked_article_goes():
    assert main_text(f"<div>{MENU}</div><div>Tuesday</div><article><p>Hi.</p></article><div>All rights</div>") == "Hi."


def test_deep_nesting_and_long_pages():
    started = time.perf_counter()
    assert main_text("<div>" * 8000 + "Deep" + "</div>" * 8000) == "Deep"
    assert time.perf_counter() - started < 1
    assert len(main_text("<p>" + "word " * 400_000)) == 5 * 400_000 - 1
