"""Which parts of a page count as its text, and the ids of texts with very long white space. Pages are made up."""

from __future__ import annotations

import os

import pytest

from tessera.llm.main_text import main_text
from tessera.llm.packing import encode

WORDS = "Plain words make up this paragraph, and there are enough of them to be the text of a page."


@pytest.mark.parametrize("name", ["page with-sidebar", "content no-sidebar", "post has-comments", "story related-work", "widget-area main", "is-banner"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_names_around_the_whole_text_remove_nothing(name, inner):
    page = (f'<body><nav><a href="/">Home</a></nav><div class="{name}"><{inner} class="{name}"><h1>Title</h1><p>{WORDS}</p><p>{WORDS}</p></{inner}>'
            f'<div class="sidebar"><p>Other things</p></div></div><div class="comments"><p>{WORDS} {WORDS} {WORDS} {WORDS}</p></div></body>')
    assert main_text(page) == f"Title\n{WORDS}\n{WORDS}"


def test_links_are_text_within_an_article():
    page = (f'<article><h1>Title</h1><p>{WORDS}</p><p><a href="/a">The report</a></p><h2>Sources</h2>'
            '<ul><li><a href="/1">First source</a></li><li><a href="/2">Second source</a></li></ul></article><ul><li><a href="/x">Elsewhere</a></li></ul>')
    assert main_text(page) == f"Title\n{WORDS}\nThe report\nSources\nFirst source\nSecond source"


@pytest.mark.parametrize("comment", ['<article class="comment">', '<div id="comments"><article>', '<section class="comment-list"><div>', '<div class="user-comments">'])
def test_comments_are_left_out_whatever_their_element(comment):
    said = f"<p>{WORDS} says a reader.</p>" * 5
    assert main_text(f"<main><article><h1>Title</h1><p>{WORDS}</p></article></main>{comment}{said}") == f"Title\n{WORDS}"
    assert main_text(f"<article><h1>Title</h1><p>{WORDS}</p>{comment}{said}") == f"Title\n{WORDS}"


def test_a_long_notice_beside_a_short_article_is_left_out():
    notice = f'<div class="cookie-notice"><p>{WORDS}</p><p>{WORDS}</p><p>{WORDS}</p></div>'
    assert main_text(f"{notice}<article><h1>Title</h1><p>Short text.</p></article>") == "Title\nShort text."


@pytest.mark.parametrize("text", [" " * 2_000_000 + "a", "a" + "\n" * 1_200_000 + "b", "a  b <|endoftext|>"])
def test_very_long_white_space_keeps_its_ids(text):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    want = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert encode(text, os.path.join(folder, "byte_bpe_50k.tiktoken")) == want
