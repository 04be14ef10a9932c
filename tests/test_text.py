"""Text cleaning: HTML stripping, scrubbing, tokenising and comment text."""

from __future__ import annotations

from conftest import evaluate
from hirescope.functions import text


def test_scrub_text_examples(spark):
    got = evaluate(spark, text.scrub_text, [
        "Python/Go, full-stack café",
        None,
        "",
        "<p>Build <b>APIs</b></p> at https://x.example.com/a?b=1 or www.example.com now",
        "See [our docs](https://docs.example.com) for C++ and C#.",
        "tabs\tand non-breaking spaces",
    ])
    assert got == [
        "pythongo fullstack caf",
        "",
        "",
        "build apis at or now",
        "see our docs for c++ and c#.",
        "tabs and nonbreaking spaces",
    ]


def test_scrub_text_is_idempotent(spark):
    once = evaluate(spark, text.scrub_text, ["<div>Senior  Engineer — Node.js, AWS & k8s!</div>"])
    assert evaluate(spark, text.scrub_text, once) == once


def test_tokenize_drops_stop_words_and_single_characters(spark):
    got = evaluate(spark, lambda c: text.tokenize(text.scrub_text(c)), [
        "We are hiring a Node.js engineer. Join the team and work with C++ and R",
        "",
    ])
    assert got == [["hiring", "node.js", "engineer", "c++"], []]


def test_clean_description_joins_lemmas(spark):
    lemmas = {"engineers": "engineer", "apis": "api"}
    got = evaluate(spark, lambda c: text.clean_description(c, lemmas), [
        "Engineers building APIs on AWS and Redis",
        None,
    ])
    assert got == ["engineer building api aws redis", ""]
    assert evaluate(spark, text.clean_description, ["kubernetes aws redis"]) == ["kubernetes aws redis"]


def test_strip_html_keeps_numeric_references(spark):
    got = evaluate(spark, text.strip_html, [
        "<p>Hello&nbsp;<b>world</b></p>\n\n<ul><li>It&#39;s fine</li></ul>",
        "&lt;p&gt;Hi",
        None,
    ])
    assert got == ["Hello world It&#39;s fine", "p Hi", ""]


def test_comments_to_text_decodes_then_breaks_tags(spark):
    got = evaluate(spark, text.comments_to_text, [
        "Acme | Engineer | Remote<p>We&#x27;re hiring &amp; growing<p><a href=\"x\">link</a>",
        "  &lt;b&gt;bold&lt;/b&gt; text  ",
    ])
    assert got == ["Acme | Engineer | Remote\nWe're hiring & growing\n\nlink", "bold\n text"]
