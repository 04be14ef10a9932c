"""Listing cards and forum thread postings. Pages and comments are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hirescope.operators.normalize import normalize_hn
from hirescope.plans.sources import dedup_cards_across_pages, enrich_card_salaries
from hirescope.sources import thread
from hirescope.sources import tables


def card(title, href, company, spans, tag="div"):
    details = "".join(f"<span>{s}</span>" for s in spans)
    return (f'<{tag} class="flex bg-beige-lighter"><div class="company-details"><span class="font-bold">{company}</span>'
            f'<span>blurb &amp; more</span></div><div class="job-info"><div class="job-name"><a href="{href}">{title}</a>'
            f'</div><div class="job-details">{details}</div></div></{tag}>')


PAGE = ("<html><head><script>var s = '<div class=\"job-name\"><a href=\"/x\">Fake</a></div>';</script></head><body>"
        + card("Backend Engineer", "/jobs/1", "Acme (S24)", ["Full-time", "Remote - US", "$150K – $200K"])
        + card("  Data &amp; ML Engineer ", "https://listings.example.org/jobs/2", "Beta", ["Contract", "NYC"])
        + card("", "/jobs/3", "Gamma (W25)", ["Intern", "SF"])
        + card("Platform Engineer", "/jobs/1", "Acme (S24)", ["Full-time"])
        + "</body></html>")


def test_thread_comments_and_postings(spark):
    at = dt.datetime(2026, 2, 1, 12, tzinfo=dt.timezone.utc)
    hits = spark.createDataFrame([(1, 0, 500, "Ask: Who is hiring?", "bot", at, at),
                                  (1, 1, 400, "Ask: Freelancer?", "bot", at, at)], tables.HN_SEARCH_HITS)
    items = spark.createDataFrame([
        (500, "story", "bot", at, None, "Ask: Who is hiring?", None, [503, 501, 999, 502, 504, 505], None, None, at),
        (501, "comment", "a", at, 500, None,
         "Acme | Staff Engineer | Remote (US) | $180k-$220k<p>We&#x27;re building &amp; shipping", [506], None, None, at),
        (502, "comment", "b", at, 500, None, None, None, True, None, at),
        (503, "comment", "c", at, 500, None, "Beta | Data Engineer | NYC | Onsite<p>Pay $150,000 - $170,000", None,
         None, False, at),
        (504, "comment", "d", at, 500, None, "just a question, no header", None, None, None, at),
        (505, "comment", "e", at, 500, None, "Gamma | ML | | Berlin", None, None, True, at),
        (506, "comment", "f", at, 501, None, "Reply | not | a | job", None, None, None, at),
    ], tables.HN_ITEMS)
    comments = thread.thread_comments(hits, items)
    assert [(r.kid_pos, r.item_id) for r in comments.orderBy("kid_pos").collect()] == [
        (0, 503), (1, 501), (3, 502), (4, 504), (5, 505)]
    live = thread.filter_live_comments(comments)
    assert sorted(r.item_id for r in live.collect()) == [501, 503, 504]
    plain = thread.comments_to_text(items.where(F.col("id").isin(501, 503, 504)))
    posts = {r.id: r for r in normalize_hn(plain).collect()}
    assert sorted(posts) == [501, 503]
    acme = posts[501]
    assert (acme.job_id, acme.company, acme.title, acme.location, acme.remote) == (
        "hn_501", "Acme", "Staff Engineer", "Remote (US), $180k-$220k", True)
    assert (acme.salary_min, acme.salary_max) == (180000, 220000)
    assert acme.description == "Acme | Staff Engineer | Remote (US) | $180k-$220k\nWe're building & shipping"
    beta = posts[503]
    assert (beta.location, beta.remote, beta.salary_min, beta.salary_max) == ("NYC, Onsite", False, 150000, 170000)
