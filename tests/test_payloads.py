"""Landed responses: the good/bad split, job elements, postings and search hits.

Every body below is made up for the test, including the broken ones.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from hirescope.plans.sources import ingest_board_postings
from hirescope.sources import payloads as landed
from hirescope.sources import tables

DAY = dt.date(2026, 2, 1)
AT = dt.datetime(2026, 2, 1, 6, 0, tzinfo=dt.timezone.utc)

GREENHOUSE = {"jobs": [
    {"id": 101, "title": "Senior Software Engineer", "company_name": None,
     "content": "&lt;p&gt;Build&nbsp;<b>APIs</b>", "location": {"name": "Remote - US"},
     "metadata": [{"name": "Team", "value": "Core"}, {"name": "Salary Range", "value": "$140,000 - $180,000"}],
     "absolute_url": "https://boards.example.com/acme/101"},
    7,
    {"id": 102, "title": None},
    {"id": 103, "title": "Account Executive", "company_name": "Acme Inc", "location": {"name": "NYC"},
     "metadata": [{"name": "Pay", "value": {"min": 90000}}]},
]}
LEVER = [
    {"id": "a-1", "text": "Sales Associate", "categories": {"department": "Engineering", "location": "Berlin"},
     "workplaceType": "REMOTE", "descriptionPlain": "x", "additionalPlain": "Base $150K or $120,000 - $135,000",
     "hostedUrl": "https://jobs.example.com/a-1"},
]
SEARCH = {"results": [{"hits": [{"url": "/jobs/1", "salary_min": 150000, "jobs": [{"jobUrl": "/jobs/2", "salaryMin": 0}]},
                                {"url": "", "salaryMin": 90000, "salaryMax": 120000}]}]}


def rows():
    def row(seq, source, board, url, status, body):
        return (seq, source, board, url, status, body, AT, DAY)
    return [
        row(1, "greenhouse", "acme", "https://api.example.com/gh/acme", 200, json.dumps(GREENHOUSE)),
        row(1, "greenhouse", "acme", "https://api.example.com/gh/acme", 200, json.dumps(GREENHOUSE)),
        row(2, "ashby", "dbt-labs", "https://api.example.com/ab/dbt-labs", 200, '{"jobs": []}'),
        row(3, "lever", "open-co", "https://api.example.com/lv/open-co", 200, json.dumps(LEVER)),
        row(4, "lever", "gone-co", "https://api.example.com/lv/gone-co", 200, '{"ok": false, "error": "Not found"}'),
        row(5, "greenhouse", "trunc", "https://api.example.com/gh/trunc", 200, '{"jobs": [{"id": 1, "title": "Eng'),
        row(6, "ashby", "down", "https://api.example.com/ab/down", 503, "<html>Service Unavailable</html>"),
        row(7, "ashby", "blank", "https://api.example.com/ab/blank", 200, "  \n"),
        row(8, "greenhouse", "nojobs", "https://api.example.com/gh/nojobs", 200, '{"meta": {}}'),
        row(9, "yc_wats", "engineering", "https://x.algolia.net/1/indexes/q", 200, json.dumps(SEARCH)),
        row(10, "yc_wats", "engineering", "https://x.algolia.net/1/indexes/q", 200, '{"message": "bad"}'),
        row(11, "yc_wats", "engineering", "https://listings.example.org/api/other", 200, "not json"),
        row(4, "lever", "gone-co", "https://api.example.com/lv/gone-co", 200, '{"ok": false, "error": "Not found"}'),
    ]


def frame(spark):
    return spark.createDataFrame(rows(), tables.PAYLOADS)


def test_quarantine_reasons_and_disjoint_cover(spark):
    df = frame(spark)
    classified = {r.payload_seq: r.reason for r in landed.classify_payloads(df).collect()}
    assert classified == {1: None, 2: None, 3: None, 4: "wrong_shape", 5: "unparsable", 6: "http_status",
                          7: "empty_body", 8: "wrong_shape", 9: None, 10: "wrong_shape"}
    quarantined = landed.quarantine_failed_payloads(df).collect()
    assert sorted(r.payload_seq for r in quarantined) == [4, 5, 6, 7, 8, 10]


def test_job_elements_keep_positions_and_non_objects(spark):
    got = {(r.payload_seq, r.pos): r.job for r in landed.ingest_board_payloads(frame(spark)).collect()}
    assert sorted(got) == [(1, 0), (1, 1), (1, 2), (1, 3), (3, 0)]
    assert got[(1, 1)] == "7"
    assert json.loads(got[(1, 0)])["id"] == 101


def test_board_postings(spark):
    got = {(r.payload_seq, r.pos): r for r in ingest_board_postings(frame(spark)).collect()}
    # the null title is dropped, the sales title is not a software role, but the
    # lever department keeps its posting
    assert sorted(got) == [(1, 0), (3, 0)]
    gh = got[(1, 0)]
    assert gh.job_id == "gh_" + hashlib.md5(b"acme-101").hexdigest()[:12]
    assert (gh.company, gh.location, gh.remote) == ("acme", "Remote - US", True)
    assert (gh.salary_min, gh.salary_max, gh.currency) == (140000, 180000, "USD")
    assert gh.description == "p Build APIs"
    lv = got[(3, 0)]
    assert lv.job_id == "lv_" + hashlib.md5(b"open-co-a-1").hexdigest()[:12]
    assert (lv.company, lv.remote, lv.salary_min, lv.salary_max) == ("Open Co", True, 120000, 135000)
    assert lv.collected_at is not None


def test_search_hits_nested_jobs_first_and_lookup(spark):
    hits = landed.flatten_search_hits(frame(spark))
    got = [(r.payload_seq, r.hit_pos, r.url, r.salary_min, r.salary_max) for r in hits.orderBy("hit_pos").collect()]
    assert got == [(9, 0, "/jobs/2", None, None), (9, 1, "/jobs/1", 150000, None), (9, 2, None, 90000, 120000)]
    lookup = {r.url: r.salary for r in landed.salary_lookup(hits).collect()}
    assert lookup == {"/jobs/1": "$150000 - $150000", "https://listings.example.org/jobs/1": "$150000 - $150000"}


def test_stored_copies_and_odd_rows_count_once(spark):
    """Copies differ only by mistake, and a lost ``payload_seq`` is one too: even then jobs of two responses never mix."""
    at = lambda seq, board, *ids: (seq, "greenhouse", board, "u", 200, json.dumps({"jobs": [
        {"id": i, "title": "Software Engineer" if i % 2 else "Cook"} for i in ids]}), AT, DAY)
    empty = (4, "greenhouse", "none", "u", 200, None, AT, DAY)
    df = spark.createDataFrame([at(1, "a", 1, 2, 3), at(1, "a", 1, 2, 3), at(2, "b", 5), at(2, "c", 6, 7, 8), at(None, "d", 9, 10),
                                at(None, "e", 12, 11), at(3, "f"), empty], tables.PAYLOADS)
    jobs = {(r.payload_seq, r.pos): (r.board_token, json.loads(r.job)["id"]) for r in landed.ingest_board_payloads(df).collect()}
    assert {k: v for k, v in jobs.items() if k[0]} == {
        (1, 0): ("a", 1), (1, 1): ("a", 2), (1, 2): ("a", 3), (2, 0): ("c", 6), (2, 1): ("c", 7), (2, 2): ("c", 8)}
    assert [jobs[None, 0], jobs[None, 1]] in ([("d", 9), ("d", 10)], [("e", 12), ("e", 11)]) and len(jobs) == 8
    postings = sorted((r.payload_seq, r.pos, r.company) for r in ingest_board_postings(df).collect() if r.payload_seq)
    assert postings == [(1, 0, "a"), (1, 2, "a"), (2, 1, "c")]


def test_responses_are_shuffled_once(spark, capsys):
    """The jobs of a response go through one shuffle, by response and position, and its whole body through none."""
    ingest_board_postings(frame(spark)).explain()
    plan = capsys.readouterr().out
    exchange = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchange) == 1 and "hashpartitioning(payload_seq" in exchange[0] and "pos#" in exchange[0]
    # What holds for a whole response is not worked out again for each of its jobs.
    explode = next(i for i, line in enumerate(plan.splitlines()) if "Generate posexplode" in line)
    assert [i > explode for i, line in enumerate(plan.splitlines()) if "xxhash64" in line] == [True]
