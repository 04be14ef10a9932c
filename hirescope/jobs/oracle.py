"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``sql/<query>.sql`` file, and each constant below, computes the same
result as the query of that name with default parameters, over the input
tables registered as views under their names. The tests compare the two.

The constants that depend on rule sets (skill taxonomy, role and seniority
keywords, stop words) are generated from ``hirescope.functions.rules`` so
that the SQL and the Spark code read the same rules. DuckDB's regular
expressions are RE2, whose ``\\s``, ``\\w`` and ``\\b`` are ASCII-only; the
classes below spell out the Unicode meaning the Spark code uses.
"""

from __future__ import annotations

import re
from pathlib import Path

from hirescope.functions import rules

SQL_DIR = Path(__file__).with_name("sql")

# Unicode white space and word characters as RE2 character-class bodies.
_WS = r"\s\p{Z}\x{0B}\x{85}"
_WORD = r"\pL\pM\p{Nd}\p{Pc}"


def _str(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _first_label_case(text: str, keywords: dict[str, list[str]]) -> str:
    arms = []
    for label, words in keywords.items():
        cond = " OR ".join(f"contains({text}, {_str(w)})" for w in words)
        arms.append(f"WHEN {cond} THEN {_str(label)}")
    return "CASE " + " ".join(arms) + " END"


_ROLE_TEXT = "lower(coalesce(title, '') || ' ' || coalesce(cleaned_description, ''))"
ROLE_CASE = _first_label_case(_ROLE_TEXT, rules.ROLE_KEYWORDS)
SENIORITY_CASE = _first_label_case("lower(coalesce(title, ''))", rules.SENIORITY_KEYWORDS)
MID = ("CASE WHEN salary_min IS NOT NULL AND salary_max IS NOT NULL AND salary_min <> 0 AND salary_max <> 0 "
       "THEN (CAST(salary_min AS DOUBLE) + CAST(salary_max AS DOUBLE)) / 2.0 END")


def _skill_regex(skill: str) -> str:
    """RE2 pattern with the word-boundary meaning of ``\\b`` under Unicode rules."""
    body = "".join(ch if ch.isalnum() or ch == " " else "\\" + ch for ch in skill)
    if " " in skill:
        return body
    word = f"[{_WORD}]"
    left = f"(^|[^{_WORD}])" if re.match(r"\w", skill[0]) else word
    right = f"([^{_WORD}]|$)" if re.match(r"\w", skill[-1]) else word
    return left + body + right


SKILLS_CTE = "skills(skill, category, pattern) AS (VALUES " + ", ".join(
    f"({_str(s)}, {_str(c)}, {_str(_skill_regex(s))})" for s, c in rules.skill_rows()) + ")"


def _skill_hits(text: str) -> str:
    """List of ``{skill, category}`` structs found in ``text``, one constant pattern per skill."""
    arms = ", ".join(
        f"CASE WHEN regexp_matches({text}, {_str(_skill_regex(s))}) "
        f"THEN struct_pack(skill := {_str(s)}, category := {_str(c)}) END"
        for s, c in rules.skill_rows())
    return f"list_filter([{arms}], lambda x: x IS NOT NULL)"


STOP_LIST = "[" + ", ".join(_str(w) for w in rules.stop_words()) + "]"


def _scrub(col: str) -> str:
    t = f"lower(coalesce({col}, ''))"
    t = f"regexp_replace({t}, '<[^>]+>', ' ', 'g')"
    t = f"regexp_replace({t}, 'https?://[^{_WS}]+', '', 'g')"
    t = f"regexp_replace({t}, 'www\\.[^{_WS}]+', '', 'g')"
    t = f"regexp_replace({t}, '\\[([^\\]]*)\\]\\([^)]*\\)', '\\1', 'g')"
    t = f"regexp_replace({t}, '[^a-zA-Z0-9+#.{_WS}]', '', 'g')"
    t = f"regexp_replace({t}, '[{_WS}]+', ' ', 'g')"
    return f"trim({t})"


def _tokens(scrubbed: str) -> str:
    pieces = f"list_transform(string_split({scrubbed}, ' '), lambda x: regexp_replace(x, '\\.+$', ''))"
    return f"list_filter({pieces}, lambda x: length(x) > 1 AND NOT list_contains({STOP_LIST}, x))"


SCRUB_TEXT = f"SELECT DISTINCT job_id, collected_at, {_scrub('description')} AS text FROM posting_history"

TOKENIZE_CORPUS = (f"SELECT DISTINCT job_id, collected_at, {_tokens(_scrub('description'))} AS tokens "
                   "FROM posting_history")

CLEAN_DESCRIPTIONS = (f"SELECT DISTINCT job_id, collected_at, "
                      f"array_to_string({_tokens(_scrub('description'))}, ' ') AS cleaned_description "
                      "FROM posting_history")

MATCH_SKILLS = f"""
WITH posts AS (SELECT DISTINCT job_id, collected_at, lower(coalesce(cleaned_description, '')) AS t FROM posting_history),
     hits AS (SELECT job_id, collected_at, unnest({_skill_hits('t')}) AS m FROM posts)
SELECT job_id, collected_at, m.skill AS skill, m.category AS category FROM hits
"""

CLASSIFY_ROLES = f"SELECT DISTINCT job_id, collected_at, {ROLE_CASE} AS role FROM posting_history"

SENIORITY_LEVELS = f"SELECT DISTINCT job_id, collected_at, {SENIORITY_CASE} AS level FROM posting_history"

SKILL_SALARY_BY_DAY = f"""
WITH posts AS (SELECT CAST(collected_at AS DATE) AS day, lower(coalesce(cleaned_description, '')) AS t, {MID} AS mid
               FROM posting_history),
     totals AS (SELECT day, count(*) AS num_jobs FROM posts GROUP BY day),
     hits AS (SELECT day, mid, unnest({_skill_hits('t')}) AS m FROM posts)
SELECT h.day, h.m.skill AS skill, count(*) AS frequency, avg(h.mid) AS avg_salary, any_value(t.num_jobs) AS num_jobs
FROM hits h JOIN totals t ON t.day = h.day
GROUP BY h.day, h.m.skill
"""

_ROLE_BASE = f"""
     base AS (SELECT CAST(collected_at AS DATE) AS day, coalesce(source, 'unknown') AS source, job_id, collected_at,
                     remote, {MID} AS mid, {ROLE_CASE} AS role
              FROM posting_history),
     role_counts AS (SELECT day, source, role, count(*) AS n, min(struct_pack(t := collected_at, j := job_id)) AS f
                     FROM base WHERE role IS NOT NULL GROUP BY day, source, role),
     tops AS (SELECT day, source,
                     array_to_string(list_slice(list(role ORDER BY n DESC, f, role), 1, 5), ', ') AS top_skills
              FROM role_counts GROUP BY day, source)"""

SALARY_BY_ROLE = f"""
WITH posts AS (SELECT CAST(collected_at AS DATE) AS day, {ROLE_CASE} AS role, {MID} AS mid FROM posting_history)
SELECT day, role, count(*) AS total_jobs, count(mid) AS salaried, avg(mid) AS avg_salary, median(mid) AS median_salary
FROM posts WHERE role IS NOT NULL GROUP BY day, role
"""

ROLE_COUNTS = f"""
WITH {_ROLE_BASE}
SELECT day, source, role, n, f.t AS first_seen FROM role_counts
"""

TOP_ROLES = f"""
WITH {_ROLE_BASE},
     present AS (SELECT DISTINCT day, source FROM base)
SELECT p.day, p.source, t.top_skills FROM present p LEFT JOIN tops t ON t.day = p.day AND t.source = p.source
"""

MARKET_METRICS_BY_DAY = f"""
WITH {_ROLE_BASE},
     stats AS (SELECT day, source, count(*) AS total_jobs, avg(mid) AS avg_salary, median(mid) AS median_salary,
                      round_even(100.0 * count(*) FILTER (WHERE remote) / count(*), 1) AS remote_pct
               FROM base GROUP BY day, source)
SELECT s.day, s.source, 'all' AS role_category, s.total_jobs, s.avg_salary, s.median_salary, s.remote_pct, t.top_skills
FROM stats s LEFT JOIN tops t ON t.day = s.day AND t.source = s.source
"""

METRICS_BY_ROLE_WEEK = f"""
WITH base AS (SELECT CAST(date_trunc('week', collected_at) AS DATE) AS week,
                     coalesce({ROLE_CASE}, 'unclassified') AS role, {MID} AS mid, remote
              FROM posting_history)
SELECT week, role, count(*) AS total_jobs, avg(mid) AS avg_salary,
       100.0 * count(*) FILTER (WHERE remote) / count(*) AS remote_pct
FROM base
GROUP BY ROLLUP (week, role)
"""


def _tfidf_ctes(day_filter: str) -> str:
    """Per-day TF-IDF: vocabulary (min df 2, max df 85 %, top 300 by count) and
    corpus-mean L2-normalised scores, over the documents passing ``day_filter``."""
    token = f"[{_WORD}]{{2,}}"
    return f"""
     docs AS (SELECT CAST(collected_at AS DATE) AS day, row_number() OVER () AS doc,
                     regexp_extract_all(lower(cleaned_description), '{token}') AS tok
              FROM posting_history
              WHERE cleaned_description IS NOT NULL AND trim(cleaned_description) <> '' AND {day_filter}),
     ndocs AS (SELECT day, count(*) AS n FROM docs GROUP BY day),
     terms AS (SELECT day, doc,
                      unnest(list_concat(tok, list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1])))
                          AS term
               FROM docs),
     tf AS (SELECT day, doc, term, count(*) AS c FROM terms GROUP BY day, doc, term),
     stats AS (SELECT day, term, count(*) AS df, sum(c) AS total_tf FROM tf GROUP BY day, term),
     vocab AS (SELECT s.day, s.term, s.df, s.total_tf, n.n FROM stats s JOIN ndocs n ON n.day = s.day
               WHERE s.df >= 2 AND s.df <= 0.85 * n.n
               QUALIFY row_number() OVER (PARTITION BY s.day ORDER BY s.total_tf DESC, s.term) <= 300),
     weights AS (SELECT tf.day, tf.doc, tf.term, tf.c * (ln((1 + v.n) / (1 + v.df)) + 1) AS w
                 FROM tf JOIN vocab v ON v.day = tf.day AND v.term = tf.term),
     norms AS (SELECT day, doc, sqrt(sum(w * w)) AS norm FROM weights GROUP BY day, doc),
     scores AS (SELECT w.day, w.term, sum(w.w / n.norm) / any_value(v.n) AS tfidf_score, any_value(v.df) AS df
                FROM weights w JOIN norms n ON n.day = w.day AND n.doc = w.doc
                JOIN vocab v ON v.day = w.day AND v.term = w.term
                GROUP BY w.day, w.term)"""


_LATEST_DAY = "CAST(collected_at AS DATE) = (SELECT max(CAST(collected_at AS DATE)) FROM posting_history)"

TERM_VOCABULARY = f"WITH {_tfidf_ctes(_LATEST_DAY)}\nSELECT term, df, total_tf FROM vocab"

MEAN_TFIDF = f"WITH {_tfidf_ctes(_LATEST_DAY)}\nSELECT term, tfidf_score FROM scores"

EMERGING_TERMS = f"""
WITH {SKILLS_CTE}, {_tfidf_ctes(_LATEST_DAY)},
     ranked AS (SELECT CAST(row_number() OVER (ORDER BY round(tfidf_score, 9) DESC, term) AS INTEGER) AS rank, term, tfidf_score, df
                FROM scores WHERE term NOT IN (SELECT skill FROM skills))
SELECT rank, term, tfidf_score, df FROM ranked WHERE rank <= 50
"""

SKILL_TRENDS_BY_DAY = f"""
WITH {_tfidf_ctes("true")},
     posts AS (SELECT CAST(collected_at AS DATE) AS day, lower(coalesce(cleaned_description, '')) AS t, {MID} AS mid
               FROM posting_history),
     totals AS (SELECT day, count(*) AS num_jobs FROM posts GROUP BY day),
     hits AS (SELECT day, mid, unnest({_skill_hits('t')}) AS m FROM posts),
     found AS (SELECT day, m.skill AS skill, any_value(m.category) AS category, count(*) AS frequency,
                      avg(mid) AS avg_salary
               FROM hits GROUP BY day, m.skill)
SELECT f.day, f.skill, f.category, f.frequency, coalesce(sc.tfidf_score, 0.0) AS tfidf_score, f.avg_salary,
       t.num_jobs
FROM found f JOIN totals t ON t.day = f.day
LEFT JOIN scores sc ON sc.day = f.day AND sc.term = f.skill
"""

GENERATED = {
    "scrub_text": SCRUB_TEXT,
    "tokenize_corpus": TOKENIZE_CORPUS,
    "clean_descriptions": CLEAN_DESCRIPTIONS,
    "match_skills": MATCH_SKILLS,
    "classify_roles": CLASSIFY_ROLES,
    "seniority_levels": SENIORITY_LEVELS,
    "skill_salary_by_day": SKILL_SALARY_BY_DAY,
    "role_counts": ROLE_COUNTS,
    "salary_by_role": SALARY_BY_ROLE,
    "top_roles": TOP_ROLES,
    "market_metrics_by_day": MARKET_METRICS_BY_DAY,
    "metrics_by_role_week": METRICS_BY_ROLE_WEEK,
    "term_vocabulary": TERM_VOCABULARY,
    "mean_tfidf": MEAN_TFIDF,
    "emerging_terms": EMERGING_TERMS,
    "skill_trends_by_day": SKILL_TRENDS_BY_DAY,
}


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the input tables registered as views."""
    out = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    out.update(GENERATED)
    return out
