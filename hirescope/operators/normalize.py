"""Map each source's records to the common posting columns.

Board jobs (greenhouse, ashby, lever) come from VARIANT job elements,
listing cards from rendered pages, and forum comments from the hiring
thread. Every source yields the same posting columns so the run can union
them by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions import fields, salary, text
from hirescope.functions.rules import FORUM_ITEM_BASE, LISTING_SITE_BASE
from hirescope.sources.payloads import vget

POSTING_COLUMNS = ["job_id", "source", "company", "title", "description", "salary_min", "salary_max",
                   "currency", "location", "remote", "url", "collected_at"]


def _s(path: str) -> Column:
    return vget(F.col("job"), path)


# Per-source field expressions over a job element ``job`` (VARIANT) and its
# ``board_token``. ``_pay`` is a struct of salary_min and salary_max.
BOARD_FIELDS = ["job_id", "source", "company", "title", "description", "location", "department", "remote",
                "_pay", "url"]


def _greenhouse_fields() -> dict[str, Column]:
    metadata = F.transform(
        vget(F.col("job"), "$.metadata", "array<variant>"),
        lambda m: F.struct(vget(m, "$.name").alias("name"), vget(m, "$.value").alias("value")))
    location = F.coalesce(_s("$.location.name"), F.lit(""))
    return {
        "job_id": fields.job_id("gh_", F.col("board_token"), _s("$.id")),
        "source": F.lit("greenhouse"),
        "company": F.coalesce(_s("$.company_name"), F.col("board_token")),
        "title": _s("$.title"),
        "description": text.strip_html(_s("$.content")),
        "location": location,
        "department": F.lit(None).cast("string"),
        "remote": fields.mentions_remote(location),
        "_pay": salary.from_metadata(metadata),
        "url": F.coalesce(_s("$.absolute_url"), F.lit("")),
    }


def _ashby_fields() -> dict[str, Column]:
    html = F.coalesce(_s("$.descriptionHtml"), F.lit(""))
    plain = F.coalesce(_s("$.descriptionPlain"), F.lit(""))
    is_remote = F.coalesce(vget(F.col("job"), "$.isRemote", "boolean"), F.lit(False))
    location = fields.ashby_location(_s("$.location"), is_remote)
    return {
        "job_id": fields.job_id("ab_", F.col("board_token"), _s("$.id")),
        "source": F.lit("ashby"),
        "company": fields.company_from_board(F.col("board_token")),
        "title": _s("$.title"),
        "description": F.when(html != "", text.strip_html(html)).otherwise(plain),
        "location": location,
        "department": F.lit(None).cast("string"),
        "remote": is_remote | fields.mentions_remote(location),
        "_pay": salary.from_range(F.translate(plain, "\u00a0\u200b", "  ")),
        "url": F.coalesce(_s("$.jobUrl"), F.lit("")),
    }


def _lever_fields() -> dict[str, Column]:
    location = F.coalesce(_s("$.categories.location"), F.lit(""))
    workplace = F.lower(F.coalesce(_s("$.workplaceType"), F.lit("")))
    return {
        "job_id": fields.job_id("lv_", F.col("board_token"), _s("$.id")),
        "source": F.lit("lever"),
        "company": fields.company_from_board(F.col("board_token")),
        "title": _s("$.text"),
        "description": F.coalesce(_s("$.descriptionPlain"), F.lit("")),
        "location": location,
        "department": _s("$.categories.department"),
        "remote": (workplace == "remote") | fields.mentions_remote(location),
        "_pay": salary.from_amounts(_s("$.additionalPlain")),
        "url": F.coalesce(_s("$.hostedUrl"), F.lit("")),
    }


_BOARD_SOURCE_FIELDS = {"greenhouse": _greenhouse_fields, "ashby": _ashby_fields, "lever": _lever_fields}


def _normalized(jobs: DataFrame, exprs: dict[str, Column], carry: list[str], department: bool) -> DataFrame:
    out = ["job_id", "source", "company", "title", "description", "location"]
    out += ["department"] if department else []
    out += ["remote", "_pay.salary_min", "_pay.salary_max", "url"]
    cols = [c for c in BOARD_FIELDS if department or c != "department"]
    return jobs.select("payload_seq", "pos", *carry, *[exprs[c].alias(c) for c in cols]).select(
        "payload_seq", "pos", *carry, *out)


def normalize_greenhouse(jobs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Greenhouse job elements (``payload_seq, pos, board_token, job``) as postings."""
    return _normalized(jobs, _greenhouse_fields(), carry or [], department=False)


def normalize_ashby(jobs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Ashby job elements as postings; ``isRemote`` amends the location."""
    return _normalized(jobs, _ashby_fields(), carry or [], department=False)


def normalize_lever(jobs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Lever job elements as postings, keeping the department for the role filter."""
    return _normalized(jobs, _lever_fields(), carry or [], department=True)


def software_job() -> Column:
    """True for the board job elements that :func:`board_postings` keeps: software jobs with a title."""
    lever = F.col("source") == "lever"
    title = F.when(lever, _s("$.text")).otherwise(_s("$.title"))
    role = F.when(lever, fields.software_role(title, _s("$.categories.department"))).otherwise(fields.software_role(title))
    return title.isNotNull() & role


def board_postings(elements: DataFrame, software_only: bool = True) -> DataFrame:
    """All board job elements as postings, with a ``kept`` role-filter flag
    (title for greenhouse and ashby; title or department for lever).

    One projection picks each field's expression by ``source``, so the
    landed bodies are scanned, deduplicated and parsed once for all three
    sources, and each row evaluates only its own source's expressions.

    With ``software_only`` the result keeps only filtered jobs with a title,
    and adds ``currency`` and ``collected_at`` (the fetch time).
    """
    carry = ["fetched_at", "run_date"]
    per_source = {name: make() for name, make in _BOARD_SOURCE_FIELDS.items()}
    src = F.col("source")

    def pick(c: str) -> Column:
        out = None
        for name, exprs in per_source.items():
            out = F.when(src == name, exprs[c]) if out is None else out.when(src == name, exprs[c])
        return out

    postings = _normalized(elements, {c: pick(c) for c in BOARD_FIELDS}, carry, department=True)
    kept = F.when(F.col("source") == "lever", fields.software_role(F.col("title"), F.col("department"))) \
        .otherwise(fields.software_role(F.col("title")))
    postings = postings.withColumn("kept", kept)
    if not software_only:
        return postings
    return (postings.where(F.col("kept") & F.col("title").isNotNull())
            .withColumn("currency", salary.currency(F.col("salary_min")))
            .withColumn("collected_at", F.col("fetched_at")))


def yc_postings(cards: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Enriched listing cards (``page_seq, card_pos, title, url, company,
    location, salary, description, fetched_at``) as postings."""
    company = fields.company_without_batch(F.col("company"))
    batch = fields.batch_tag(F.col("company"))
    pay = salary.from_label(F.col("salary"))
    return cards.select(
        "page_seq", "card_pos", *(carry or []),
        fields.job_id("yc_", company, F.col("title"), F.col("url")).alias("job_id"),
        F.lit("yc_wats").alias("source"),
        company.alias("company"),
        F.col("title"),
        F.col("description"),
        pay["salary_min"].alias("salary_min"), pay["salary_max"].alias("salary_max"),
        salary.currency(pay["salary_min"]).alias("currency"),
        F.col("location"),
        fields.mentions_remote(F.col("location")).alias("remote"),
        fields.absolutize(F.col("url"), LISTING_SITE_BASE).alias("url"),
        F.when(batch != "", batch).alias("yc_batch"),
        F.col("fetched_at").alias("collected_at"),
    )


def normalize_hn(comments: DataFrame, plain_col: str = "plain", id_col: str = "id") -> DataFrame:
    """Comments whose first line is a ``company | title | ...`` header, as
    posting fields. ``plain`` is the comment's decoded text."""
    header = F.substring_index(F.col(plain_col), "\n", 1)
    parts = F.transform(F.split(header, r"\|"), text.strip_ws)
    pay = salary.first_range(F.concat(F.col("_parts"), F.array(F.col(plain_col))), allow_slash=True)
    location = F.array_join(F.slice(F.col("_parts"), 3, F.greatest(F.size(F.col("_parts")) - 2, F.lit(0))), ", ")
    return (comments.withColumn("_parts", parts)
            .where((F.col(plain_col) != "") & (F.size(F.col("_parts")) >= 2))
            .withColumn("_pay", pay)
            .withColumn("location", location)
            .withColumn("job_id", F.concat(F.lit("hn_"), F.col(id_col).cast("string")))
            .withColumn("source", F.lit("hackernews"))
            .withColumn("company", F.get(F.col("_parts"), 0))
            .withColumn("title", F.get(F.col("_parts"), 1))
            .withColumn("remote", fields.mentions_remote(F.col("location")))
            .withColumn("salary_min", F.col("_pay.salary_min"))
            .withColumn("salary_max", F.col("_pay.salary_max"))
            .withColumn("currency", salary.currency(F.col("salary_min")))
            .withColumn("url", F.concat(F.lit(FORUM_ITEM_BASE), F.col(id_col).cast("string")))
            .withColumn("description", F.col(plain_col))
            .drop("_parts", "_pay"))
