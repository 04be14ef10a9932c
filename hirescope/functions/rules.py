"""Rule sets: skill taxonomy, role and seniority keywords, software-role
patterns and stop words.

Every rule set is plain data so callers can pass their own; the defaults
below are the values the job-market collector has always used, so stored
history stays comparable from run to run.
"""

from __future__ import annotations

# Skill taxonomy: category -> skills, in the order the categories were defined.
SKILL_TAXONOMY: dict[str, list[str]] = {
    "languages": [
        "python", "javascript", "typescript", "java", "go", "rust", "ruby",
        "c++", "c#", "swift", "kotlin", "scala", "php", "sql", "r",
    ],
    "frameworks": [
        "react", "next.js", "vue", "angular", "django", "flask", "fastapi",
        "spring", "rails", "express", "node.js", "svelte", "remix",
    ],
    "infra_and_cloud": [
        "aws", "gcp", "azure", "docker", "kubernetes", "terraform",
        "ansible", "jenkins", "github actions", "circleci", "datadog",
    ],
    "data_and_ml": [
        "pytorch", "tensorflow", "pandas", "spark", "airflow", "dbt",
        "snowflake", "bigquery", "redshift", "kafka", "redis", "postgresql",
        "mongodb", "elasticsearch", "llm", "rag", "langchain", "openai",
    ],
}

# Role categories, in priority order: a posting takes the first category
# with any keyword as a plain substring of its lower-cased text.
ROLE_KEYWORDS: dict[str, list[str]] = {
    "backend": ["backend", "server", "api", "microservice", "systems"],
    "frontend": ["frontend", "front-end", "ui", "ux", "web"],
    "fullstack": ["fullstack", "full-stack", "full stack"],
    "ml_ai": ["machine learning", "ml ", "ai ", "data scientist", "deep learning",
              "nlp", "computer vision", "llm"],
    "data_eng": ["data engineer", "analytics engineer", "etl", "data platform",
                 "data infrastructure"],
    "devops_sre": ["devops", "sre", "infrastructure", "platform engineer",
                   "reliability", "cloud engineer"],
    "mobile": ["ios", "android", "mobile", "react native", "flutter"],
}

# Seniority levels, in priority order, with their title keywords.
SENIORITY_KEYWORDS: dict[str, list[str]] = {
    "intern": ["intern", "internship"],
    "junior": ["junior", "jr.", "entry level", "new grad", "associate"],
    "mid": ["mid-level", "mid level", "intermediate"],
    "senior": ["senior", "sr.", "experienced"],
    "staff": ["staff", "principal", "distinguished"],
    "lead": ["lead", "tech lead", "team lead", "engineering manager"],
    "director": ["director", "vp", "head of"],
}

# Software-role title patterns (regular expressions, searched anywhere,
# case-insensitive). A board posting is kept when any of them matches.
SOFTWARE_TITLE_PATTERNS: list[str] = [
    r"\bengineer",
    r"\bdeveloper",
    r"\bsoftware\b",
    r"\bsre\b",
    r"\bdevops\b",
    r"\barchitect\b",
    r"\bdata scien",
    r"\bmachine learn",
    r"\b(?:ml|ai)\b",
    r"\bsecurity\b",
    r"\binfra(?:structure)?\b",
    r"\bplatform\b",
    r"\bfull[\s-]?stack\b",
    r"\bback[\s-]?end\b",
    r"\bfront[\s-]?end\b",
    r"\bios\b",
    r"\bandroid\b",
    r"\bmobile\b",
    r"\bqa\b",
    r"\bsdet\b",
    r"\btest(?:ing)?\b",
    r"\bdeep learn",
    r"\bnlp\b",
    r"\bcomputer vision\b",
    r"\bdata\b",
    r"\banalytics\b",
    r"\bcloud\b",
    r"\bnetwork\b",
    r"\bsystems?\b",
    r"\bembedded\b",
    r"\bfirmware\b",
    r"\brobotics\b",
    r"\bcto\b",
    r"\bvp.*eng",
    r"\bhead.*eng",
    r"\btechnical",
    r"\bcyber",
]

# Department patterns that also keep a lever posting.
SOFTWARE_DEPT_PATTERNS: list[str] = [
    r"\bengineering\b",
    r"\btechnology\b",
    r"\btech\b",
    r"\br&d\b",
    r"\bresearch\b",
    r"\bdata\b",
    r"\bsecurity\b",
    r"\binfra",
    r"\bplatform\b",
    r"\bproduct\b",
]

# The 179-word English stop list of the NLTK corpus, in its published order.
ENGLISH_STOP_WORDS: list[str] = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you",
    "you're", "you've", "you'll", "you'd", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "she's", "her", "hers",
    "herself", "it", "it's", "its", "itself", "they", "them", "their", "theirs",
    "themselves", "what", "which", "who", "whom", "this", "that", "that'll",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of",
    "at", "by", "for", "with", "about", "against", "between", "into", "through",
    "during", "before", "after", "above", "below", "to", "from", "up", "down",
    "in", "out", "on", "off", "over", "under", "again", "further", "then",
    "once", "here", "there", "when", "where", "why", "how", "all", "any",
    "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor",
    "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can",
    "will", "just", "don", "don't", "should", "should've", "now", "d", "ll",
    "m", "o", "re", "ve", "y", "ain", "aren", "aren't", "couldn", "couldn't",
    "didn", "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn", "hasn't",
    "haven", "haven't", "isn", "isn't", "ma", "mightn", "mightn't", "mustn",
    "mustn't", "needn", "needn't", "shan", "shan't", "shouldn", "shouldn't",
    "wasn", "wasn't", "weren", "weren't", "won", "won't", "wouldn", "wouldn't",
]

# Job-posting filler words dropped on top of the English list.
JOB_STOP_WORDS: list[str] = [
    "amp", "nbsp", "http", "https", "www", "com", "org",
    "apply", "click", "email", "send", "resume", "cover", "letter",
    "please", "position", "candidate", "applicant", "role",
    "company", "team", "join", "work", "working",
    "just", "like", "also", "would", "one", "get", "got",
    "even", "much", "thing", "really", "well",
]

# Site bases used to make relative links absolute and to build forum item links.
LISTING_SITE_BASE = "https://listings.example.org"
FORUM_ITEM_BASE = "https://forum.example.net/item?id="

# TF-IDF vocabulary settings: n-gram range 1-2, min df 2, max df 85 %, 300 terms.
TFIDF_MAX_FEATURES = 300
TFIDF_MIN_DF = 2
TFIDF_MAX_DF = 0.85

# Most frequent skills kept per category in the category view.
MAX_SKILLS_PER_CATEGORY = 50

# Annual-salary plausibility bounds, inclusive, in whole dollars.
SALARY_FLOOR = 10_000
SALARY_CEILING = 1_000_000

# Fixed order of sources inside one run.
SOURCE_RANK: dict[str, int] = {
    "yc_wats": 0, "greenhouse": 1, "ashby": 2, "hackernews": 3, "lever": 4,
}


def stop_words() -> list[str]:
    """The default stop list: English words plus job filler, without repeats."""
    return sorted(set(ENGLISH_STOP_WORDS) | set(JOB_STOP_WORDS))


def skill_rows(taxonomy: dict[str, list[str]] | None = None) -> list[tuple[str, str]]:
    """(skill, category) pairs of a taxonomy, lower-cased; a skill listed
    under two categories belongs to the later one."""
    taxonomy = SKILL_TAXONOMY if taxonomy is None else taxonomy
    seen: dict[str, str] = {}
    for category, skills in taxonomy.items():
        for skill in skills:
            seen[skill.lower()] = category
    return list(seen.items())
