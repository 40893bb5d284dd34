"""Frozen configuration: site patterns, word lists, the skill taxonomy and the semantics switches.

The word lists and patterns are the job board's conventions; they are spelled out here as plain
text so that every operator builds its Column expressions from one place.
"""

from __future__ import annotations

from dataclasses import dataclass

# Tokens that pandas' CSV reader turns into a missing value by default (exact match).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# City (lower-cased) to the URL slug of the search-results page; other cities use themselves.
CITY_SLUGS = {
    "hyderabad": "hyderabad-secunderabad",
    "bengaluru": "bengaluru-bangalore",
    "mumbai": "mumbai",
}

# Normalised locations: (label, lower-case substrings), tested in this order; else "Other".
LOCATION_RULES = (
    ("Hyderabad", ("hyderabad",)),
    ("Bengaluru", ("bangalore", "bengaluru")),
    ("Chennai", ("chennai",)),
    ("Mumbai", ("mumbai",)),
)

# Salary markers of a detail-page line (substring, lower-cased).
SALARY_MARKERS = ("lacs", "lakhs", "lpa", "₹")

# Description lines containing one of these (lower-cased substring) are metadata, not body text.
DESCRIPTION_METADATA_PHRASES = (
    "about the company", "about us", "applicants:", "are preferred", "basic qualifications:",
    "beware of imposters", "careers", "company:", "department:", "doctorate:", "education",
    "employment type:", "experience", "home", "industry type:", "pg:", "posted:",
    "preferred qualifications:", "read more", "reviews", "role category:", "role:",
    "salary insights", "share", "skills highlighted", "skills required:", "skills:", "ug:",
)

# Description lines equal to one of these (lower-cased) are navigation.
DESCRIPTION_NAVIGATION_LINES = (
    "apply", "connect with us", "fraud alert", "home", "privacy policy", "read all",
    "security guidelines", "terms & conditions", "terms and conditions", "trust & safety",
)

# A description block containing one of these (lower-cased substring) is not a usable block.
DESCRIPTION_BLOCK_NOISE = (
    "about the company", "beware of imposters", "contact us", "fraud alert", "home",
    "privacy policy", "read more", "reviews", "salary insights", "security guidelines",
    "terms and conditions",
)

# Anchor texts after the key-skills label that are site links, not skills (lower-cased, exact).
SKILL_ANCHOR_NOISE = (
    "about us", "careers", "connect with us", "credits", "employee", "employer", "fraud alert",
    "grievances", "help center", "home", "hyderabad", "naukri", "notices", "privacy policy",
    "read more", "report issue", "reviews", "security guidelines", "sitemap", "summons",
    "terms and conditions", "trust & safety", "website",
)

# Skill tokens containing one of these (lower-cased substring) are footer junk.
SKILL_JUNK_PHRASES = (
    "terms & conditions", "terms and conditions", "employer home", "summons/notices",
    "notices", "website", "http", "https",
)

# Skill tokens rewritten to a canonical name (exact, lower-cased).
SKILL_ALIASES = {
    "data analyst": "data analysis",
    "data analytics": "data analysis",
    "analytics": "data analysis",
    "bi": "power bi",
}

# Skills whose presence marks a data role (lower-cased substring of any skill).
DATA_ROLE_TERMS = ("data analysis", "data analytics", "analytics", "data analyst")

# The skill taxonomy: (flag name, column name, keywords, exact). A flag is 1 when any cleaned skill
# contains a keyword; with exact=True the skill list must hold the keyword itself.
TAXONOMY = (
    ("SQL", "sql", ("sql",), False),
    ("Python", "python", ("python",), False),
    ("Excel", "excel", ("excel",), False),
    ("Power BI", "power_bi", ("power bi",), False),
    ("Tableau", "tableau", ("tableau",), False),
    ("Machine Learning", "machine_learning", ("machine learning",), False),
    ("Statistics", "statistics", ("statistics",), False),
    ("AWS", "aws", ("aws",), False),
    ("Azure", "azure", ("azure",), False),
    ("Data visualization", "data_visualization",
     ("data visualization", "visualization", "dashboard", "reporting"), False),
    ("Data Analysis", "data_analysis", ("data analysis",), True),
)

SKILL_NAMES = tuple(t[0] for t in TAXONOMY)
FLAG_COLUMNS = tuple(t[1] for t in TAXONOMY)
FLAG_OF = {t[0]: t[1] for t in TAXONOMY}

# Skill layers and the flags they add up: (score column, layer name, flag columns).
SCORES = (
    ("core_tools_score", "core", ("sql", "python", "excel")),
    ("bi_tools_score", "bi", ("power_bi", "tableau")),
    ("advanced_score", "advanced", ("machine_learning", "statistics")),
    ("cloud_score", "cloud", ("aws", "azure")),
)

# Regular expressions, in Java syntax. (?U) makes \d, \s and \b Unicode-aware, as the job board's
# own tooling is.
TITLE_NOISE = r"(?U)\d+\.\d+\s*\d+\s*Reviews|Reviews|Employees[^\n]*choice"
EXPERIENCE_RANGE = r"(?iU)\d+\s*-\s*\d+\s*years|\d+\+\s*years"
SALARY_AMOUNT = (
    r"(?iU)₹\s*[\d.,\-]+\s*(?:Lacs|Lakhs|LPA|P\.A\.)?|\d+\s*[-–]\s*\d+\s*(?:Lacs|Lakhs|LPA)"
)
META_COMPANY = r"Company\s*:\s*([^\n]+)"
META_LOCATION = (
    r"(?iU)\b(Hyderabad|Bengaluru|Bangalore|Chennai|Mumbai|Pune|Delhi|Gurgaon|Noida|Remote|Hybrid)\b"
)
META_SALARY = r"(?iU)₹\s*[\d.,]+\s*(Lacs|Lakhs|LPA)?|Not Disclosed"
META_POSTED = r"(?iU)Posted\s*:\s*([^\n|]+)"
META_APPLICANTS = r"(?iU)Applicants\s*:\s*(\d+\+?)"
# Minimum salary in lakhs: whole numbers only (the reference behaviour) and with decimals.
SALARY_LPA_WHOLE = r"(?U)(\d+)(?:\s*[-–]\s*\d+)?\s*(?:lacs?|lakhs?|lpa)"
SALARY_LPA_DECIMAL = r"(?U)(\d+(?:\.\d+)?)(?:\s*[-–]\s*\d+(?:\.\d+)?)?\s*(?:lacs?|lakhs?|lpa)"

# Search-result card containers and the description cut-off phrases.
CARD_CLASSES = ("cust-job-tuple", "srp-job-promotion")
DESCRIPTION_CUTOFF = r"(?i)key skills|preferred keyskills"


@dataclass(frozen=True)
class Semantics:
    """Switches for the three places where the reference's numbers differ from the intent.

    missing_experience: level of a posting with no parsable experience ("Unknown" or "Senior").
    decimal_salary: read "3.5-6 Lacs" as 3.5 (True) or, as the reference does, as 5 (False).
    undisclosed_salary_as_zero: count a missing salary as 0 in SQL means, as a text-typed
    warehouse column does.
    """

    missing_experience: str = "Unknown"
    decimal_salary: bool = True
    undisclosed_salary_as_zero: bool = False

    @staticmethod
    def reference() -> "Semantics":
        return Semantics(missing_experience="Senior", decimal_salary=False,
                         undisclosed_salary_as_zero=True)


DEFAULT = Semantics()
