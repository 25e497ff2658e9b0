"""Production settings shared by the standalone queries and the corpus pipeline."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from tremorlake.llm.mixing import MixtureLevel
from tremorlake.llm.near_dedup import SimHashSettings
from tremorlake.llm.url_filter import ALLOW, BLOCK, UrlRule, build_site_rules

SEED = 42

# Site-specific rules as (verdict, host, path prefix).
SITES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# Blocklist used when no site rule matches: gambling and pharmacy hosts, and non-text files.
SPAM_GLOBS = ("*casino**", "*-bets.**", "*-pills.**", "*/**.exe", "*/**.zip")
URL_RULES = (*build_site_rules(SITES), *(UrlRule(glob, BLOCK) for glob in SPAM_GLOBS))

MIN_LANGUAGE_SCORE = 0.5
TOXICITY_THRESHOLD = 0.7
MIN_DUPLICATE_WORDS = 35
NEAR_DEDUP_SETTINGS = SimHashSettings(shingle_words=4, max_distance=4)

EMBEDDING_SCALE = 64
QUERY_ID_STEP = 20
NUM_NEIGHBOURS = 20

# Sources for each curated domain. Unlisted sources default to the "web" domain.
DOMAIN_SOURCES = {
    "news": ("src10", "src11", "src12", "src13", "src14"),
    "books": ("src15", "src16", "src17"),
    "science": ("src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "news": 0.2, "books": 0.2, "science": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
OTHER_LANGUAGE_WEIGHT = 0.02
MIXTURE_SHARE = 0.8
MAX_EPOCHS = 2

NUM_SHARDS = 256


def source_domain() -> Column:
    """Map a document's `source` to its domain."""
    domain = lit("web")
    for name, sources in DOMAIN_SOURCES.items():
        domain = when(col("source").isin(*sources), name).otherwise(domain)
    return domain


def mixture_levels() -> list[MixtureLevel]:
    """Return the hierarchy: weighted domains, weighted languages, then equally weighted sources."""
    return [
        MixtureLevel(source_domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
