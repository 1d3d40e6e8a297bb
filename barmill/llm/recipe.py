"""The current training mix: the source-to-domain mapping and the target weights for domains and languages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from barmill.llm.mixing import Level, Recipe

# Curated sources by domain. Unlisted or null sources are treated as web crawl data.
CURATED_SOURCES = {
    "news": ("src8", "src9", "src10", "src11", "src12"),
    "books": ("src13", "src14", "src15", "src16"),
    "science": ("src17", "src18", "src19"),
}

# The token budget is the corpus size. Sources have equal weight within a domain and language, so none can dominate.
RECIPE = Recipe(
    levels=(
        Level("domain", {"web": 0.45, "news": 0.2, "books": 0.2, "science": 0.15}),
        Level("lang", {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, others=0.02),
        Level("source"),
    ),
    max_epochs=3,
)


def with_domain(documents: DataFrame) -> DataFrame:
    """Add or replace the ``domain`` column, derived from each document's ``source``."""
    curated = [
        when(col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    ]
    return documents.withColumn("domain", coalesce(*curated, lit("web")))
