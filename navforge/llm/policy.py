"""Production settings for the corpus jobs. The operators receive them as arguments."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from navforge.llm.url_rules import ALLOW, BLOCK, ManualRule

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
MIN_QUALITY = 0.3

LISTED_URL_RULES = (
    ManualRule(BLOCK, "net"),
    ManualRule(ALLOW, "example.net", "/en/"),
    ManualRule(BLOCK, "example.com", "/de/"),
    ManualRule(ALLOW, "org", "/fr/"),
)

# Hostname tokens that label a page as unwanted regardless of its content.
BLOCKED_TOPICS = ("ads", "adult", "bets", "casino", "pills", "poker", "porn", "spam")

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_SECRET_CONF = "spark.navforge.surrogate.secret"
DEMO_SECRET = "public trial key"


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's surrogate key, falling back to a public key that is only suitable for demos."""
    return spark.conf.get(SURROGATE_SECRET_CONF, DEMO_SECRET)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the quality model."""
    return F.crc32(doc_id.cast("string")) % 5 == 0
