"""User-agent rules: browser family, operating system, device type and bot flag.

Each rule table is an ordered list of (label, tokens that must all occur); the
first matching rule wins.  They compile to one ``CASE WHEN`` of ``contains``
tests, so no Python runs per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Browser families, first match wins; tokens are case-sensitive.  Edge and Opera
# also say Chrome, and Chrome also says Safari, hence the order.
BROWSER_RULES = [
    ("Googlebot", ["Googlebot"]),
    ("Edge", ["Edg/"]),
    ("Opera", ["OPR/"]),
    ("Firefox", ["Firefox/"]),
    ("Chrome Mobile", ["Chrome/", "Mobile"]),
    ("Chrome", ["Chrome/"]),
    ("Mobile Safari", ["Safari/", "Mobile"]),
    ("Safari", ["Safari/"]),
]

# Operating systems, first match wins; any one token of a rule suffices.
OS_RULES = [
    ("Windows", ["Windows NT"]),
    ("Android", ["Android"]),
    ("iOS", ["iPhone", "iPad"]),
    ("macOS", ["Mac OS X"]),
    ("Linux", ["Linux"]),
]

# Device types by user-agent tokens (any one suffices), after the bot test.
TABLET_TOKENS = ["iPad", "tablet"]
MOBILE_TOKENS = ["Mobile", "iPhone", "Android"]
# Screens narrower than this many pixels count as mobile.
MOBILE_MAX_WIDTH = 800


def _all_of(text: Column, tokens: list[str]) -> Column:
    cond = F.lit(True)
    for token in tokens:
        cond = cond & text.contains(token)
    return cond


def _any_of(text: Column, tokens: list[str]) -> Column:
    cond = F.lit(False)
    for token in tokens:
        cond = cond | text.contains(token)
    return cond


def browser_family(user_agent: Column) -> Column:
    """Browser family of a user agent; ``Other`` when no rule matches, NULL for NULL."""
    expr = F.when(user_agent.isNull(), F.lit(None).cast("string"))
    for label, tokens in BROWSER_RULES:
        expr = expr.when(_all_of(user_agent, tokens), F.lit(label))
    return expr.otherwise(F.lit("Other"))


def is_bot(user_agent: Column) -> Column:
    """True when the user agent contains ``bot`` in any letter case."""
    return F.lower(user_agent).contains("bot")


def operating_system(user_agent: Column) -> Column:
    """Operating system of a user agent; ``Other`` when no rule matches, NULL for NULL."""
    expr = F.when(user_agent.isNull(), F.lit(None).cast("string"))
    for label, tokens in OS_RULES:
        expr = expr.when(_any_of(user_agent, tokens), F.lit(label))
    return expr.otherwise(F.lit("Other"))


def device_type(user_agent: Column, resolution: Column) -> Column:
    """bot, tablet, mobile or desktop from the user agent, then the screen width."""
    width = F.regexp_extract(resolution, r"^([0-9]+)x[0-9]+$", 1)
    narrow = (width != "") & (width.try_cast("long") < F.lit(MOBILE_MAX_WIDTH))
    return (F.when(user_agent.isNull(), F.lit(None).cast("string"))
            .when(is_bot(user_agent), F.lit("bot"))
            .when(_any_of(user_agent, TABLET_TOKENS), F.lit("tablet"))
            .when(_any_of(user_agent, MOBILE_TOKENS), F.lit("mobile"))
            .when(narrow, F.lit("mobile"))
            .otherwise(F.lit("desktop")))
