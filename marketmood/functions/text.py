"""Text cleaning and label expressions, all JVM-side regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A markup tag: '<', one or more characters other than '>', then '>'.
TAG_PATTERN = r"<[^>]+>"
# A run of white space, Unicode included; Python's str.isspace also counts the
# four information separators U+001C to U+001F, so they are listed explicitly.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"
# One left-to-right pass over three alternatives, first match wins: a mention,
# a character outside ASCII letters, digits, space and tab, and a URL.
# A URL's scheme is a run of letters, digits or underscores, Unicode included.
POST_NOISE_PATTERN = r"(?U)(@[A-Za-z0-9]+)|([^0-9A-Za-z \t])|([\p{L}\p{N}_]+://\S+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c) -> Column:
    """Replace every run of white space by one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def clean_markup(c) -> Column:
    """Delete tags, collapse white space and trim.

    Words on both sides of a tag fuse ('a<br>b' gives 'ab'); entities are not
    decoded and script bodies are kept, so this is a cheap display cleaner,
    not an HTML parser.
    """
    return collapse_whitespace(F.regexp_replace(_col(c), TAG_PATTERN, ""))


def clean_post(c) -> Column:
    """Blank mentions, links and non-ASCII-alphanumeric characters of a post.

    '@bob_x loves $RTX! https://t.co/a1 #win' gives 'x loves RTX win'.
    """
    blanked = F.regexp_replace(_col(c), POST_NOISE_PATTERN, " ")
    return F.trim(F.regexp_replace(blanked, r"[ \t]+", " "))


def label_to_score(c) -> Column:
    """Exactly 'positive' is 1, exactly 'negative' is -1, anything else 0."""
    c = _col(c)
    return (F.when(c == "positive", 1).when(c == "negative", -1).otherwise(0)).cast("int")


SIGN_LABELS = ("negative", "neutral", "positive")


def polarity_to_label(c) -> Column:
    """Label a polarity by its sign with no neutral band; NULL (and NaN) give NULL.

    The polarity is referenced once, so when a filter on the label is pushed
    below the projection that scores the text, it carries one copy of the
    score, not one per comparison.
    """
    sign = (F.signum(_col(c)) + 2).try_cast("int")
    return F.try_element_at(F.array(*[F.lit(s) for s in SIGN_LABELS]), sign)


# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. NaN and infinities are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_score(c) -> Column:
    """Text to double when, trimmed of white space, it reads as a decimal number."""
    trimmed = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.cast("double"))
