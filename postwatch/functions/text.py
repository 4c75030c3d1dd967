"""Text column functions shared by tagging, counting and the classifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site name of a link: the text after the first http(s):// up to the next
# '/', less one leading 'www.'.  Case, port and a query not preceded by '/'
# are kept; an upper-case scheme does not match.
DOMAIN_PATTERN = r"https?://(?:www\.)?([^/]+)"

# A web or ftp link, as the classifier's preprocessing blanks it out:
# scheme, a host with at least one dot, then an optional path that does not
# end in '.', ',' or ':'.  Letters and digits are Unicode ones.
URL_PATTERN = (r"(?:https?|ftp)://[\p{L}\p{N}_-]+(?:\.[\p{L}\p{N}_-]+)+"
               r"(?:[\p{L}\p{N}_.,@?^=%&:/+#-]*[\p{L}\p{N}_@?^=%&/+#-])?")

# ASCII punctuation the preprocessing blanks out: every mark from '!' to '~'
# that is not a letter or digit, except the backslash, which survives.
PUNCT_PATTERN = r"[\x21-\x2f\x3a-\x40\x5b\x5d-\x60\x7b-\x7e]"

# A token: two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# A capitalised name: a capital then small letters, words joined by single
# spaces ("Orla Penn").
NAME_PATTERN = r"\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)*"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compose_line(title="title", text="text") -> Column:
    """Title and body joined by one space; a null part counts as ''.

    An empty body leaves a trailing space.  Nothing is trimmed or cut.
    """
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "),
                    F.coalesce(_col(text), F.lit("")))


def extract_domain(url="url") -> Column:
    """Site name of a link, or null when the link is null, empty or has none."""
    return F.nullif(F.regexp_extract(_col(url), DOMAIN_PATTERN, 1), F.lit(""))


def clean_text(text="text") -> Column:
    """Blank out each link, then each ASCII punctuation mark but backslash.

    Case and spacing are otherwise kept, so hashtag and handle words survive
    without their '#' or '@'.
    """
    no_links = F.regexp_replace(_col(text), URL_PATTERN, " ")
    return F.regexp_replace(no_links, PUNCT_PATTERN, " ")


def tokens(text="text") -> Column:
    """Lower-cased runs of two or more letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def clean_tokens(text="text") -> Column:
    """Tokens of the cleaned text, as the classifier sees them."""
    return tokens(clean_text(text))


def count_literal(text, literal) -> Column:
    """Non-overlapping, case-sensitive count of ``literal`` in ``text``.

    Scanning left to right and removing each hit is exactly what ``replace``
    does, so the count is the length lost divided by the literal's length.
    Null text counts 0; an empty literal counts 0.
    """
    t = F.coalesce(_col(text), F.lit(""))
    lit = _col(literal) if not isinstance(literal, str) else F.lit(literal)
    lost = F.length(t) - F.length(F.replace(t, lit, F.lit("")))
    return F.when(F.length(lit) > 0, (lost / F.length(lit)).cast("long")).otherwise(F.lit(0).cast("long"))


def capitalised_names(text="line") -> Column:
    """Capitalised, possibly multi-word names in text order, lower-cased."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(NAME_PATTERN), 0),
                       lambda s: F.lower(s))


def contains_word(text: Column, term: Column) -> Column:
    """``term`` occurs in ``text`` with no letter, digit or underscore beside it.

    The term is quoted for the regex engine, so it matches literally.
    """
    quoted = F.concat(F.lit("\\Q"), F.replace(term, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    pattern = F.concat(F.lit("(?<![\\p{L}\\p{N}_])"), quoted, F.lit("(?![\\p{L}\\p{N}_])"))
    return F.regexp_like(text, pattern)


def utc_day(ts="ts") -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
