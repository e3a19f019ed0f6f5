"""Text patterns that turn short posts into ratings, and text measures.

The patterns define which texts count as ratings, so they are kept exactly:
case-sensitive, lazy groups, leftmost match anywhere in the text, one digit
of stars with no range check (``0`` passes; ``3.5`` and ``10`` do not).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Song ratings from a music player: song, artist, stars. Requires plural
# "stars" and some text between it and the tag.
SONG_PATTERN = r"rated (.+?) by (.+?) (\d) stars .*? #iTunes"
# The player tag; a cheap substring test run before the pattern.
SONG_TAG = "#iTunes"

# Film reviews: title and stars ("1 star" and "5 stars" both match).
REVIEW_PATTERN = r"My review for '(.+?)' on Rotten Tomatoes: (\d) star"

# Venue check-ins: the venue, then an opening parenthesis and the city
# anywhere after it. ``{city}`` is replaced by the regex-escaped city name.
CHECKIN_PATTERN_TEMPLATE = r"I'm at (.+?) \(.*? {city}"
DEFAULT_CITY = "New York"

# Substrings that make a post look like a rating or a check-in.
RATING_LIKE_SUBSTRINGS = ("stars", "star", "Rotten Tomatoes", "I'm at", "I’m at")


def checkin_pattern(city: str = DEFAULT_CITY) -> str:
    """The check-in pattern for ``city``, matched literally."""
    return CHECKIN_PATTERN_TEMPLATE.replace("{city}", re.escape(city))


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units: characters outside the Basic Multilingual
    Plane (most emoji) count 2, as in JVM and JavaScript string lengths."""
    c = F.col(text) if isinstance(text, str) else text
    return (F.octet_length(F.encode(c, "UTF-16LE")) / 2).cast("long")
