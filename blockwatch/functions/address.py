"""Place keys from free-text street addresses.

Steps, in order:

1. Null or blank gives an empty key.  Trim, drop leading commas and ampersands, trim.
2. Drop a trailing ``, <city>, <state> <postcode>`` (any case), then edge spaces and commas.
3. Drop unit designators (``apt``, ``unit``, ``suite``, ``ste``, ``#`` and the word after
   them), then edge spaces and commas, and collapse white space.
4. Shorten street suffixes written out or abbreviated (``Street``/``St.`` to ``St``...).
5. Intersections (``&``): legs trimmed, empty legs dropped, sorted ignoring case,
   joined by `` & ``.
6. ``<number> <street>`` becomes ``<hundred> Block <street>``.
7. Other text of two or more characters starting with a letter stays as is;
   anything else gives an empty key.

The key is the lowercase display text.  The unit pattern is applied as written,
so it also eats words that start with ``ste`` or ``unit``; the behaviour is kept
so that keys stay stable across runs and products.

With ``strict_tokens`` steps 3, 4 and 6 read the text token by token instead, and
each token is treated by its role: a unit designator is a whole word and goes
with its value, as does ``#``; a suffix loses its dot; a letter or a range at the
house number is ignored; and a block label is not labelled again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch.config import STREET_SUFFIXES, Locality
from blockwatch.functions.text import strip_chars, strip_ws

_UNIT = r"(?iU)\b(?:apt\.?|unit|suite|ste\.?|#)\s*[\w-]+"
_BLOCK = r"^(\d+)\s+(.+)$"

_DESIGNATED = r"(?:apt|unit|suite|ste)\b\.?\s*[\w-]+"
#: The tokens of an address: a unit with its value, a word with its dot, or any other character.
_TOKEN = rf"(?iU)\b{_DESIGNATED}|#\s*[\w-]*|\w+\.?|\W"
_UNIT_TOKEN = rf"(?iU)^(?:#|{_DESIGNATED}$)"
_HOUSE = r"(?i)^(\d+)(?:[a-z]|-\d+)?\s+(?:block\s+)?(.+)$"


def _locality_pattern(loc: Locality) -> str:
    return r"(?iU),?\s*" + re.escape(loc.city) + r",?\s*" + re.escape(loc.state) + r"[,\s]*\d{0,5}\s*$"


def _suffixes(c: Column) -> Column:
    for long, short in STREET_SUFFIXES:
        c = F.regexp_replace(c, rf"(?i)\b(?:{short}\.?|{long})\b", short)
    return c


def _read_tokens(s: Column) -> Column:
    """The text without unit tokens and with short suffixes, each token looked at once."""
    names = {name.lower(): short for long, short in STREET_SUFFIXES for name in (long, short)}
    short = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))

    def read(token: Column) -> Column:
        suffix = short[F.lower(F.rtrim(token, F.lit(".")))]
        return F.when(token.rlike(_UNIT_TOKEN), F.lit("")).otherwise(F.coalesce(suffix, token))

    return F.array_join(F.transform(F.regexp_extract_all(s, F.lit(_TOKEN), F.lit(0)), read), "")


def _sort_legs(s: Column) -> Column:
    legs = F.filter(F.transform(F.split(s, "&"), lambda x: strip_chars(x, " ,")), lambda x: x != F.lit(""))
    ordered = F.array_sort(
        legs,
        lambda a, b: F.when(F.lower(a) < F.lower(b), F.lit(-1)).when(F.lower(a) > F.lower(b), F.lit(1)).otherwise(F.lit(0)),
    )
    return F.array_join(ordered, " & ")


def _block(s: Column, pattern: str = _BLOCK) -> Column:
    number = F.regexp_extract(s, pattern, 1).try_cast("decimal(38,0)")
    street = strip_chars(F.regexp_extract(s, pattern, 2), " ,")
    hundred = (F.floor(number / 100) * 100).cast("decimal(38,0)").cast("string")
    return F.when(street == F.lit(""), F.lit("")).otherwise(F.concat(hundred, F.lit(" Block "), street))


def display_from_cleaned(s: Column, house: str = _BLOCK) -> Column:
    """Steps 5-7 on text already through steps 1-4."""
    return (
        F.when(s.contains("&"), _sort_legs(s))
        .when(s.rlike(house), _block(s, house))
        .when(s.rlike(r"^[A-Za-z].+"), s)
        .otherwise(F.lit(""))
    )


def add_location(df: DataFrame, raw_col: str, loc: Locality = Locality(),
                 key: str = "location_key", display: str = "location_display", strict_tokens: bool = False) -> DataFrame:
    """Adds ``location_key`` and ``location_display`` for the address in ``raw_col``.

    The steps run as staged projections so that each regular expression runs
    once per row and the long chain is not copied into pushed-down filters.
    """
    tmp = "__addr"
    s0 = strip_ws(F.col(raw_col))
    s1 = strip_ws(F.regexp_replace(s0, r"^[,&]+", ""))
    s2 = strip_chars(F.regexp_replace(s1, _locality_pattern(loc), ""), " ,")
    out = df.withColumn(tmp, s2)
    read = _read_tokens(F.col(tmp)) if strict_tokens else F.regexp_replace(F.col(tmp), _UNIT, "")
    s3 = F.regexp_replace(strip_chars(read, " ,"), r"(?U)\s+", " ")
    out = out.withColumn(tmp, s3 if strict_tokens else _suffixes(s3))
    # The display text is produced by a one-row generator: filters on the key cannot be pushed
    # below it, so the regular-expression chain runs once per row instead of once per operator.
    shown = F.coalesce(display_from_cleaned(F.col(tmp), _HOUSE if strict_tokens else _BLOCK), F.lit(""))
    out = out.select("*", F.inline(F.array(F.struct(shown.alias(display))))).drop(tmp)
    return out.withColumn(key, F.lower(F.col(display)))


BLOCK_KEY = r"^(\d+) block (.+)$"


def block_number(key: Column) -> Column:
    """House hundred of a ``<n> block <street>`` key, else null."""
    return F.when(key.rlike(BLOCK_KEY), F.regexp_extract(key, BLOCK_KEY, 1).try_cast("long"))


def block_street(key: Column) -> Column:
    """Street text of a ``<n> block <street>`` key, else null."""
    return F.when(key.rlike(BLOCK_KEY), F.regexp_extract(key, BLOCK_KEY, 2))
