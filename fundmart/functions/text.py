"""Text expressions: white-space trimming, label normalisation, map lookups and word splitting."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fundmart.shipping import ship_with_tasks

ship_with_tasks(__name__)

# Characters with the Unicode White_Space property: tab, line feed, vertical tab, form feed, carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space and ideographic space. Spark's one-argument
# trim() only removes the space character.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove all white space (spaces, tabs, newlines, Unicode spaces) at both ends."""
    return F.btrim(_as_col(c), F.lit(WHITE_SPACE))


def normalize_label(c: Column | str) -> Column:
    """Trimmed, lower-cased form of a label, used as a lookup key."""
    return F.lower(strip_ws(c))


def lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Value of ``key`` in a literal map, null when the key is absent or null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.when(key.isNotNull(), F.try_element_at(F.create_map(*pairs), key))


def words(c: Column | str) -> Column:
    """Lower-cased words: maximal runs of characters other than white space."""
    return F.filter(F.split(F.lower(_as_col(c)), r"(?U)\s+"), lambda w: F.length(w) > 0)


def first_chars(c: Column | str, n: int) -> Column:
    """The first ``n`` characters of the text."""
    return F.substring(_as_col(c), 1, n)


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in composed Unicode form (NFC), in which both spellings of an accented letter are equal."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")
