"""Small helpers that the corpus operators share: splitting texts into words and naming columns safely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from fundmart.shipping import ship_with_tasks

ship_with_tasks(__name__)

#: Words of prose end at ASCII white space only; bytes.split() cuts at exactly these six characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Words of plain language: letters, digits and everything beyond ASCII.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_FOLD = bytes.maketrans(UPPER.encode(), LOWER.encode())
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in _FOLD)


def to_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a missing text is empty."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def words(text: str | None) -> list[bytes]:
    """The words between ASCII white space, unchanged."""
    return to_bytes(text).split()


def folded_words(text: str | None) -> list[bytes]:
    """The words between ASCII white space, with A-Z lower-cased."""
    return to_bytes(text).translate(_FOLD).split()


def plain_words(text: str | None) -> list[bytes]:
    """The words of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return to_bytes(text).translate(_PLAIN).split()


def fold(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is; null gives the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def fields(**types: DataType) -> StructType:
    """A struct type; unlike a type given as text it needs no running session, so modules can be imported without."""
    row = StructType()
    for name, kind in types.items():
        row = row.add(name, kind)
    return row


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet (Spark compares names without case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
