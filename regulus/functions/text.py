"""Text helpers: XML-safe text, spelling normal forms, phone keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters XML 1.0 cannot carry at all, not even as references: C0 controls
# other than tab, line feed and carriage return, and the non-characters FFFE/FFFF.
XML_ILLEGAL_CHARS = "[\\x{0}-\\x{8}\\x{B}\\x{C}\\x{E}-\\x{1F}\\x{FFFE}\\x{FFFF}]"


def xml_safe(col: Column) -> Column:
    """Drop characters that XML 1.0 forbids so a record always renders."""
    return F.regexp_replace(col, XML_ILLEGAL_CHARS, "")


def phone_country(msisdn: Column) -> Column:
    """First three characters of the stored number (all of it when shorter)."""
    return F.substring(msisdn, 1, 3)


def phone_key(msisdn: Column) -> Column:
    """The number with every character that is not an ASCII digit removed."""
    return F.regexp_replace(msisdn, "[^0-9]", "")


def _normal_form(value: str | None) -> str | None:
    if value is None:
        return None
    text = unicodedata.normalize("NFKC", value)
    out = []
    in_space = False
    for ch in text:
        if ch.isspace() or unicodedata.category(ch) == "Cc":
            if not in_space:
                out.append(" ")
            in_space = True
        else:
            out.append(ch)
            in_space = False
    return "".join(out).strip(" ").lower()


@F.pandas_udf(T.StringType())
def spelling_normal_form(values: pd.Series) -> pd.Series:
    """NFKC, runs of white space or control characters to one space, trimmed, lower case.

    Spark has no Unicode normalisation function, so this runs as an
    Arrow-batched pandas UDF; callers apply it to distinct values only.
    """
    return values.map(_normal_form, na_action="ignore")
