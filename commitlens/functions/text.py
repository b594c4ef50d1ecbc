"""Text helpers: stored-length checks, name normalisation, email domains."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stored text columns hold at most this many characters.
MAX_TEXT_LENGTH = 100


def too_long(text: Column) -> Column:
    """Longer than the stored length once trailing spaces are removed."""
    return F.char_length(F.rtrim(text)) > MAX_TEXT_LENGTH


def cut_to_stored_length(text: Column) -> Column:
    """The first MAX_TEXT_LENGTH characters (only trailing spaces can be lost)."""
    return F.when(text.isNotNull(), F.substring(text, 1, MAX_TEXT_LENGTH))


@F.pandas_udf(T.StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, then case-folded.

    Spark has no built-in Unicode normalisation, so this one step runs as an
    Arrow-batched pandas function; callers apply it to distinct names only.
    """
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().casefold()
    )


def email_domain(email: Column) -> Column:
    """Lower-cased text after the last '@'; null without '@' or with nothing after it."""
    lowered = F.lower(email)
    domain = F.substring_index(lowered, "@", -1)
    return F.when(F.instr(lowered, "@") > 0, F.when(domain != "", domain))
