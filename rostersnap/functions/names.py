"""Naming rules: published column names and authority join keys."""

from __future__ import annotations

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from rostersnap.functions._cols import as_col

# Characters deleted from a header after lower-casing and turning spaces into
# underscores: anything that is not a Unicode letter, a Unicode digit or "_".
_NON_WORD = regex.compile(r"[^\p{L}\p{N}_]+")

# Characters deleted from an authority section to form its join key: anything
# that is not an ASCII letter or digit. Case is kept.
_NON_KEY = "[^0-9a-zA-Z]"


def clean_column_name(raw: str) -> str:
    """Published name of a raw header cell.

    Lower-case, each space to ``_``, then delete every character that is not a
    Unicode letter, digit or ``_``. Nothing is trimmed, so a padded header keeps
    underscores at its ends, and accented letters survive.
    """
    return _NON_WORD.sub("", raw.lower().replace(" ", "_"))


def authority_key(col: str | Column) -> Column:
    """Join key of an authority section: only ASCII letters and digits, case kept.

    ``1411(c)(3)(G)(ii)`` becomes ``1411c3Gii``.
    """
    return F.regexp_replace(as_col(col), _NON_KEY, "")
