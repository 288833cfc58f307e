"""SKU cleaning rules as column expressions.

Channel SKUs carry marketplace and fulfilment suffixes that inventory SKUs do
not. Two rules reduce them:

* ``strip_sku_suffixes``: up to two passes; each pass looks at the token after
  the last ``_``, then ``-``, then space, and cuts the first one that is a
  known suffix.
* ``strip_sku_segments``: drop a marketplace ending, then the last ``__`` and
  the last ``_`` segments.

Both are plain Spark expressions (regular expressions and string functions),
evaluated row by row where the SKU lives, so no lookup table or join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a suffix when it is wholly one of: AM plus up to four capitals or
# digits, FB plus one capital, ADE, AFR, or one or two capitals.
SUFFIX_TOKEN = "(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2})"

# Prefix of Amazon alias SKUs that never name a stock item.
ALIAS_PREFIX = "amzn.gr."

# Marketplace endings removed by the segment rule, in one alternation.
SEGMENT_ENDINGS = "-(IDE|CA|IFR|NL)$"

# One suffix pass as a single regular expression. A pass tries the token
# after the last ``_``, then ``-``, then space, and cuts at the first
# separator whose token is a suffix, dropping trailing ``_`` and blanks.
# At most one of the ``_`` and ``-`` tokens can be a suffix (each would
# contain the other separator), and when the space token is also a suffix its
# cut starts later, so the leftmost match of this alternation is exactly the
# cut the ordered rule makes.
SUFFIX_PASS = "[_ ]*(_ *" + SUFFIX_TOKEN + " *|- *" + SUFFIX_TOKEN + " *| " + SUFFIX_TOKEN + ")$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_sku(c) -> Column:
    """Trimmed SKU; null when blank or an alias."""
    t = F.trim(_c(c))
    return F.when((t == "") | t.startswith(ALIAS_PREFIX), F.lit(None)).otherwise(t)


def _rstrip(c: Column) -> Column:
    return F.regexp_replace(c, "[_ ]+$", "")


def _empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def strip_sku_suffixes(c, passes: int = 2) -> Column:
    """Candidate base SKU after ``passes`` suffix passes (null for blanks and aliases)."""
    x = clean_sku(c)
    for _ in range(passes):
        x = F.regexp_replace(x, SUFFIX_PASS, "")
    return _empty_to_null(_rstrip(x))


def strip_sku_segments(c) -> Column:
    """Inventory SKU by the segment rule (null for blanks and aliases).

    Greedy ``^(.*)__`` finds the last ``__``; ``^(.*)_`` the last ``_``.
    """
    x = clean_sku(c)
    x = F.trim(F.regexp_replace(x, SEGMENT_ENDINGS, ""))
    x = F.trim(F.regexp_replace(x, "(?s)^(.*)__.*$", "$1"))
    x = F.trim(F.regexp_replace(x, "(?s)^(.*)_.*$", "$1"))
    return _empty_to_null(x)
