"""Turn a typed search string into its plain list of folded query tokens.

The service's query language has operator words (``AND``, ``OR``, ``NOT``,
``NEAR``) and column prefixes (``title:``, ``content:``). The plain word
searches ignore that structure: their tokens are the tokens of the string
minus the capitalised operator words and the column prefixes, in the order
typed, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.text import ACCENT_BASES, ACCENTED_LATIN, COMBINING_MARKS, TOKEN_PATTERN, col_

# Operator words of the query language (upper case only; 'and' is a word).
OPERATOR_WORDS = ("AND", "OR", "NOT", "NEAR")
# Column prefixes of the query language.
COLUMN_PREFIX_PATTERN = r"(title|content):"


def query_tokens(query: str | Column) -> Column:
    """Folded tokens of a query string, operator words and prefixes removed."""
    q = F.regexp_replace(F.coalesce(col_(query), F.lit("")), COLUMN_PREFIX_PATTERN, " ")
    raw = F.regexp_extract_all(F.translate(q, COMBINING_MARKS, ""), F.lit(TOKEN_PATTERN), 0)
    words = F.array(*[F.lit(w) for w in OPERATOR_WORDS])
    kept = F.filter(raw, lambda t: ~F.array_contains(words, t))
    return F.transform(kept, lambda t: F.translate(F.lower(t), ACCENTED_LATIN, ACCENT_BASES))
