"""Text cleaning for people's names and free-text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of white space, Unicode spaces included.
WHITESPACE_RUN = r"(?U)\s+"
# A word for title-casing: a maximal run of letters (with their combining
# marks) and digits of any script; the other alternative keeps the gaps.
WORD_OR_GAP = r"([\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c) -> Column:
    """Every white-space run becomes one plain space."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN, " ")


def title_case(c) -> Column:
    """Upper-case the first letter of every word and lower-case the rest.

    Words are alphanumeric runs, so ``o'neil mary-JANE`` gives
    ``O'Neil Mary-Jane`` (Spark's ``initcap`` splits on spaces only).
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(WORD_OR_GAP), 1)

    def cap(p):
        first = F.substring(p, 1, 1)
        upper = F.upper(first)
        # Keep letters whose upper case is not one character (ß gives SS),
        # so cleaning stays idempotent.
        head = F.when(F.length(upper) == 1, upper).otherwise(first)
        return F.concat(head, F.lower(F.substring(p, 2, 1 << 30)))

    return F.array_join(F.transform(pieces, cap), "")


def clean_name(c) -> Column:
    """Collapse white space, trim, then title-case, in that order."""
    return title_case(F.trim(collapse_whitespace(c)))
