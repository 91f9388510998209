"""Text column expressions: labels, name splitting, white space and case rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, so a trailing no-break space counts as space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space, Unicode included, from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def remove_ws(c) -> Column:
    """Remove every white-space character, Unicode included."""
    return F.regexp_replace(_col(c), _ANY_SPACE, "")


def concat_label(*parts, sep: str = "") -> Column:
    """Cast every part to text and join with ``sep``; NULL if any part is NULL.

    Unlike ``concat_ws`` this propagates NULL, so a missing part never yields a
    half-built label.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i and sep:
            pieces.append(F.lit(sep))
        pieces.append(_col(p).cast("string"))
    return F.concat(*pieces)


def split_label(c, sep: str = " - ") -> tuple[Column, Column]:
    """Split text at every ``sep``: (first piece, second piece or NULL)."""
    pieces = F.split(_col(c), _regex_literal(sep))
    return F.get(pieces, 0), F.get(pieces, 1)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def snake_case(c) -> Column:
    """Trim, put '_' before an upper-case letter that follows a lower-case letter or
    digit, then lower-case: 'collectionYear', 'CollectionYear ' -> 'collection_year'.

    Idempotent: the result has no upper-case letters left to split on.
    """
    return F.lower(F.regexp_replace(strip_ws(c), r"(?<=[\p{Ll}\p{Nd}])(?=\p{Lu})", "_"))
