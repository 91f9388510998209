"""Column expressions: labels, number parsing, size text and name rules."""

from tessera.functions.numeric import coerce_numeric, round_half_away, safe_ratio
from tessera.functions.sizes import bytes_to_mb_text, size_to_bytes
from tessera.functions.text import concat_label, snake_case, split_label, strip_ws

__all__ = ["bytes_to_mb_text", "round_half_away",
           "safe_ratio", "size_to_bytes", "snake_case", "strip_ws"]
