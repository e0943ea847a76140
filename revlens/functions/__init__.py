"""Reusable column expressions (dates, text, JSON validity, row fingerprints)."""

from revlens.functions.dates import leading_date, local_datetime
from revlens.functions.rows import fingerprint, fingerprint_parts
from revlens.functions.text import is_json_object, list_items, split_items, strip_space, word_set

__all__ = [
    "fingerprint", "fingerprint_parts", "is_json_object", "leading_date", "list_items",
    "local_datetime", "split_items", "strip_space", "word_set",
]
