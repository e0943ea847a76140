"""Column expressions over delimited lists, words and JSON text, all evaluated in the JVM."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode letters and decimal digits; a word is a maximal run of them.
WORD = r"[\p{L}\p{Nd}]+"
# Separators between words: maximal runs of anything else.
NON_WORD = r"[^\p{L}\p{Nd}]+"
# Surrounding white space: ASCII white space plus Unicode space separators.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def split_items(text: Column | str, sep: str = ",") -> Column:
    """Array of the trimmed items of a delimited text; null text gives null.

    The text is stripped once and split at the separator together with the white space
    around it, so every item comes out trimmed without a per-item expression; long lists
    (thousands of friends or check-ins) stay a single native split.
    """
    around = f"[\\s\\p{{Z}}]*{re.escape(sep)}[\\s\\p{{Z}}]*"
    return F.split(strip_space(text), around)


def list_items(text: Column | str, sep: str = ",", absent: tuple[str, ...] = ()) -> Column:
    """Distinct, non-empty trimmed items of a delimited text, minus placeholder items.

    ``absent`` lists item texts that stand for "nothing", such as ``None`` in friend lists.
    """
    dropped = F.array(F.lit(""), *[F.lit(t) for t in absent])
    return F.array_except(split_items(text, sep), dropped)


def word_set(text: Column | str) -> Column:
    """Sorted distinct lower-cased words (maximal runs of letters and digits) of a text.

    Splitting at separator runs yields the same words as extracting word runs, at a
    fraction of the cost; the empty pieces at either end are dropped. Only native array
    functions are used (no per-element lambdas), so the expression stays cheap on long texts.
    """
    # Words are cut before they are lower-cased: lower-casing can add a combining mark.
    pieces = F.split(F.lower(F.regexp_replace(_col(text), NON_WORD, " ")), " ")
    return F.sort_array(F.array_distinct(F.array_remove(pieces, "")))


def is_json_object(text: Column | str) -> Column:
    """True when the text is exactly one complete JSON object, surrounding spaces allowed.

    The lenient parsers stop reading after the first complete value. As the only element of
    an array, and as the first of two, the text shows anything that follows the object;
    a stricter parse then rules out single quotes and other loose forms. An object may repeat a key.
    """
    text = _col(text)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    # With exactly one element, the element is an object when the text opens with a brace
    # after JSON white space; no second parse is needed.
    opens_object = text.rlike(r"^[ \t\r\n]*\{")
    strict = F.from_json(text, "_corrupt_record string", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    strict = strict["_corrupt_record"].isNull()
    return F.coalesce(opens_object & alone & followed & strict, F.lit(False))
