"""Text cleaning and account keys as Spark column expressions.

Cleaning removes the hidden characters that break copy and paste between
spreadsheet tools, folds compatibility forms and tidies whitespace:

1. delete C0 controls other than TAB and LF, DEL, zero-width and bidi
   marks, the word joiner and the byte-order mark;
2. turn the no-break space into a plain space;
3. apply Unicode NFKC;
4. strip Unicode whitespace (plus U+001C-U+001F) from both ends;
5. replace each run of two or more spaces or tabs by one space.

Deleting before normalising reaches the fixed point of repeated cleaning in
one pass, so a cleaned value never changes when cleaned again.

NFKC has no Spark built-in, so cleaning runs in an Arrow UDF: each Arrow
batch is cleaned with vectorised Arrow kernels (regular expressions and
substring replacement over the whole batch), and only the few values that
hold a non-ASCII character are normalised one by one. A record's cells are
cleaned as one flat array of all cells of the batch, so no explode or
regrouping is needed. This is several times faster than per-element JVM
regular expressions inside higher-order functions, which fall back to
interpreted evaluation.

The JVM patterns below (WS, EDGE) serve the cheap checks that stay in
whole-stage code generation, such as leading-whitespace tests.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whitespace as Python's str.isspace() sees it: the Unicode White_Space
# property plus the four information separators U+001C-U+001F.
WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
# Leading or trailing whitespace runs.
EDGE = "^" + WS + "+|" + WS + r"+\z"
NBSP = "\u00a0"
# A first character that is whitespace or of general category C.
SUSPICIOUS_START = r"^[\p{IsWhite_Space}\p{C}]"

# The same whitespace set spelled out for Arrow's regular expressions (RE2):
# TAB-CR, U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
ARROW_WS = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
ARROW_EDGE = "^" + ARROW_WS + "+|" + ARROW_WS + "+$"
# Characters deleted by cleaning: C0 controls except TAB and LF, DEL,
# U+200B-U+200F, U+202A-U+202E, U+2060 and U+FEFF.
DELETE = r"[\x{00}-\x{08}\x{0B}-\x{1F}\x{7F}\x{200B}-\x{200F}\x{202A}-\x{202E}\x{2060}\x{FEFF}]"
BLANK_RUN = r"[ \t]{2,}"


def clean_values(values: pa.Array) -> pa.Array:
    """Clean a flat Arrow string array; nulls stay null."""
    v = pc.replace_substring_regex(values, DELETE, "")
    v = pc.replace_substring(v, NBSP, " ")
    wide = pc.fill_null(pc.invert(pc.string_is_ascii(v)), False)
    subset = pc.filter(v, wide).to_pylist()
    if subset:
        normalised = pa.array([unicodedata.normalize("NFKC", x) for x in subset], pa.string())
        v = pc.replace_with_mask(v, wide, normalised)
    v = pc.replace_substring_regex(v, ARROW_EDGE, "")
    return pc.replace_substring_regex(v, BLANK_RUN, " ")


def _combined(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


@F.arrow_udf(T.StringType())
def _clean_strings(values: pa.Array) -> pa.Array:
    return clean_values(_combined(values).cast(pa.string()))


@F.arrow_udf(T.ArrayType(T.StringType()))
def _clean_lists(values: pa.Array) -> pa.Array:
    # Clean the flat child array in one pass and reuse the list offsets and
    # validity, so every record keeps its cell count, order and nulls.
    lists = _combined(values)
    cleaned = clean_values(lists.values.cast(pa.string()))
    return pa.ListArray.from_arrays(lists.offsets, cleaned, mask=lists.is_null())


def clean_text(c: Column | str) -> Column:
    """Clean one string column; nulls stay null."""
    c = F.col(c) if isinstance(c, str) else c
    return _clean_strings(c)


def clean_cells(cells: Column | str) -> Column:
    """Clean every element of an array<string> column, keeping order and count."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    return _clean_lists(cells)


def strip_ws(c: Column | str) -> Column:
    """Strip Unicode whitespace (as Python's str.strip does) from both ends."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, EDGE, "")


def normalize_account(c: Column | str) -> Column:
    """Account match key: null becomes '', else edge whitespace stripped and lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(strip_ws(F.coalesce(c.cast("string"), F.lit(""))))


def starts_with_whitespace(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike("^" + WS)


def leading_whitespace_count(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.length(F.regexp_extract(c, "^" + WS + "+", 0)).cast("long")


_FIRST_CHAR = T.StructType(
    [T.StructField("suspicious", T.BooleanType()), T.StructField("name", T.StringType())]
)


@F.pandas_udf(_FIRST_CHAR)
def _first_char_facts(values: pd.Series) -> pd.DataFrame:
    suspicious, names = [], []
    for v in values:
        if v is None or v == "":
            suspicious.append(False)
            names.append(None)
            continue
        ch = v[0]
        suspicious.append(ch.isspace() or unicodedata.category(ch).startswith("C"))
        names.append(unicodedata.name(ch, "UNKNOWN"))
    return pd.DataFrame({"suspicious": suspicious, "name": names})


def first_char_facts(c: Column | str) -> Column:
    """struct(suspicious, name) for the first character, by Python's Unicode tables.

    Apply it only to values that already pass ``SUSPICIOUS_START``; the JVM
    regex is a cheap pre-filter and this confirms the category with the
    Unicode version of the Python workers.
    """
    c = F.col(c) if isinstance(c, str) else c
    return _first_char_facts(c)


def looks_suspicious(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(SUSPICIOUS_START)
