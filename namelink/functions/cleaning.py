"""Field cleaning for registry rows, as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The eight registry text columns, in sheet order.
REGISTRY_COLUMNS = ("company_type", "naic", "company", "address", "city", "state", "zip", "phone")

# Widths of the published registry table, in characters.
FIELD_WIDTHS = {
    "company_type": 150, "naic": 20, "company": 255, "address": 255,
    "city": 120, "state": 10, "zip": 20, "phone": 40,
}

# Whole-cell texts that stand for a missing value in a cleaned registry field.
MISSING_TOKENS = ("nan", "NaN", "None", "NA", "<NA>")

# Whole-cell texts that a spreadsheet reader treats as missing when loading a sheet.
SHEET_MISSING_TOKENS = ("#N/A", "N/A", "n/a", "NA", "<NA>", "NULL", "null", "NaN", "nan", "None")

_EDGE_WS = r"(?U)^\s+|\s+$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_strings(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tab, newline, no-break space ...)."""
    return F.regexp_replace(_c(c), _EDGE_WS, "")


def clean_state(c: Column | str) -> Column:
    """First two adjacent ASCII letters, upper-cased; the value unchanged when there are none."""
    col = _c(c)
    return F.coalesce(F.upper(F.regexp_substr(col, F.lit("[A-Za-z]{2}"))), col)


def clean_zip(c: Column | str, pad_numeric: bool = False) -> Column:
    """First five adjacent ASCII digits, with ``-`` and four digits when they follow; else NULL.

    With ``pad_numeric`` a value of three or four digits only (a ZIP that was
    read as a number and lost its leading zeros) is left-padded with zeros
    first.
    """
    col = _c(c)
    if pad_numeric:
        col = F.when(col.rlike("^[0-9]{3,4}$"), F.lpad(col, 5, "0")).otherwise(col)
    return F.regexp_substr(col, F.lit("[0-9]{5}(-[0-9]{4})?"))


def clean_identifier(c: Column | str) -> Column:
    """First run of ASCII digits, as text; else NULL."""
    return F.regexp_substr(_c(c), F.lit("[0-9]+"))


def truncate(c: Column | str, width: int) -> Column:
    """At most ``width`` characters (code points)."""
    return F.substring(_c(c), 1, width)


def nullify_tokens(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL when the whole value is one of ``tokens`` (exact, case-sensitive)."""
    col = _c(c)
    return F.when(~col.isin(*tokens) | col.isNull(), col)


def conform_schema(df: DataFrame, target: StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """``df`` renamed by ``renames``, with the columns of ``target`` in its order and types.

    Missing columns are added as NULL; other columns are dropped.
    """
    if renames:
        df = df.withColumnsRenamed(renames)
    cols = []
    for f in target.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def clean_registry_columns(df: DataFrame, columns: tuple[str, ...] = REGISTRY_COLUMNS) -> DataFrame:
    """Strip, extract state/zip/naic, cut to widths, then null placeholder texts.

    Columns that are absent are left out; other columns pass through.
    """
    present = [c for c in columns if c in df.columns]
    exprs = {}
    for name in present:
        x = strip_strings(F.col(name))
        if name == "state":
            x = clean_state(x)
        elif name == "zip":
            x = clean_zip(x)
        elif name == "naic":
            x = clean_identifier(x)
        x = truncate(x, FIELD_WIDTHS[name])
        exprs[name] = nullify_tokens(x)
    return df.withColumns(exprs)
