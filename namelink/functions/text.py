"""Name keys and token scores as built-in Spark Column expressions.

Everything here compiles to JVM expressions (regex, translate, array
functions, ``levenshtein``), so it stays inside whole-stage code generation
and never calls Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The 25 trailing terms that carry no identity in an insurer name.  Used when a
# caller has no stopword table; the jobs read the terms from their table.
STANDARD_STOPWORDS = (
    "INC", "INCORPORATED", "LLC", "L.L.C", "CO", "COMPANY", "CORP", "CORPORATION",
    "GROUP", "HOLDINGS", "MUTUAL", "ASSOCIATION", "ASSN", "ASSOCIATES",
    "INSURANCE", "INS", "CASUALTY", "INDEMNITY", "ASSURANCE",
    "FIRE", "MARINE", "PROPERTY", "P&C", "PC", "THE",
)

# Characters turned into a space while building a key.
PUNCTUATION = ".,'\"/\\()[]{}:-"

# Default weights and threshold of the fuzzy tier.
JACCARD_WEIGHT = 0.7
EDIT_WEIGHT = 0.3
ACCEPT_THRESHOLD = 0.78

_WS_RUN = r"(?U)\s+"


def _regex_literal(term: str) -> str:
    """Escape a term so that a Java regex matches it literally."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in term)


def usable_stopwords(terms: Iterable[str | None]) -> list[str]:
    """Terms that can equal a key token: non-empty and without whitespace, deduplicated in order."""
    seen: dict[str, None] = {}
    for t in terms:
        if t is None or t == "" or any(ch.isspace() for ch in t):
            continue
        seen.setdefault(t, None)
    return list(seen)


def trailing_stopword_pattern(terms: Iterable[str | None]) -> str | None:
    """Regex matching a run of whole stopword tokens at the end of a key."""
    usable = usable_stopwords(terms)
    if not usable:
        return None
    # Longer terms first only affects speed; whole-token anchoring decides the match.
    alts = "|".join(_regex_literal(t) for t in sorted(usable, key=len, reverse=True))
    return f"((^| )({alts}))+$"


def normalize_name(c: Column | str, stopwords: Iterable[str | None] = STANDARD_STOPWORDS) -> Column:
    """Matching key of a company name.

    Upper-case; ``&`` becomes `` AND ``; the characters in ``PUNCTUATION``
    become spaces; whitespace runs collapse to one space and the ends are
    trimmed; one leading ``THE`` is dropped when another token follows;
    trailing stopword tokens are dropped; an empty result is NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    x = F.upper(col)
    x = F.replace(x, F.lit("&"), F.lit(" AND "))
    x = F.translate(x, PUNCTUATION, " " * len(PUNCTUATION))
    x = F.trim(F.regexp_replace(x, _WS_RUN, " "))
    x = F.regexp_replace(x, "^THE ", "")
    pattern = trailing_stopword_pattern(stopwords)
    if pattern is not None:
        x = F.regexp_replace(x, pattern, "")
    return F.nullif(x, F.lit(""))


def normalize_name_sql(arg: str, stopwords: Iterable[str | None] = STANDARD_STOPWORDS) -> str:
    """The same key as :func:`normalize_name`, as Spark SQL text over expression ``arg``."""
    punct = PUNCTUATION.replace("\\", "\\\\").replace("'", "\\'")
    spaces = " " * len(PUNCTUATION)
    x = f"upper({arg})"
    x = f"replace({x}, '&', ' AND ')"
    x = f"translate({x}, '{punct}', '{spaces}')"
    x = f"trim(regexp_replace({x}, '(?U)\\\\s+', ' '))"
    x = f"regexp_replace({x}, '^THE ', '')"
    pattern = trailing_stopword_pattern(stopwords)
    if pattern is not None:
        lit = pattern.replace("\\", "\\\\").replace("'", "\\'")
        x = f"regexp_replace({x}, '{lit}', '')"
    return f"nullif({x}, '')"


def split_tokens(key: Column | str) -> Column:
    """Space-separated tokens of a key, empty pieces removed, duplicates and order kept."""
    col = F.col(key) if isinstance(key, str) else key
    return F.array_remove(F.split(col, " "), "")


def first_char(key: Column | str) -> Column:
    col = F.col(key) if isinstance(key, str) else key
    return F.substring(col, 1, 1)


def token_jaccard(shared: Column, left_tokens: Column, right_tokens: Column) -> Column:
    """Shared distinct tokens over the size of the distinct union (NULL when both are empty)."""
    return F.try_divide(shared.cast("double"), (left_tokens + right_tokens - shared).cast("double"))


def blend_score(
    jaccard: Column,
    distance: Column,
    left_len: Column,
    right_len: Column,
    jaccard_weight: float = JACCARD_WEIGHT,
    edit_weight: float = EDIT_WEIGHT,
) -> Column:
    """``w_j * jaccard + w_e * (1 - distance / mean length)``, in doubles, not clamped."""
    mean_len = (left_len + right_len).cast("double") / F.lit(2.0)
    edit_sim = F.lit(1.0) - F.try_divide(distance.cast("double"), mean_len)
    return F.lit(jaccard_weight) * F.coalesce(jaccard, F.lit(0.0)) + F.lit(edit_weight) * edit_sim


def pair_features(left_key: Column, right_key: Column, left_tokens: Column | None = None,
                  right_tokens: Column | None = None) -> dict[str, Column]:
    """Token counts, Jaccard, edit distance and blended score of two keys.

    Callers that already have the keys' distinct tokens can pass them, so that no pair splits its keys again.
    """
    lt = F.array_distinct(split_tokens(left_key)) if left_tokens is None else left_tokens
    rt = F.array_distinct(split_tokens(right_key)) if right_tokens is None else right_tokens
    shared = F.size(F.array_intersect(lt, rt))
    n_left = F.size(lt)
    n_right = F.size(rt)
    jac = token_jaccard(shared, n_left, n_right)
    dist = F.levenshtein(left_key, right_key)
    score = blend_score(jac, dist, F.length(left_key), F.length(right_key))
    return {
        "source_tokens": n_left.cast("int"),
        "registry_tokens": n_right.cast("int"),
        "shared_tokens": shared.cast("int"),
        "jaccard": jac,
        "distance": dist.cast("int"),
        "score": score,
    }


def register_sql_functions(spark: SparkSession, stopwords: Iterable[str | None] = STANDARD_STOPWORDS) -> list[str]:
    """Make the key, the token split and the edit distance callable from SQL.

    ``normalize_ins_name(s)`` returns the key, ``name_edit_distance(a, b)`` the
    Levenshtein distance, and the table function ``name_tokens(s)`` one row
    ``(pos, token)`` per token, for use with ``LATERAL``.
    """
    terms = list(stopwords)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION normalize_ins_name(s STRING) RETURNS STRING "
        f"RETURN {normalize_name_sql('s', terms)}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION name_edit_distance(a STRING, b STRING) RETURNS INT "
        "RETURN levenshtein(a, b)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION name_tokens(s STRING) RETURNS TABLE (pos INT, token STRING) "
        "RETURN SELECT pos + 1 AS pos, token FROM "
        "(SELECT posexplode(array_remove(split(s, ' '), '')) AS (pos, token))"
    )
    return ["normalize_ins_name", "name_edit_distance", "name_tokens"]
