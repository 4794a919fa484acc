"""Building blocks of the reference SQL (DuckDB dialect) that states what the jobs return.

The reference queries run over the input tables registered as views under
their own names.  They are written independently of the Spark code: the
name key, for example, keeps tokens up to the last one that is not a
stopword instead of using a trailing-stopword regular expression.
"""

from __future__ import annotations

# Unicode White_Space characters, as a regex class (what Java's (?U)\s matches).
WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

STOPS = "(SELECT list(term) FROM stopword_terms WHERE batch = 1 AND term IS NOT NULL)"

REGISTRY_TEXT = ("company_type", "naic", "company", "address", "city", "state", "zip", "phone")
WIDTHS = {"company_type": 150, "naic": 20, "company": 255, "address": 255, "city": 120, "state": 10, "zip": 20,
          "phone": 40}
MISSING = "('nan', 'NaN', 'None', 'NA', '<NA>')"


def strip(e: str) -> str:
    return f"regexp_replace({e}, '^{WS}+|{WS}+$', '', 'g')"


def prepared(e: str) -> str:
    """Steps 1-5 of the key: upper, '&', punctuation, whitespace, leading THE."""
    x = f"replace(upper({e}), '&', ' AND ')"
    x = f"translate({x}, '.,''\"/\\()[]{{}}:-', '              ')"
    x = f"trim(regexp_replace({x}, '{WS}+', ' ', 'g'))"
    return f"regexp_replace({x}, '^THE ', '')"


def key_from_prepared(x: str, stops: str = "_stops") -> str:
    """Tokens of ``x`` up to the last one that is not a stopword; NULL when none is left."""
    toks = f"string_split({x}, ' ')"
    last = (
        f"coalesce(list_max(list_filter(generate_series(1, len({toks})), "
        f"lambda i: NOT list_contains({stops}, {toks}[i]))), 0)"
    )
    return f"nullif(array_to_string(list_slice({toks}, 1, {last}), ' '), '')"


def keyed(source: str, name_col: str, alias: str = "name_key") -> str:
    """A subquery adding the key of ``name_col`` to every row of ``source``."""
    return (
        f"(SELECT _p.* EXCLUDE (_x, _stops), {key_from_prepared('_x')} AS {alias} FROM "
        f"(SELECT _s.*, {prepared('_s.' + name_col)} AS _x, {STOPS} AS _stops FROM {source} _s) _p)"
    )


def clean_field(col: str) -> str:
    x = strip(col)
    if col == "state":
        x = f"coalesce(upper(nullif(regexp_extract({x}, '[A-Za-z]{{2}}'), '')), {x})"
    elif col == "zip":
        x = f"nullif(regexp_extract({x}, '[0-9]{{5}}(-[0-9]{{4}})?'), '')"
    elif col == "naic":
        x = f"nullif(regexp_extract({x}, '[0-9]+'), '')"
    x = f"substr({x}, 1, {WIDTHS[col]})"
    return f"CASE WHEN {x} IN {MISSING} THEN NULL ELSE {x} END"


def edit_distance_ctes(src: str, a: str, b: str, out: str) -> str:
    """CTEs adding ``distance`` (Levenshtein over characters) to every row of CTE ``src`` as CTE ``out``.

    DuckDB's own ``levenshtein`` counts bytes, so the distance is computed by
    dynamic programming over the characters, one table row per source character.
    """
    return f"""
{out}_in AS (SELECT row_number() OVER () AS _pid, * FROM {src}),
{out}_p AS (SELECT _pid, string_split({a}, '') AS _sa, string_split({b}, '') AS _tb,
                   length({a}) AS _n, length({b}) AS _m FROM {out}_in),
{out}_dp AS (
  SELECT _pid, 0 AS _i, generate_series(0, _m) AS _r FROM {out}_p
  UNION ALL
  SELECT d._pid, d._i + 1,
    list_transform(generate_series(0, p._m), lambda j: j + list_min(list_transform(generate_series(0, j), lambda k:
      (CASE WHEN k = 0 THEN d._i + 1
            ELSE least(d._r[k + 1] + 1, d._r[k] + CASE WHEN p._sa[d._i + 1] = p._tb[k] THEN 0 ELSE 1 END) END) - k)))
  FROM {out}_dp d JOIN {out}_p p ON d._pid = p._pid WHERE d._i < p._n),
{out} AS (
  SELECT i.* EXCLUDE (_pid), d._r[p._m + 1] AS distance
  FROM {out}_in i JOIN {out}_p p ON i._pid = p._pid JOIN {out}_dp d ON d._pid = p._pid AND d._i = p._n)"""


CLEAN_REGISTRY = (
    "(SELECT file_id, row_idx, "
    + ", ".join(f"{clean_field(c)} AS {c}" for c in REGISTRY_TEXT)
    + ", update_dt FROM registry_rows)"
)

PC_EQUALS = f"(SELECT * FROM {CLEAN_REGISTRY} WHERE company_type = 'Property & Casualty')"
PC_CONTAINS = f"(SELECT * FROM {CLEAN_REGISTRY} WHERE contains(lower(company_type), 'property & casualty'))"

SOURCE_KEYS = keyed(
    "(SELECT DISTINCT carrier_name AS source_name FROM carrier_records WHERE carrier_name IS NOT NULL)",
    "source_name", "source_key",
)
TIER_REGISTRY_KEYS = keyed(
    f"(SELECT DISTINCT company AS registry_name FROM {PC_EQUALS} WHERE company IS NOT NULL)",
    "registry_name", "registry_key",
)

# Exact, prefix and fuzzy tiers; each tier takes only names without a pair in an earlier one.
TIERS_CTE = f"""
s AS (SELECT * FROM {SOURCE_KEYS} WHERE source_key IS NOT NULL),
r AS (SELECT * FROM {TIER_REGISTRY_KEYS} WHERE registry_key IS NOT NULL),
exact AS (
  SELECT s.source_name, r.registry_name, s.source_key, r.registry_key, 1.0::DOUBLE AS score, 'EXACT_NORM' AS method
  FROM s JOIN r ON s.source_key = r.registry_key),
s1 AS (SELECT * FROM s WHERE source_name NOT IN (SELECT source_name FROM exact)),
prefix AS (
  SELECT s1.source_name, r.registry_name, s1.source_key, r.registry_key, 0.85::DOUBLE AS score,
         'STARTS_WITH' AS method
  FROM s1 JOIN r ON starts_with(s1.source_key, r.registry_key) OR starts_with(r.registry_key, s1.source_key)),
s2 AS (SELECT * FROM s1 WHERE source_name NOT IN (SELECT source_name FROM prefix)),
cand AS (
  SELECT s2.source_name, r.registry_name, s2.source_key, r.registry_key
  FROM s2 JOIN r ON left(s2.source_key, 1) = left(r.registry_key, 1)
   AND abs(length(s2.source_key) - length(r.registry_key)) <= 10),
tok AS (
  SELECT *,
    len(list_distinct(string_split(source_key, ' '))) AS source_tokens,
    len(list_distinct(string_split(registry_key, ' '))) AS registry_tokens,
    len(list_intersect(list_distinct(string_split(source_key, ' ')),
                       list_distinct(string_split(registry_key, ' ')))) AS shared_tokens
  FROM cand),
sharing AS (SELECT * FROM tok WHERE shared_tokens >= 1),
{edit_distance_ctes('sharing', 'source_key', 'registry_key', 'feat')},
fuzzy AS (
  SELECT source_name, registry_name, source_key, registry_key,
    source_tokens::INTEGER AS source_tokens, registry_tokens::INTEGER AS registry_tokens,
    shared_tokens::INTEGER AS shared_tokens,
    shared_tokens::DOUBLE / (source_tokens + registry_tokens - shared_tokens) AS jaccard,
    distance::INTEGER AS distance,
    0.7 * (shared_tokens::DOUBLE / (source_tokens + registry_tokens - shared_tokens))
      + 0.3 * (1.0 - distance::DOUBLE / ((length(source_key) + length(registry_key))::DOUBLE / 2.0)) AS score,
    'FUZZY' AS method
  FROM feat WHERE shared_tokens >= 1),
pairs AS (
  SELECT source_name, registry_name, score, method FROM exact
  UNION ALL SELECT source_name, registry_name, score, method FROM prefix
  UNION ALL SELECT source_name, registry_name, score, method FROM fuzzy),
best AS (
  SELECT source_name, registry_name, score, method FROM (
    SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY score DESC, registry_name) AS rn FROM pairs)
  WHERE rn = 1),
ov_counts AS (SELECT source_key, count(*) AS n FROM name_overrides WHERE source_key IS NOT NULL GROUP BY 1),
ov AS (
  SELECT o.source_name, o.source_key, o.registry_id, o.registry_name, o.note,
         coalesce(o.locked, true) AS locked,
         coalesce(o.updated_at, TIMESTAMPTZ '2026-01-05 00:00:00+00') AS updated_at
  FROM name_overrides o JOIN ov_counts c ON o.source_key = c.source_key
  WHERE c.n = 1 AND o.source_name IS NOT NULL),
overridden AS (
  SELECT s.source_name, ov.registry_name, 1.0::DOUBLE AS score, 'OVERRIDE' AS method
  FROM s JOIN ov ON s.source_key = ov.source_key WHERE ov.locked),
final AS (
  SELECT * FROM overridden
  UNION ALL
  SELECT * FROM best WHERE score >= 0.78 AND source_name NOT IN (SELECT source_name FROM overridden))
"""

# Two-pass mapping: raw name first, then alias target key; earliest registry row wins.
TWO_PASS_CTE = f"""
names AS (SELECT DISTINCT carrier_name AS source_name FROM carrier_records WHERE carrier_name IS NOT NULL),
reg AS (SELECT * FROM {PC_CONTAINS}),
p1 AS (
  SELECT n.source_name, 1 AS pass, reg.* EXCLUDE (update_dt)
  FROM names n JOIN reg ON n.source_name = reg.company),
rest AS (SELECT * FROM names WHERE source_name NOT IN (SELECT source_name FROM p1)),
exact_rule AS (
  SELECT n.source_name, min(a.rule_id) AS rule_id FROM rest n
  JOIN carrier_aliases a ON NOT a.is_pattern AND a.source_name = n.source_name GROUP BY 1),
pattern_rule AS (
  SELECT n.source_name, min(a.rule_id) AS rule_id FROM rest n
  JOIN carrier_aliases a ON a.is_pattern AND regexp_matches(n.source_name, '(?i)' || a.source_name) GROUP BY 1),
target AS (
  SELECT n.source_name, coalesce(ae.target_name, ap.target_name, n.source_name) AS match_target
  FROM rest n
  LEFT JOIN exact_rule e USING (source_name) LEFT JOIN carrier_aliases ae ON ae.rule_id = e.rule_id
  LEFT JOIN pattern_rule p USING (source_name) LEFT JOIN carrier_aliases ap ON ap.rule_id = p.rule_id),
tk AS (SELECT * FROM {keyed('target', 'match_target', 'tkey')} WHERE tkey IS NOT NULL),
rk AS (SELECT * FROM {keyed('reg', 'company', 'rkey')} WHERE rkey IS NOT NULL),
p2 AS (
  SELECT tk.source_name, 2 AS pass, rk.* EXCLUDE (update_dt, rkey)
  FROM tk JOIN rk ON tk.tkey = rk.rkey),
both_passes AS (SELECT * FROM p1 UNION ALL SELECT * FROM p2),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY pass, file_id, row_idx) AS rn FROM both_passes)
  WHERE rn = 1),
mapping AS (
  SELECT c.source_name,
    CASE WHEN EXISTS (SELECT 1 FROM carrier_aliases a
                      WHERE a.is_pattern AND regexp_matches(c.source_name, '(?i)' || a.source_name))
         THEN c.source_name ELSE c.company END AS registry_name,
    c.address, c.city, c.state, c.zip, c.phone, DATE '2026-01-05' AS update_dt, c.pass
  FROM chosen c)
"""
