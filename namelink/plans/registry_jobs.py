"""Jobs over the landed registry rows: cleaning steps, type filters, registry keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.functions import cleaning as C
from namelink.operators import registry as RG
from namelink.operators.aliases import dangling_aliases as find_dangling_aliases
from namelink.plans import duck_sql
from namelink.plans.context import MatchContext
from namelink.session import output_root
from namelink.sources.sinks import publish
from namelink.sources.tables import read_table, stopword_list

_IDS = ("file_id", "row_idx")


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registry_rows")


def clean_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows with every text field cleaned for publishing."""
    return RG.clean_registry(_rows(spark, folder))


def strip_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Registry text fields without surrounding whitespace."""
    df = _rows(spark, folder)
    return df.select(*_IDS, *[C.strip_strings(c).alias(c) for c in C.REGISTRY_COLUMNS])


def _one_field(spark: SparkSession, folder: str, col: str, fn) -> DataFrame:
    df = _rows(spark, folder).select(*_IDS, col)
    return df.select(*_IDS, F.col(col).alias(f"{col}_raw"), fn(F.col(col)).alias(col))


def clean_state(spark: SparkSession, folder: str) -> DataFrame:
    """State field standardised to two upper-case letters where it has them."""
    return _one_field(spark, folder, "state", C.clean_state)


def clean_zip(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP field standardised to 5 or 5+4 digits."""
    return _one_field(spark, folder, "zip", C.clean_zip)


def clean_identifier(spark: SparkSession, folder: str) -> DataFrame:
    """NAIC code reduced to its first run of digits."""
    return _one_field(spark, folder, "naic", C.clean_identifier)


def truncate_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Registry text fields cut to the published widths."""
    df = _rows(spark, folder)
    return df.select(*_IDS, *[C.truncate(c, C.FIELD_WIDTHS[c]).alias(c) for c in C.REGISTRY_COLUMNS])


def nullify_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Placeholder texts for missing values turned into NULL."""
    df = _rows(spark, folder)
    return df.select(*_IDS, *[C.nullify_tokens(c).alias(c) for c in C.REGISTRY_COLUMNS])


def filter_type_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows whose company type mentions property and casualty in any case."""
    return RG.filter_type_contains(clean_registry(spark, folder))


def filter_type_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows whose company type is exactly the property and casualty label."""
    return RG.filter_type_equals(clean_registry(spark, folder))


def normalize_registry_names(spark: SparkSession, folder: str) -> DataFrame:
    """Key of every distinct cleaned company name."""
    return RG.registry_names(clean_registry(spark, folder), stopword_list(spark, folder))


def consolidated_registry(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per property and casualty company, merged from all lists and written as a table."""
    ctx = MatchContext(spark, folder)
    return publish(RG.consolidate_companies(ctx.registry_contains, ctx.stopwords), f"{output_root(spark)}/consolidated_registry")


def registry_key_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Keys shared by several company names, which make matches fan out."""
    return RG.registry_key_groups(clean_registry(spark, folder), stopword_list(spark, folder))


def dangling_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Alias rules whose target names no company of the contains-filtered registry."""
    ctx = MatchContext(spark, folder)
    keys = RG.registry_names(ctx.registry_contains, ctx.stopwords)
    return find_dangling_aliases(ctx.aliases, keys, ctx.stopwords)


# Reference SQL (DuckDB, input tables registered as views) stating what each job returns.
_D = duck_sql
CLEAN_REGISTRY_SQL = f"SELECT * FROM {_D.CLEAN_REGISTRY}"
STRIP_STRINGS_SQL = (
    "SELECT file_id, row_idx, " + ", ".join(f"{_D.strip(c)} AS {c}" for c in _D.REGISTRY_TEXT) + " FROM registry_rows"
)
CLEAN_STATE_SQL = (
    "SELECT file_id, row_idx, state AS state_raw, "
    "coalesce(upper(nullif(regexp_extract(state, '[A-Za-z]{2}'), '')), state) AS state FROM registry_rows"
)
CLEAN_ZIP_SQL = (
    "SELECT file_id, row_idx, zip AS zip_raw, nullif(regexp_extract(zip, '[0-9]{5}(-[0-9]{4})?'), '') AS zip "
    "FROM registry_rows"
)
CLEAN_IDENTIFIER_SQL = (
    "SELECT file_id, row_idx, naic AS naic_raw, nullif(regexp_extract(naic, '[0-9]+'), '') AS naic FROM registry_rows"
)
TRUNCATE_FIELDS_SQL = (
    "SELECT file_id, row_idx, "
    + ", ".join(f"substr({c}, 1, {_D.WIDTHS[c]}) AS {c}" for c in _D.REGISTRY_TEXT)
    + " FROM registry_rows"
)
NULLIFY_TOKENS_SQL = (
    "SELECT file_id, row_idx, "
    + ", ".join(f"CASE WHEN {c} IN {_D.MISSING} THEN NULL ELSE {c} END AS {c}" for c in _D.REGISTRY_TEXT)
    + " FROM registry_rows"
)
FILTER_TYPE_CONTAINS_SQL = f"SELECT * FROM {_D.PC_CONTAINS}"
FILTER_TYPE_EQUALS_SQL = f"SELECT * FROM {_D.PC_EQUALS}"
_REG_NAMES = _D.keyed(f"(SELECT DISTINCT company FROM {_D.CLEAN_REGISTRY} WHERE company IS NOT NULL)", "company")
NORMALIZE_REGISTRY_NAMES_SQL = f"SELECT company, name_key FROM {_REG_NAMES}"
REGISTRY_KEY_GROUPS_SQL = f"""
SELECT k.name_key, count(DISTINCT c.company)::BIGINT AS n_companies, count(*)::BIGINT AS n_rows,
       min(c.company) AS min_company
FROM {_D.CLEAN_REGISTRY} c JOIN {_REG_NAMES} k ON c.company = k.company
WHERE k.name_key IS NOT NULL
GROUP BY k.name_key HAVING count(DISTINCT c.company) >= 2
"""
DANGLING_ALIASES_SQL = f"""
WITH rk AS (
  SELECT DISTINCT name_key FROM {_D.keyed(f"(SELECT DISTINCT company FROM {_D.PC_CONTAINS} WHERE company IS NOT NULL)",
                                          "company")}
  WHERE name_key IS NOT NULL),
ak AS (SELECT * FROM {_D.keyed("carrier_aliases", "target_name", "tkey")})
SELECT rule_id, target_name FROM ak WHERE tkey IS NULL OR tkey NOT IN (SELECT name_key FROM rk)
"""
