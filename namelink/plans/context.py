"""Shared building blocks of the jobs: inputs read once per job and the matcher stages."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.operators import carriers as CR
from namelink.operators import registry as RG
from namelink.operators import tiers as T
from namelink.operators.curation import prepare_overrides
from namelink.operators.two_pass import two_pass_mapping
from namelink.session import write_stage
from namelink.sources.tables import read_table, stopword_list

# Run date and time of the daily jobs when the caller gives none.
DEFAULT_RUN_DATE = "2026-01-05"
DEFAULT_RUN_TIME = "2026-01-05T00:00:00Z"


class MatchContext:
    """Lazily built inputs and stages over the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE,
                 run_time: str = DEFAULT_RUN_TIME, cfg: T.TierConfig | None = None,
                 names: DataFrame | None = None):
        self.spark = spark
        self._names = names
        self.folder = folder
        self.run_date = run_date
        self.run_time = run_time
        self.cfg = cfg or T.TierConfig()

    def table(self, name: str, columns=None) -> DataFrame:
        return read_table(self.spark, self.folder, name, columns)

    def materialize(self, df: DataFrame, name: str = "stage") -> DataFrame:
        """Write ``df`` once as Parquet in a new folder below the shared checkpoint folder and read it back.

        Used for tables that several later stages read (keyed names, best
        matches): they are computed once, the lineage is cut so a lost
        executor re-reads them instead of recomputing the whole plan, and the
        planner sees their real size when choosing join strategies.
        """
        return write_stage(df, name, compression="none")

    # -- inputs ---------------------------------------------------------
    @cached_property
    def stopwords(self) -> list[str]:
        return stopword_list(self.spark, self.folder, batch=1)

    @cached_property
    def records(self) -> DataFrame:
        return self.table("carrier_records")

    @cached_property
    def aliases(self) -> DataFrame:
        return self.table("carrier_aliases", ["rule_id", "source_name", "target_name", "is_pattern"])

    @cached_property
    def registry(self) -> DataFrame:
        """Cleaned registry rows."""
        return RG.clean_registry(self.table("registry_rows"))

    @cached_property
    def registry_contains(self) -> DataFrame:
        return RG.filter_type_contains(self.registry)

    @cached_property
    def registry_equals(self) -> DataFrame:
        return RG.filter_type_equals(self.registry)

    @cached_property
    def names(self) -> DataFrame:
        """Distinct non-NULL carrier names (or the names given to the constructor)."""
        if self._names is not None:
            return self._names.select("source_name")
        return self.source_keyed.select("source_name")

    @cached_property
    def name_counts(self) -> DataFrame:
        return CR.name_record_counts(self.records.select("carrier_name", "record_id"))

    @cached_property
    def source_keyed(self) -> DataFrame:
        """``(source_name, source_key)`` for every distinct carrier name."""
        names = (
            self._names.select("source_name") if self._names is not None
            else CR.distinct_names(self.records.select("carrier_name"))
        )
        return self.materialize(
            CR.keyed_names(names, self.stopwords).withColumnRenamed("name_key", "source_key"), "source-keys"
        )

    @cached_property
    def tiered_registry(self) -> DataFrame:
        """``(registry_name, registry_key)`` for distinct companies of the equals-filtered registry."""
        return self.materialize(
            RG.registry_names(self.registry_equals, self.stopwords).select(
                F.col("company").alias("registry_name"), F.col("name_key").alias("registry_key")
            ),
            "registry-keys",
        )

    @cached_property
    def overrides(self):
        return prepare_overrides(self.table("name_overrides"), self.run_time)

    # -- tiered matcher -------------------------------------------------
    @cached_property
    def tiers(self) -> T.TierResult:
        return T.run_tiers(self.source_keyed, self.tiered_registry, self.cfg)

    @cached_property
    def best(self) -> DataFrame:
        return self.materialize(self.tiers.best(), "best-matches")

    @cached_property
    def accepted(self) -> DataFrame:
        """The best matches that reach the threshold, which need only the pairs that reach it."""
        pairs = self.tiers.pairs_from(self.cfg.threshold)
        return self.materialize(T.accept_threshold(T.best_match(pairs), self.cfg.threshold), "accepted-matches")

    @cached_property
    def overridden(self) -> DataFrame:
        return T.match_overrides(self.source_keyed, self.overrides.valid)

    @cached_property
    def final(self) -> DataFrame:
        return self.materialize(T.final_matches(self.overridden, self.accepted), "final-matches")

    # -- two-pass matcher -----------------------------------------------
    @cached_property
    def two_pass(self) -> DataFrame:
        return two_pass_mapping(self.names, self.registry_contains, self.aliases, self.stopwords,
                                self.run_date)
