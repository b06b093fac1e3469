"""The analysis chain for one snapshot, built lazily and shared by the jobs.

    raw bills --prepare--> payments --+
                                      +--enrich--> enriched --usable--> grouped
    raw debts --prepare--> debts -----+                                   |
                              scaling constants --> scaled bills --> stories
                                                                         |
                                           eligible scores --> curves, searches, report

Each stage is computed at most once per ``Chain``. Stages that later steps read
several times are cut from their lineage by writing them as Parquet into the
session's ``spark.checkpoint.dir``, so a lost executor re-reads those files
rather than recomputing from the raw files.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import evaluate as ev
from payrisk.operators.debts import ENRICHMENT_COLUMNS, enrich_payments
from payrisk.operators.features import STORY_COLUMNS, add_scaled_values, scaling_params, story_table
from payrisk.operators.histories import bills_of_payers, number_histories, stories_of
from payrisk.operators.prepare import (PREPARED_PAYMENT_COLUMNS, drop_outliers, prepare_debts,
                                       prepare_payments, unnumbered_payments)
from payrisk.operators.profile import source_overview
from payrisk.operators.stories import build_grouped, default_block_rows
from payrisk.plans.materialize import materialize
from payrisk.schemas import DAYS_TO_DEBT, DEBTS_RAW, ENT, PAYMENTS_RAW, SRC
from payrisk.session import apply_recommended_conf, checkpoint_dir
from payrisk.sources.tables import (read_bill_payments, read_debt_records,
                                    read_source_codenames, require_not_null)

ENRICHED_COLUMNS = PREPARED_PAYMENT_COLUMNS + ENRICHMENT_COLUMNS
GROUPED_COLUMNS = ["pd_id", SRC, ENT, "due_date", "delay_days", "invoiced_amount",
                   "prior_credit_status_max", "story_id", "dividing_credit_status",
                   "dividing_days_to_debt"]


class Chain:
    """Stages of the analysis for the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, block_rows: int | None = None,
                 bills: DataFrame | None = None, debts_raw: DataFrame | None = None,
                 id_offset: int = 0, story_columns: list[str] = STORY_COLUMNS):
        apply_recommended_conf(spark)
        checkpoint_dir(spark)
        self.spark = spark
        self.root = root
        self._block_rows = block_rows
        self._bills = bills
        self._debts_raw = debts_raw
        self._id_offset = id_offset
        self._story_columns = story_columns

    def use(self, stage: str, df: DataFrame) -> None:
        """Take a stage from elsewhere (for example, read back from storage)."""
        self.__dict__[stage] = df

    # ------------------------------------------------------------ inputs
    @cached_property
    def raw_payments(self) -> DataFrame:
        return self._bills if self._bills is not None else read_bill_payments(self.spark, self.root)

    @cached_property
    def raw_debts(self) -> DataFrame:
        if self._debts_raw is not None:
            return self._debts_raw
        return read_debt_records(self.spark, self.root)

    @cached_property
    def codenames(self) -> DataFrame:
        return read_source_codenames(self.spark, self.root)

    # ------------------------------------------------------------ preparation
    @cached_property
    def payments(self) -> DataFrame:
        return prepare_payments(self.raw_payments, self._id_offset)

    @cached_property
    def unnumbered(self) -> DataFrame:
        return unnumbered_payments(self.raw_payments)

    @cached_property
    def valid_payments(self) -> DataFrame:
        return require_not_null(self.raw_payments, PAYMENTS_RAW, "bill_payments")

    @cached_property
    def histories(self) -> DataFrame:
        return number_histories(self.valid_payments, self._id_offset)

    @cached_property
    def valid_debts(self) -> DataFrame:
        return require_not_null(self.raw_debts, DEBTS_RAW, "debt_records")

    @cached_property
    def debts(self) -> DataFrame:
        return prepare_debts(self.raw_debts)

    @cached_property
    def enriched(self) -> DataFrame:
        return materialize(enrich_payments(self.payments, self.valid_debts).select(ENRICHED_COLUMNS),
                           "enriched")

    @cached_property
    def usable(self) -> DataFrame:
        """Usable bills with what stories need. A job that reads ``enriched`` too asks for it
        first; otherwise only these bills and columns meet the debts, and nothing is stored."""
        columns = ["pd_id", SRC, ENT, "due_date", "delay_days", "invoiced_amount"]
        if "enriched" in self.__dict__:
            bills = drop_outliers(self.enriched)
        else:
            bills = enrich_payments(drop_outliers(self.payments).select(columns), self.valid_debts)
        return bills.select(*columns, "prior_credit_status_max", *DAYS_TO_DEBT)

    @cached_property
    def block_rows(self) -> int:
        return self._block_rows or default_block_rows(self.payments)

    @cached_property
    def overview(self) -> DataFrame:
        """One row of statistics per source."""
        # Above status 4, it takes each bill's own debts to tell whether 4 is the worst to come.
        if "enriched" in self.__dict__ or not self.valid_debts.where(F.col("credit_status") > 4).isEmpty():
            return source_overview(self.enriched)
        return source_overview(self.unnumbered, self.valid_debts)

    # ------------------------------------------------------------ stories
    @cached_property
    def grouped_full(self) -> DataFrame:
        """Usable bills with divider marks, story and timeline, read from a written table."""
        return build_grouped(self.usable, self.block_rows).drop("__blk")

    @cached_property
    def grouped(self) -> DataFrame:
        return self.grouped_full.select(*GROUPED_COLUMNS, "days_since_story_begins")

    @cached_property
    def params(self) -> DataFrame:
        # Stories leave no usable bill out, so the constants need not wait for them.
        known = "grouped" in self.__dict__
        return materialize(scaling_params(self.grouped if known else drop_outliers(self.unnumbered)), "scaling")

    @cached_property
    def scaled(self) -> DataFrame:
        return add_scaled_values(self.grouped, self.params)

    @cached_property
    def stories(self) -> DataFrame:
        """One row per story, with the chain's ``story_columns``. A job that reads the bills of stories
        too asks for them first; otherwise only the stories are worked out, and no bill is stored."""
        if "grouped" in self.__dict__:
            stories = story_table(self.scaled)
        else:
            stories = stories_of(self.valid_payments, self.histories, self.valid_debts, self.params)
        return materialize(stories.select(self._story_columns), "stories")

    def scaled_bills_of(self, chosen: DataFrame) -> DataFrame:
        """``scaled`` for the payers of some stories: the bills of all others are left alone."""
        if "grouped" in self.__dict__:
            return self.scaled
        return add_scaled_values(bills_of_payers(self.valid_payments, self.histories, self.valid_debts, chosen),
                                 self.params)

    # ------------------------------------------------------------ evaluation
    @cached_property
    def eligible(self) -> DataFrame:
        # Quickly told from the stored stories, which take less room.
        return ev.eligible_scores(self.stories)

    @cached_property
    def scored(self) -> DataFrame:
        return ev.labelled(self.eligible)

    @cached_property
    def rates(self) -> DataFrame:
        # Two rows per source, joined by every round of the threshold searches.
        return materialize(ev.story_risk_rate(self.stories), "risk-rates")

    @cached_property
    def score_stats(self) -> DataFrame:
        return materialize(ev.score_stats(self.eligible), "score-stats")

    @cached_property
    def predictor_stats(self) -> DataFrame:
        """``score_stats`` with the medians, which only reports show: they need the scores sorted."""
        return materialize(ev.predictor_stats(self.eligible, stats=self.score_stats), "predictor-stats")

    @cached_property
    def bounds(self) -> DataFrame:
        return ev.group_bounds(self.stories, self.score_stats)

    @cached_property
    def roc_swept(self) -> DataFrame:
        return materialize(ev.confusion_sweep(self.scored, self.bounds), "roc-sweep")

    @cached_property
    def roc_auc(self) -> DataFrame:
        return ev.roc_auc(ev.roc_curve(self.roc_swept))

    @cached_property
    def f1_best(self) -> DataFrame:
        return ev.refine_best(self.scored, self.bounds, self.rates, "f1") \
            .withColumnRenamed("best_value", "f1_best") \
            .withColumnRenamed("best_threshold", "f1_best_threshold")

    def slope_sign_f1(self) -> DataFrame:
        slopes = self.bounds.where(F.col("predictor").isin(*ev.SLOPE_PREDICTORS))
        m = ev.threshold_metrics(self.scored.where(F.col("predictor").isin(*ev.SLOPE_PREDICTORS)),
                                 slopes, self.rates, 0.0, round_scores=12)
        return m.select(*ev.GROUP, F.col("f1").alias("f1_at_zero"))
