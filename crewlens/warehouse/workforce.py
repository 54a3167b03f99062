"""Workforce data access for views, measures and models, backed by a warehouse or a staged extract.

Callers specify the warehouse columns they need. Spark has no key constraints and cannot eliminate
an unused join, so this lets a `Warehouse` join only the required tables and a `StagedWorkforce`
shuffle only the required fields. Every result starts with `employee_number`.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from datetime import date
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.domain import (
    AS_OF,
    BASELINE_WAVE,
    FOLLOW_UP_WAVE,
    EMPLOYEE_NUMBER,
    SCORE_COLUMNS,
    SCORES,
)
from crewlens.operators.joins import Lookup, salted_join, compute_salt_counts
from crewlens.operators.keys import latest_per_key
from crewlens.operators.reshaping import union_with_label
from crewlens.sources.scratch import materialize
from crewlens.sources.store import Tables, TableStore
from crewlens.sources.tables import read_table
from crewlens.warehouse import history, model
from crewlens.warehouse.derived import derive_columns, source_fields
from crewlens.warehouse.intake import accepted_employees

PLACEMENT_COLUMNS = ("department_name", "job_role_name")
IS_PLACED = " AND ".join(f"{name} IS NOT NULL" for name in PLACEMENT_COLUMNS)


class Workforce(ABC):
    spark: SparkSession

    # Salt counts for skewed respondent join keys; None if they must be computed first.
    salts: Mapping[int, int] | None = None

    @abstractmethod
    def employees(self, *columns: str) -> DataFrame:
        """Return one row per current or former employee."""

    @abstractmethod
    def responses(self, *columns: str) -> DataFrame:
        """Return responses from all waves: `survey_type`, scores and the respondent's `columns`."""

    @abstractmethod
    def answers_before(self, *columns: str) -> DataFrame:
        """Return one set of pre-initiative scores per employee, with their `columns`."""

    @abstractmethod
    def answers_after(self) -> DataFrame:
        """Return the post-initiative scores. An employee may have multiple responses."""

    def frozen(self, *columns: str) -> "Workforce":
        """Return a snapshot whose `columns` (all by default) are immutable and cheap to reread."""
        return self

    def active(self, *columns: str) -> DataFrame:
        """Return the employees who have not left."""
        active_df = self.employees("attrition_flag", *columns).filter(
            "attrition_flag = 0"
        )
        return active_df.select(*_with_employee_number(columns))

    def placed(self, *columns: str) -> DataFrame:
        """Return the employees with a known department, role and level."""
        return (
            self.employees(*PLACEMENT_COLUMNS, *columns)
            .filter(IS_PLACED)
            .select(*_with_employee_number(columns))
        )

    def pairs(self, *columns: str) -> DataFrame:
        """Join each post-initiative response to the employee's pre-initiative response.

        Score columns are named `env_sat_before`, `env_sat_after` and so on. Department and role are
        always included, and employees missing either are dropped.
        """
        before_df = _suffix_score_columns(
            self.answers_before(*PLACEMENT_COLUMNS, *columns).filter(IS_PLACED),
            "before",
        )
        after_df = _suffix_score_columns(self.answers_after(), "after")
        return salted_join(after_df, before_df, [EMPLOYEE_NUMBER], salts=self.salts)


class StagedWorkforce(Workforce):
    """A workforce that queries a staged extract and survey directly, without a warehouse load."""

    def __init__(
        self,
        extract_df: DataFrame,
        survey_df: DataFrame | None = None,
        as_of: date = AS_OF,
    ):
        self.spark = extract_df.sparkSession
        self._extract = extract_df
        self._survey = survey_df
        self._as_of = as_of

    def employees(self, *columns: str) -> DataFrame:
        return derive_columns(
            self._records(source_fields(columns)),
            _with_employee_number(columns),
            self._as_of,
        )

    def responses(self, *columns: str) -> DataFrame:
        employees_df = self.employees("attrition_flag", *SCORE_COLUMNS, *columns)
        baseline_df = employees_df.filter("attrition_flag = 0").select(
            EMPLOYEE_NUMBER, *SCORE_COLUMNS, *columns
        )
        follow_up_df = salted_join(
            self.answers_after(),
            employees_df.select(EMPLOYEE_NUMBER, *columns),
            [EMPLOYEE_NUMBER],
        )
        return union_with_label(
            {BASELINE_WAVE: baseline_df, FOLLOW_UP_WAVE: follow_up_df}, "survey_type"
        )

    def answers_before(self, *columns: str) -> DataFrame:
        return self.active(*SCORE_COLUMNS, *columns)

    def answers_after(self) -> DataFrame:
        if self._survey is None:
            raise ValueError("This workforce was opened without its follow-up survey")
        return self._survey.filter("datasurvey IS NOT NULL").select(
            EMPLOYEE_NUMBER, *SCORE_COLUMNS
        )

    def frozen(self, *columns: str) -> Workforce:
        records_df = materialize(self._records(source_fields(columns) or None))
        return _AcceptedWorkforce(records_df, self._survey, self._as_of)

    def _records(self, fields: Collection[str] | None) -> DataFrame:
        return accepted_employees(self._extract, fields)


class _AcceptedWorkforce(StagedWorkforce):
    """A staged workforce whose extract has already passed intake validation."""

    def frozen(self, *columns: str) -> Workforce:
        return self

    def _records(self, fields: Collection[str] | None) -> DataFrame:
        return self._extract


class Warehouse(Workforce):
    """One release of a stored warehouse. `before` and `after` select the waves to compare."""

    def __init__(
        self, tables: Tables, before: str = BASELINE_WAVE, after: str = FOLLOW_UP_WAVE
    ):
        self.spark = tables.spark
        self.tables = tables
        self.before, self.after = before, after
        self.table = cache(tables.read)
        self._dimensions = {
            name: Lookup(self.table(name))
            for name in (model.DEPARTMENT, model.JOB_ROLE)
        }

    @classmethod
    def open(cls, spark: SparkSession, warehouse_dir: str, **waves: str) -> "Warehouse":
        return cls(TableStore(spark, warehouse_dir).current(), **waves)

    def employees(self, *columns: str) -> DataFrame:
        df = self.table(model.EMPLOYEE)
        for table_name, join_key in model.joins_for(columns):
            if table_name in self._dimensions:
                df = self.with_members(df, table_name)
            else:
                # Force a sort-merge join: these tables compress so well that Spark would
                # otherwise broadcast millions of rows.
                df = df.join(self.table(table_name).hint("merge"), join_key, "left")
        return df.select(*_with_employee_number(columns))

    def with_members(self, fact_df: DataFrame, *dimensions: str) -> DataFrame:
        """Join the given dimensions (department or job role) to `fact_df` on their IDs."""
        for name in dimensions:
            fact_df = self._dimensions[name].attach(fact_df, model.COLUMNS[name][:1])
        return fact_df

    @property
    def buckets(self) -> int:
        return self.tables.layout(model.EMPLOYEE).buckets

    @cached_property
    def history(self) -> DataFrame:
        return history.read_waves(self.tables)

    @cached_property
    def salts(self) -> Mapping[int, int]:
        return compute_salt_counts(self.table(history.ANSWER_COUNTS))

    def responses(self, *columns: str) -> DataFrame:
        responses_df = self.history.select(
            "survey_type", EMPLOYEE_NUMBER, *SCORE_COLUMNS
        )
        return salted_join(
            responses_df, self.employees(*columns), [EMPLOYEE_NUMBER], salts=self.salts
        )

    def answers_before(self, *columns: str) -> DataFrame:
        # Keep only the latest response per employee to avoid a many-to-many join between waves.
        order_column = history.HISTORY_KEY
        responses_df = self._wave(self.before, order_column)
        # Repartition to match the employee buckets. If any keys are skewed, deduplicate first.
        if self.salts:
            latest_df = latest_per_key(
                responses_df, [EMPLOYEE_NUMBER], [order_column]
            ).repartition(self.buckets, EMPLOYEE_NUMBER)
        else:
            latest_df = latest_per_key(
                responses_df.repartition(self.buckets, EMPLOYEE_NUMBER),
                [EMPLOYEE_NUMBER],
                [order_column],
            )
        return self.employees(*columns).join(
            latest_df.drop(order_column).hint("merge"), EMPLOYEE_NUMBER
        )

    def answers_after(self) -> DataFrame:
        return self._wave(self.after)

    def _wave(self, wave_name: str, *columns: str) -> DataFrame:
        in_wave = F.col(history.WAVE) == history.wave_folder(wave_name)
        return (
            self.table(history.HISTORY)
            .filter(in_wave)
            .select(EMPLOYEE_NUMBER, *SCORE_COLUMNS, *columns)
        )


def staged_workforce(spark: SparkSession, data_dir: str) -> Workforce:
    """Build a workforce from the staged extract in `data_dir`."""
    return StagedWorkforce(read_table(spark, data_dir, "stg_employee_raw"))


def surveyed_workforce(spark: SparkSession, data_dir: str) -> Workforce:
    """Build a workforce from the staged extract and follow-up survey in `data_dir`."""
    extract_df = read_table(spark, data_dir, "stg_employee_raw")
    return StagedWorkforce(extract_df, read_table(spark, data_dir, "stg_survey_raw"))


def _with_employee_number(columns: Collection[str]) -> list[str]:
    return list(dict.fromkeys((EMPLOYEE_NUMBER, *columns)))


def _suffix_score_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed({s.column: f"{s.short}_{suffix}" for s in SCORES})
