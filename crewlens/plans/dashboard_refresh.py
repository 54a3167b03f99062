"""Refresh the tables used by the three dashboard pages."""

from functools import partial

from pyspark.sql import DataFrame

from crewlens.dashboard import diversity, turnover, wellbeing
from crewlens.dashboard.headline import headline_figures
from crewlens.domain import SCORE_COLUMNS
from crewlens.session import run_concurrently
from crewlens.sources.scratch import materialize
from crewlens.sources.store import TableStore
from crewlens.warehouse.workforce import PLACEMENT_COLUMNS, Workforce

HEADLINE = "headline"

# Table names are prefixed with the dashboard page that displays them.
TABLES = {
    HEADLINE: headline_figures,
    "diversity_parity": diversity.gender_parity,
    "diversity_pay_gap": diversity.gender_pay_gap,
    "diversity_progression": diversity.gender_progression,
    "diversity_composition": diversity.workforce_composition,
    "diversity_retirement": diversity.retirement_exposure,
    "wellbeing_initiative": wellbeing.initiative_impact,
    "wellbeing_split": wellbeing.satisfaction_split,
    "wellbeing_segments": wellbeing.satisfaction_by_segment,
    "wellbeing_performance": wellbeing.satisfaction_vs_performance,
    "wellbeing_raises": wellbeing.pay_vs_performance,
    "decision_commute": turnover.commute_effect,
    "decision_turnover": turnover.turnover_by_segment,
    "decision_early_exits": turnover.early_exit_share,
    "decision_salaries": turnover.salary_distribution,
}
SURVEY_PAIR_TABLES = (HEADLINE, "wellbeing_initiative")

# Source columns for all of the dashboard's derived bands, labels and flags.
COLUMNS = (
    *PLACEMENT_COLUMNS,
    *SCORE_COLUMNS,
    "age",
    "attrition",
    "distance_from_home",
    "gender",
    "monthly_income",
    "percent_salary_hike",
    "performance_rating",
    "years_at_company",
    "years_in_current_role",
    "years_since_last_promotion",
)


def refresh_dashboard(workforce: Workforce, output_dir: str) -> DataFrame:
    """Recompute all dashboard tables from one workforce snapshot and return the headline metrics.

    The new tables are published together, so the pages stay consistent with each other.
    """
    with TableStore(workforce.spark, output_dir).release() as release:
        snapshot = workforce.frozen(*COLUMNS)

        def write_survey_pair_tables() -> None:
            pairs = materialize(snapshot.pairs().drop(*PLACEMENT_COLUMNS))
            release.write_all(
                {
                    name: partial(TABLES[name], snapshot, pairs)
                    for name in SURVEY_PAIR_TABLES
                }
            )

        other_tables = {
            name: partial(TABLES[name], snapshot)
            for name in TABLES
            if name not in SURVEY_PAIR_TABLES
        }
        run_concurrently(
            workforce.spark,
            [write_survey_pair_tables, partial(release.write_all, other_tables)],
        )
    return release.read(HEADLINE)
