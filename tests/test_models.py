"""Test models against NumPy reference implementations and on the holdout set."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crewlens.domain import SCORE_COLUMNS
from crewlens.exploration.queries import approx_income_quantiles
from crewlens.models import fitting, income, jobs, odds, queries, risk
from crewlens.models.segments import segment_employees
from crewlens.sources.schemas import EMPLOYEE
from crewlens.sources.store import TableStore
from crewlens.sources.tables import table_path
from crewlens.warehouse.workforce import StagedWorkforce, staged_workforce
from tests.helpers import assert_same_rows, run_sql
from tests.sample_data import employee, create_dataframe


@pytest.fixture(scope="module")
def people(data_dir) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, "profiles")
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module")
def workforce(spark, data_dir):
    return staged_workforce(spark, data_dir).frozen()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positive_scores = scores[labels == 1].to_numpy(float)
    negative_scores = scores[labels == 0].to_numpy(float)
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_odds_ratios_match_newtons_method(workforce, people):
    training_pdf = people.assign(
        over_time=people.over_time == "Yes", monthly_income=people.monthly_income / 1000
    ).dropna(subset=list(odds.TERMS))
    training_pdf = training_pdf[
        training_pdf[list(odds.SCORE_TERMS)].isin([1, 2, 3, 4]).all(axis=1)
    ]
    x = np.column_stack(
        [np.ones(len(training_pdf)), training_pdf[list(odds.TERMS)].to_numpy(float)]
    )
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            x.T * (p * (1 - p)) @ x, x.T @ (training_pdf.attrition_flag - p)
        )
    odds_ratios = zip(("intercept", *odds.TERMS), np.exp(weights).tolist(), strict=True)
    expected = [(term, len(training_pdf), ratio) for term, ratio in odds_ratios]
    assert_same_rows(odds.compute_attrition_odds_ratios(workforce), expected)


def test_logistic_fit_warns_when_not_converged(spark):
    df = create_dataframe(
        spark, "x double, y int", [(0.0, 0), (1.0, 0), (2.0, 1), (3.0, 1)]
    )
    with pytest.warns(fitting.NotConverged):
        fit = fitting.fit_logistic(df, "y", ["x"], max_iterations=2)
    assert not fit.is_settled and not fit.is_determined


def test_adjusted_pay_gap_matches_dummy_variable_regression(spark, data_dir, people):
    eligible_pdf = people.query(
        "attrition_flag == 0 and has_role and monthly_income > 0"
    )
    eligible_pdf = eligible_pdf[eligible_pdf.gender.isin(["Female", "Male"])]
    department = eligible_pdf.department.mode()[0]
    department_pdf = eligible_pdf[eligible_pdf.department == department]
    dummies = pd.get_dummies(
        department_pdf.job_role_name + "/" + department_pdf.job_level.astype(str)
    )
    design_matrix = np.column_stack(
        [department_pdf.gender == "Female", dummies]
    ).astype(float)
    coefficient = np.linalg.lstsq(design_matrix, np.log(department_pdf.monthly_income))[
        0
    ][0]
    gap = (
        queries.adjusted_pay_gap(spark, data_dir)
        .filter(F.col("department") == department)
        .first()
    )
    assert gap.adjusted_ratio == pytest.approx(np.exp(coefficient), rel=1e-9)


def test_risk_model_beats_overtime_baseline_on_holdout_and_is_calibrated(
    spark, workforce, people, tmp_path
):
    scores_pdf = jobs.score_attrition_risk(workforce, str(tmp_path)).toPandas()
    assert sorted(scores_pdf.employee_number) == sorted(people.employee_number)
    assert scores_pdf.risk.between(0, 1).all()
    holdout_pdf = scores_pdf[scores_pdf.is_holdout].merge(
        people[["employee_number", "over_time"]]
    )
    model_auc = area_under_curve(holdout_pdf.risk, holdout_pdf.attrition_flag)
    overtime_auc = area_under_curve(
        holdout_pdf.over_time == "Yes", holdout_pdf.attrition_flag
    )
    assert model_auc >= overtime_auc + 0.05
    assert holdout_pdf.risk.mean() == pytest.approx(
        holdout_pdf.attrition_flag.mean(), abs=0.04
    )

    report = TableStore(spark, str(tmp_path)).read(jobs.RISK_QUALITY).collect()
    reported_aucs = {row.ranking: row.auc for row in report}
    assert reported_aucs == pytest.approx(
        {"model": model_auc, "overtime": overtime_auc}, abs=1e-12
    )


def test_risk_explanations_identify_attrition_drivers(spark):
    # Synthetic data where overtime is the only driver of attrition.
    employees = []
    for number in range(600):
        overtime, is_leaver = (
            ("Yes", number % 3 > 0) if number % 2 else ("No", number % 21 == 0)
        )
        employees.append(
            employee(number, over_time=overtime, attrition="Yes" if is_leaver else "No")
        )
    inputs_df = risk.risk_inputs(
        StagedWorkforce(create_dataframe(spark, EMPLOYEE, employees))
    )
    explanations_pdf = risk.explain_risk(
        risk.RiskModel.fit(inputs_df).score(inputs_df)
    ).toPandas()
    active_ids = {
        row["employee_number"] for row in employees if row["attrition"] == "No"
    }
    assert sorted(explanations_pdf.employee_number) == sorted(active_ids)
    overtime_pdf = explanations_pdf[explanations_pdf.employee_number % 2 == 1]
    assert set(overtime_pdf.factor + "=" + overtime_pdf.factor_value) == {
        "over_time=Yes"
    }
    assert (overtime_pdf.odds_multiplier > 2).all()
    assert explanations_pdf.drop(overtime_pdf.index).factor.isna().all()


def test_income_model_beats_job_level_median_baseline(
    spark, workforce, people, tmp_path
):
    scores_pdf = jobs.score_expected_income(workforce, str(tmp_path)).toPandas()
    assert len(scores_pdf) == len(people)
    eligible_pdf = scores_pdf[scores_pdf.monthly_income > 0].merge(
        people[["employee_number", "job_level"]]
    )
    job_level = eligible_pdf.job_level.fillna(-1)
    baseline = job_level.map(
        eligible_pdf[~eligible_pdf.is_holdout]
        .groupby(job_level)
        .monthly_income.median()
    )
    model_error, baseline_error = (
        (prediction / eligible_pdf.monthly_income - 1)[eligible_pdf.is_holdout]
        .abs()
        .median()
        for prediction in (eligible_pdf.expected_income, baseline)
    )
    assert model_error < baseline_error

    report = TableStore(spark, str(tmp_path)).read(jobs.INCOME_QUALITY).first()
    expected = (eligible_pdf.is_holdout.sum(), model_error, baseline_error)
    assert tuple(report) == pytest.approx(expected, abs=0.002)


@pytest.mark.parametrize(
    ("prepare", "model", "target", "estimate"),
    [
        (risk.risk_inputs, risk.RiskModel, "attrition_flag", "risk"),
        (income.income_inputs, income.IncomeModel, "monthly_income", "expected_income"),
    ],
)
def test_holdout_targets_do_not_leak_into_predictions(
    workforce, prepare, model, target, estimate
):
    inputs_df = prepare(workforce)
    altered_df = inputs_df.withColumn(target, F.expr(f"if(is_holdout, 1, {target})"))
    assert_same_rows(
        *(
            model.fit(df).score(df).select("employee_number", estimate)
            for df in (inputs_df, altered_df)
        )
    )


def test_segments_have_lower_inertia_than_total_score_bins(workforce):
    segments_pdf = segment_employees(workforce).toPandas()
    scores_pdf = segments_pdf[list(SCORE_COLUMNS)].astype(float)
    totals = scores_pdf.sum(axis=1)

    def compute_squared_distances(labels) -> pd.Series:
        return ((scores_pdf - scores_pdf.groupby(labels).transform("mean")) ** 2).sum(
            axis=1
        )

    assert np.allclose(
        segments_pdf.distance**2, compute_squared_distances(segments_pdf.segment_no)
    )
    assert (segments_pdf.distance**2).sum() < compute_squared_distances(
        np.digitize(totals, [12, 14, 16])
    ).sum()
    mean_totals = totals.groupby(segments_pdf.segment_no).mean()
    assert (
        list(mean_totals.index) == [1, 2, 3, 4] and mean_totals.is_monotonic_increasing
    )
    assert segments_pdf.groupby(list(SCORE_COLUMNS)).segment_no.nunique().max() == 1


def test_approx_income_quantiles_are_within_rank_tolerance(spark, data_dir):
    extract_pdf = pd.read_parquet(table_path(data_dir, "stg_employee_raw"))
    income_pdf = extract_pdf.dropna(subset="monthly_income")
    incomes_by_group = {("overall", "all"): income_pdf.monthly_income}
    for department, incomes in income_pdf.groupby(
        "department", dropna=False
    ).monthly_income:
        incomes_by_group["department", None if pd.isna(department) else department] = (
            incomes
        )
    estimates = approx_income_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(incomes_by_group)
    for row in estimates:
        incomes = incomes_by_group[row.dimension, row.segment]
        min_rank = (incomes < row.income).sum() + 1
        max_rank = (incomes <= row.income).sum()
        tolerance = 0.01 * row.n + 1
        assert row.n == len(incomes) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row.n * row.percent_point / 100
            <= max_rank + tolerance
        )


@pytest.mark.filterwarnings("ignore::crewlens.models.fitting.NotConverged")
@pytest.mark.parametrize("case", ["odd", "empty", "nobody_left", "separable"])
def test_models_handle_degenerate_data(spark, odd_dir, tmp_path, case):
    employees_by_case = {
        "empty": [],
        "nobody_left": [
            employee(1),
            employee(5, monthly_income=None, job_role="Unseen"),
        ],
        "separable": [
            employee(n, distance_from_home=n, attrition="Yes" if n > 6 else "No")
            for n in range(12)
        ],
    }
    if case == "odd":
        workforce = staged_workforce(spark, odd_dir).frozen()
    else:
        workforce = StagedWorkforce(
            create_dataframe(spark, EMPLOYEE, employees_by_case[case])
        ).frozen()
    employee_count = workforce.employees().count()

    risks_df = jobs.score_attrition_risk(workforce, str(tmp_path))
    assert risks_df.filter("risk BETWEEN 0 AND 1").count() == employee_count
    incomes_df = jobs.score_expected_income(workforce, str(tmp_path))
    assert (
        incomes_df.filter("expected_income > 0 AND expected_income < 1e12").count()
        == employee_count
    )
    assert odds.compute_attrition_odds_ratios(workforce).count() == 9
    segments_df = segment_employees(workforce)
    assert (
        segments_df.filter("NOT segment_no BETWEEN 1 AND 4 OR isnan(distance)").count()
        == 0
    )
