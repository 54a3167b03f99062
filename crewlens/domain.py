"""Business constants shared by every job: the reporting date, the survey waves and the scores."""

from datetime import date
from typing import NamedTuple

# Reference date for ages and tenures in the extract. Jobs never use the system date, so derived
# attributes such as generation stay the same across reruns.
AS_OF = date(2026, 1, 22)

RETIREMENT_AGE = 60
RETIREMENT_HORIZON = 5

# Gender values that the parity and pay-gap metrics match exactly.
FEMALE, MALE = "Female", "Male"

# Names of the survey waves before and after the workplace initiative.
BASELINE_WAVE = "BASELINE"
FOLLOW_UP_WAVE = "POST_PINGPONG"

# Likert scale bounds and labels.
SCALE_MIN, SCALE_MAX = 1, 4
SATISFACTION_LABELS = ("Low", "Medium", "High", "Very High")
WORK_LIFE_LABELS = ("Bad", "Good", "Better", "Best")


class Score(NamedTuple):
    """Metadata for a survey question: column name, prefix in views, report title and labels."""

    column: str
    short: str
    title: str
    labels: tuple[str, ...] = SATISFACTION_LABELS


ENVIRONMENT = Score("environment_satisfaction", "env_sat", "Environment Satisfaction")
INVOLVEMENT = Score("job_involvement", "job_inv", "Job Involvement")
JOB_SATISFACTION = Score("job_satisfaction", "job_sat", "Job Satisfaction")
RELATIONSHIP = Score(
    "relationship_satisfaction", "rel_sat", "Relationship Satisfaction"
)
WORK_LIFE = Score("work_life_balance", "wlb", "Work Life Balance", WORK_LIFE_LABELS)

SCORES = (ENVIRONMENT, INVOLVEMENT, JOB_SATISFACTION, RELATIONSHIP, WORK_LIFE)
SCORE_COLUMNS = tuple(score.column for score in SCORES)

# The scores that are also reported on a 0-100 scale.
PERCENT_SCORES = (ENVIRONMENT, JOB_SATISFACTION)

# The natural key of an employee in every table.
EMPLOYEE_NUMBER = "employee_number"
