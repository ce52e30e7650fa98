"""Detect mistyped salary overrides using a simple model of expected salary.

Log salary is modelled as the department mean (or the overall mean for an unknown department) plus a hire-year cohort
effect, if significant. The model is fitted on employees without an override, aggregated to sufficient statistics per
department and year, so training takes a single pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from emenda.operators.layer import Layer
from emenda.operators.reconcile import overlay
from emenda.plans.keyed import aggregate, join_lookup
from emenda.plans.staging import stage, stage_with_metrics

# Pseudo-count added to each hire-year cohort to shrink the effects of small cohorts towards zero.
COHORT_PRIOR_WEIGHT = 5

# Cohort effects are used only if the ratio of between-cohort to within-cohort variance exceeds this threshold.
MIN_COHORT_F_STATISTIC = 5

# An override is flagged if it is above or below the expected salary by more than this factor.
OUTLIER_FACTOR = 2


def salary_override_review(employees: Layer) -> DataFrame:
    """Return each salary override with the employee's expected salary, marking outliers as ``flagged``."""
    features = stage(
        overlay(employees, "edit.salary AS salary_override").selectExpr(
            "employee_id",
            "department_id",
            "year(hire_date) AS cohort",
            "salary",
            "salary_override",
        )
    )
    group_stats = aggregate(
        features.filter("salary_override IS NULL AND salary > 0"),
        ["department_id", "cohort"],
        people="count(*)",
        total="sum(ln(salary))",
        squares="sum(pow(ln(salary), 2))",
    )
    group_stats, overall_stats = stage_with_metrics(
        group_stats, mean="sum(total) / sum(people)"
    )
    department_means = aggregate(
        group_stats, ["department_id"], level="sum(total) / sum(people)"
    )

    def with_department_mean(df: DataFrame) -> DataFrame:
        joined = join_lookup(df, department_means, ["department_id"])
        return joined.withColumn("level", coalesce("level", lit(overall_stats["mean"])))

    overrides = with_department_mean(features.filter("salary_override IS NOT NULL"))
    scored = join_lookup(
        overrides,
        _estimate_cohort_effects(with_department_mean(group_stats)),
        ["cohort"],
    ).selectExpr(
        "employee_id",
        "salary_override",
        "exp(level + coalesce(effect, 0)) AS expected_salary",
    )
    lower_bound = f"expected_salary / {OUTLIER_FACTOR}"
    upper_bound = f"expected_salary * {OUTLIER_FACTOR}"
    return scored.selectExpr(
        "*",
        f"(salary_override BETWEEN {lower_bound} AND {upper_bound}) IS FALSE AS flagged",
    )


def _estimate_cohort_effects(group_stats: DataFrame) -> DataFrame:
    """Estimate each cohort's offset from the department means (``level``). Empty unless the F-test is significant."""
    residuals = aggregate(
        group_stats.filter("cohort IS NOT NULL"),
        ["cohort"],
        people="sum(people)",
        total="sum(total - people * level)",
        squares="sum(squares - 2 * level * total + people * level * level)",
    )
    explained_ss = "sum(total * total / people)"
    between_variance = f"try_divide({explained_ss}, count(*))"
    within_variance = (
        f"try_divide(abs(sum(squares) - {explained_ss}), sum(people) - count(*))"
    )
    residuals, f_test = stage_with_metrics(
        residuals,
        is_evident=f"{between_variance} > {MIN_COHORT_F_STATISTIC} * {within_variance}",
    )
    effects = residuals.selectExpr(
        "cohort", f"total / (people + {COHORT_PRIOR_WEIGHT}) AS effect"
    )
    return effects if f_test["is_evident"] else effects.filter("false")
