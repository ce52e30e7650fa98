"""Payroll and staffing reports on the reconciled workforce data."""

from pyspark.sql import DataFrame, SparkSession

from emenda.model.workforce import ASSIGNMENT, DEPARTMENT, EMPLOYEE, PROJECT
from emenda.operators import payroll, salary_model
from emenda.queries.dataset import Dataset


def payroll_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up headcount, payroll and risk by department and status, including the impact of user edits."""
    return payroll.payroll_rollup(Dataset(spark, folder).durable(EMPLOYEE))


def salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute salary quantiles for each department."""
    return payroll.salary_quantiles(Dataset(spark, folder).durable(EMPLOYEE))


def department_members(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize headcount, payroll and user-made transfers for each non-deleted department."""
    dataset = Dataset(spark, folder)
    return payroll.department_members(
        dataset.durable(EMPLOYEE), dataset.durable(DEPARTMENT)
    )


def project_staffing(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize staff, payroll and roles for each non-deleted project."""
    dataset = Dataset(spark, folder)
    return payroll.project_staffing(
        dataset.durable(ASSIGNMENT), dataset.durable(EMPLOYEE), dataset.durable(PROJECT)
    )


def salary_override_review(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each salary override with the expected salary, flagging those less than half or more than twice it."""
    return salary_model.salary_override_review(
        Dataset(spark, folder).immediate(EMPLOYEE)
    )
