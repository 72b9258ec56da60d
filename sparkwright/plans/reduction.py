"""Dimension-reduction jobs over loan applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators import reduce
from sparkwright.plans.tabular import is_train
from sparkwright.session import load_table

PCA_COLUMNS = ["applicant_income", "coapplicant_income", "loan_amount", "loan_amount_term", "credit_history"]
MDS_COLUMNS = ["applicant_income", "coapplicant_income", "loan_amount"]


def _complete_train(spark: SparkSession, data_dir: str, cols) -> DataFrame:
    loans = load_table(spark, data_dir, "loan_applications").filter(is_train())
    for c in cols:
        loans = loans.filter(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")))
    return loans


def pca_scores(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Standardised principal component scores of complete train loans."""
    rows = _complete_train(spark, data_dir, PCA_COLUMNS)
    return reduce.pca_scores(rows, "loan_id", PCA_COLUMNS, k, fit_on=rows, scale=True)


def mds_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-dimensional classical scaling of complete train loans."""
    rows = _complete_train(spark, data_dir, MDS_COLUMNS)
    return reduce.mds_coordinates(rows, "loan_id", MDS_COLUMNS, 2)
