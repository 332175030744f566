"""Clean employee data and analyse salaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, desc, desc_nulls_last, lit

from datalathe.operators import cleaning, probability, profiling, significance
from datalathe.operators.ordering import add_rank, slice_rows
from datalathe.runtime import new_scratch_path, create_local_df
from datalathe.sources.readers import read_table
from datalathe.sources.writers import write_reports

FILL_STRATEGIES = {"salary": "median", "age": "rounded_mean"}


def _read_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def clean_staff(
    staff_df: DataFrame, columns: Sequence[str] = tuple(FILL_STRATEGIES)
) -> DataFrame:
    """Impute ``columns`` using statistics from all employees, flag imputed values, then drop unrated employees."""
    fill_values = cleaning.fit_imputer(
        staff_df, {name: FILL_STRATEGIES[name] for name in columns}
    )
    flagged_df = staff_df.withColumns(
        {
            f"{name}_filled": cleaning.missing_to_null(staff_df, name).isNull()
            for name in columns
        }
    )
    return cleaning.drop_missing(
        cleaning.impute(flagged_df, fill_values), ["performance"]
    )


def _read_clean_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_staff(_read_staff(spark, data_dir), ["salary"])


def employee_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated employees, imputing missing salaries with the median and missing ages with the rounded mean."""
    return clean_staff(_read_staff(spark, data_dir))


def employee_department_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by mean salary, with headcount and mean performance, before imputation."""
    means_df = profiling.group_means(
        _read_staff(spark, data_dir), ["department"], ["salary", "performance"]
    )
    return add_rank(means_df, [desc_nulls_last("mean_salary"), "department"])


def employee_high_earners(
    spark: SparkSession,
    data_dir: str,
    department: str = "Engineering",
    above: float = 90_000,
    start: int = 0,
    stop: int | None = None,
) -> DataFrame:
    """Return a department's high earners numbered by descending salary, paginated by ``start`` and ``stop``."""
    department_df = cleaning.filter_by_keys(
        _read_staff(spark, data_dir), "department", [department]
    )
    high_earners_df = cleaning.filter_rows(
        department_df, col("salary") > above, require=["salary"]
    )
    return slice_rows(
        high_earners_df.select("employee_id", "name", "salary"),
        [desc("salary"), "employee_id"],
        start,
        stop,
    )


def _describe_salaries(staff_df: DataFrame) -> DataFrame:
    stats_df = profiling.describe_numeric(staff_df, ["salary"]).drop("column_name")
    return stats_df.withColumn("range", col("max_value") - col("min_value"))


def salary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for cleaned salaries: mean, standard deviation, quartiles and range."""
    return _describe_salaries(_read_clean_salaries(spark, data_dir))


def employee_salary_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a one-sample t-test of each department's salaries against the company mean.

    Also writes salary statistics and missing-value profiles from before and after cleaning.
    """
    raw_df = _read_staff(spark, data_dir)
    cleaned_df = clean_staff(raw_df).select(*raw_df.columns)
    profile_df = profiling.missing_profile(cleaned_df)
    profile_rows = profile_df.collect()
    # An all-null column cannot be imputed, but a partially null column means cleaning failed.
    incomplete_columns = [
        name
        for name, _, rate in profile_rows
        if name in (*FILL_STRATEGIES, "performance") and 0 < (rate or 0) < 1
    ]
    if incomplete_columns:
        raise RuntimeError(
            f"Cleaning left missing values in {', '.join(incomplete_columns)}."
        )
    reports = {
        "missing_before": profiling.missing_profile(raw_df),
        "missing_after": create_local_df(spark, profile_rows, profile_df.schema),
        "salary_statistics": _describe_salaries(cleaned_df),
    }
    write_reports(spark, output_dir or new_scratch_path(spark, "salary-study"), reports)

    company_mean = lit(cleaned_df.agg(avg("salary")).first()[0]).cast("double")
    t_test_df = significance.t_test(
        cleaned_df.dropna(subset=["department"]), "salary", company_mean, ["department"]
    )
    salary_columns = (
        col("mean").alias("mean_salary"),
        col("std").alias("std_salary"),
        company_mean.alias("company_mean"),
    )
    return t_test_df.select(
        "department", "n", *salary_columns, "t_stat", "p_value", "significant"
    )


def salary_experience_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the Pearson correlation between salary and years of experience, company-wide and per department."""
    staff_df = _read_clean_salaries(spark, data_dir)
    company_df = significance.pearson_test(staff_df, "salary", "years_exp")
    departments_df = significance.pearson_test(
        staff_df.dropna(subset=["department"]), "salary", "years_exp", ["department"]
    )
    overall_df = company_df.select(
        lit("company").alias("scope"), lit("").alias("department"), "*"
    )
    return overall_df.unionByName(departments_df.withColumn("scope", lit("department")))


def salary_normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov normality test on each department's salaries."""
    return significance.ks_normal(
        _read_clean_salaries(spark, data_dir).dropna(subset=["department"]),
        "salary",
        ["department"],
    )


def salary_histogram(spark: SparkSession, data_dir: str, bins: int = 8) -> DataFrame:
    """Compute counts and densities of cleaned salaries in equal-width bins."""
    return profiling.histogram(_read_clean_salaries(spark, data_dir), "salary", bins)


def salary_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of cleaned salaries at 1,000 points."""
    return profiling.kde(
        _read_clean_salaries(spark, data_dir), "salary"
    ).withColumnRenamed("value", "salary")


def salary_bootstrap_means(
    spark: SparkSession, data_dir: str, seed: int = 7
) -> DataFrame:
    """Bootstrap the mean salary using 5,000 resamples of 30 employees each."""
    samples_df = probability.bootstrap_means(
        _read_clean_salaries(spark, data_dir), "salary", "employee_id", seed=seed
    )
    return samples_df.withColumnRenamed("ids", "employee_ids")


def department_draw_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute joint and conditional department probabilities for two employees drawn without replacement."""
    outcomes_df = probability.draw_probabilities(
        _read_staff(spark, data_dir), "department"
    )
    return outcomes_df.withColumnsRenamed(
        {"first": "first_department", "second": "second_department"}
    )
