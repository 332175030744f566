import math

import numpy as np
import pytest

from datalathe.plans.staff import jobs, sql
from tests import brute_force
from tests.compare import run_sql
from tests.helpers import to_matrix, read_input, read_report


@pytest.fixture(scope="module")
def staff(data_dir):
    return run_sql(sql.CLEAN, data_dir).to_pandas()


def test_salary_study_from_csv(spark, data_dir, staff, tmp_path):
    read_input(data_dir, "employees").astype({"years_exp": "Int64"}).to_csv(
        tmp_path / "employees.csv", index=False
    )
    actual = {
        row.department: row
        for row in jobs.employee_salary_study(
            spark, str(tmp_path), str(tmp_path)
        ).collect()
    }
    assert set(actual) == set(staff.department.dropna())
    for department, salaries in staff.groupby("department").salary:
        expected = (None, None, None)
        if salaries.nunique() > 1:
            t_stat = (salaries.mean() - staff.salary.mean()) / salaries.sem()
            p_value = brute_force.student_t_two_sided(t_stat, len(salaries) - 1)
            expected = (t_stat, p_value, bool(p_value < 0.05))
        assert actual[department][5:] == pytest.approx(expected, abs=1e-9)
    before, after = (
        read_report(tmp_path / f"missing_{when}").set_index("column_name")
        for when in ("before", "after")
    )
    assert (
        before.n_missing["salary"]
        > 0
        == after.n_missing[["salary", "age", "performance"]].sum()
    )
    assert read_report(tmp_path / "salary_statistics")["range"].item() == np.ptp(
        staff.salary
    )


def test_salary_experience_correlation_matches_pearson_reference(
    spark, data_dir, staff
):
    non_null = staff.dropna(subset="years_exp")
    actual = jobs.salary_experience_correlation(spark, data_dir).collect()
    assert len(actual) == non_null.department.nunique() + 1
    for row in actual:
        group = (
            non_null
            if row.scope == "company"
            else non_null[non_null.department == row.department]
        )
        r = p_value = None
        if len(group) > 2 and group.salary.nunique() > 1 < group.years_exp.nunique():
            r = group.salary.corr(group.years_exp)
            p_value = brute_force.student_t_two_sided(
                r * math.sqrt((len(group) - 2) / (1 - r * r)), len(group) - 2
            )
        assert row[2:] == pytest.approx((len(group), r, p_value), abs=1e-9)


def test_salary_normality_matches_kolmogorov_smirnov_reference(spark, data_dir, staff):
    actual = jobs.salary_normality_test(spark, data_dir).collect()
    assert len(actual) == (staff.groupby("department").salary.nunique() > 1).sum()
    for row in actual:
        x = np.sort(staff.salary[staff.department == row.department])
        scaled_cdf = np.array(
            [math.erfc((x.mean() - value) / x.std() / math.sqrt(2)) / 2 for value in x]
        ) * len(x)
        ks_stat = (np.abs(scaled_cdf - np.arange(len(x)) - 0.5).max() + 0.5) / len(x)
        p_value = 2 * sum(
            (-1) ** (k - 1) * math.exp(-2 * k * k * len(x) * ks_stat * ks_stat)
            for k in range(1, 200)
        )
        assert row[1:] == pytest.approx(
            (len(x), x.mean(), x.std(), ks_stat, p_value, bool(p_value > 0.05))
        )


def test_bootstrap_means_follow_central_limit_theorem(spark, data_dir, staff):
    samples = jobs.salary_bootstrap_means(spark, data_dir).toPandas()
    salaries = staff.set_index("employee_id").salary
    sampled_salaries = (
        salaries[to_matrix(samples.employee_ids).astype(int).ravel()]
        .to_numpy()
        .reshape(5000, 30)
    )
    np.testing.assert_allclose(samples.sample_mean, sampled_salaries.mean(axis=1))
    std_error = salaries.std(ddof=0) / math.sqrt(30)
    np.testing.assert_allclose(
        samples[["population_mean", "expected_std"]],
        [[salaries.mean(), std_error]] * 5000,
    )
    assert samples.sample_mean.mean() == pytest.approx(
        salaries.mean(), abs=0.07 * std_error
    )
    assert samples.sample_mean.std() == pytest.approx(std_error, rel=0.1)
