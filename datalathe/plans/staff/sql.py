"""DuckDB SQL reference queries for the staff jobs."""

CLEAN = """
SELECT employee_id, name, department,
       if(isfinite(e.salary), e.salary, (SELECT median(salary) FROM employees WHERE isfinite(salary))) AS salary,
       if(isfinite(e.age), e.age, (SELECT round_even(avg(age), 0) FROM employees WHERE isfinite(age))) AS age,
       years_exp, performance, isfinite(e.salary) IS NOT TRUE AS salary_filled,
       isfinite(e.age) IS NOT TRUE AS age_filled
FROM employees e WHERE isfinite(performance)
"""

DEPARTMENT_MEANS = """
SELECT department, count(*) AS n, avg(salary) FILTER (isfinite(salary)) AS mean_salary,
       avg(performance) FILTER (isfinite(performance)) AS mean_performance,
       row_number() OVER (ORDER BY mean_salary DESC NULLS LAST, department)::INT AS place
FROM employees WHERE department IS NOT NULL GROUP BY department
"""

HIGH_EARNERS = """
SELECT employee_id, name, salary, row_number() OVER (ORDER BY salary DESC, employee_id) - 1 AS row_index
FROM employees WHERE department = 'Engineering' AND isfinite(salary) AND salary > 90000
"""

_SALARIES = f"SELECT salary AS x FROM ({CLEAN}) WHERE salary IS NOT NULL"

SALARY_STATISTICS = f"""
SELECT count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
       median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value, q3 - q1 AS iqr, max(x) - min(x) AS range
FROM ({_SALARIES})
"""

SALARY_HISTOGRAM = f"""
WITH salaries AS ({_SALARIES}),
span AS (SELECT if(min(x) = max(x), min(x) - 0.5, min(x)) AS lo, if(min(x) = max(x), 1, max(x) - min(x)) / 8 AS width
         FROM salaries),
bins AS (SELECT b::INT AS bin, lo + b * width AS lower_edge, lo + (b + 1) * width AS upper_edge, width
         FROM span, range(8) t(b))
SELECT bin, lower_edge, upper_edge, count(*) FILTER (x >= lower_edge AND (x < upper_edge OR bin = 7)) AS n_rows,
       n_rows / (count(*) * width) AS density
FROM bins, salaries GROUP BY bin, lower_edge, upper_edge, width
"""

SALARY_DENSITY = f"""
WITH salaries AS ({_SALARIES}),
span AS (SELECT min(x) AS lo, max(x) - min(x) AS extent, stddev_samp(x) * count(*) ** (-0.2) AS h FROM salaries),
grid AS (SELECT p::INT AS point, lo - extent / 2 + p * 2 * extent / 999 AS salary, h
         FROM span, range(1000) t(p) WHERE extent > 0)
SELECT point, salary, avg(exp(-0.5 * ((salary - x) / h) ** 2) / (h * sqrt(2 * pi()))) AS density
FROM grid, salaries GROUP BY ALL
"""

DRAW_PROBABILITIES = """
WITH heads AS (SELECT department, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total
               FROM employees WHERE department IS NOT NULL GROUP BY department)
SELECT a.department AS first_department, b.department AS second_department, a.n / a.total AS p_first,
       b.n / a.total AS p_second, (b.n - (a.department = b.department)::INT) / (a.total - 1) AS p_conditional,
       p_first * p_conditional AS p_joint,
       (b.n - (a.department = b.department)::INT) * a.total = b.n * (a.total - 1) AS independent
FROM heads a, heads b WHERE a.total >= 2
"""
