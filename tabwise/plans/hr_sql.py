"""Reference SQL (DuckDB dialect) for the preparation and quality jobs.

Each constant states in plain SQL what one job returns over the tables
registered as views under their own names. The test suite runs both and
compares them; the jobs themselves never execute this SQL.
"""

from __future__ import annotations

# The dataset's declared numeric columns (all double) and categorical ones,
# in declared order; the integer-coded categories are listed separately.
NUMERIC = ("age", "daily_rate", "distance_from_home", "employee_count", "hourly_rate",
           "monthly_income", "monthly_rate", "num_companies_worked", "percent_salary_hike",
           "standard_hours", "total_working_years", "training_times_last_year",
           "years_at_company", "years_in_current_role", "years_since_last_promotion",
           "years_with_curr_manager")
CATEGORICAL = ("business_travel", "department", "education", "education_field",
               "environment_satisfaction", "gender", "job_involvement", "job_level", "job_role",
               "job_satisfaction", "marital_status", "over18", "over_time", "performance_rating",
               "relationship_satisfaction", "stock_option_level", "work_life_balance")
INT_CATEGORICAL = ("education", "environment_satisfaction", "job_involvement", "job_level",
                   "job_satisfaction", "performance_rating", "relationship_satisfaction",
                   "stock_option_level", "work_life_balance")
ALL_COLUMNS = ("record_id", "batch_id", "extracted_at", "employee_number", "age", "attrition",
               "business_travel", "daily_rate", "department", "distance_from_home", "education",
               "education_field", "employee_count", "environment_satisfaction", "gender",
               "hourly_rate", "job_involvement", "job_level", "job_role", "job_satisfaction",
               "marital_status", "monthly_income", "monthly_rate", "num_companies_worked",
               "over18", "over_time", "percent_salary_hike", "performance_rating",
               "relationship_satisfaction", "standard_hours", "stock_option_level",
               "total_working_years", "training_times_last_year", "work_life_balance",
               "years_at_company", "years_in_current_role", "years_since_last_promotion",
               "years_with_curr_manager")
FLOATING = NUMERIC


def nn(c: str) -> str:
    """The column with NaN as NULL."""
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if c in FLOATING else c


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in FLOATING else f"({c} IS NULL)"


def _mode(c: str, table: str = "employee_records", where: str = "TRUE") -> str:
    return (f"(SELECT {c} FROM {table} WHERE {c} IS NOT NULL AND {where} "
            f"GROUP BY {c} ORDER BY count(*) DESC, {c} ASC LIMIT 1)")


MEDIAN_FILLED_NUMERIC_SQL = "SELECT record_id, extracted_at, " + ", ".join(
    f"coalesce({nn(c)}, (SELECT quantile_cont({nn(c)}, 0.5) FROM employee_records)) AS {c}"
    for c in NUMERIC) + " FROM employee_records"

MEAN_FILLED_NUMERIC_SQL = "SELECT record_id, extracted_at, " + ", ".join(
    f"coalesce({nn(c)}, (SELECT avg({nn(c)}) FROM employee_records)) AS {c}"
    for c in NUMERIC) + " FROM employee_records"


def _adaptive_fill(c: str) -> str:
    x = nn(c)
    stats = (f"(SELECT CASE WHEN min({x}) < quantile_cont({x}, 0.25) - 1.5 * "
             f"(quantile_cont({x}, 0.75) - quantile_cont({x}, 0.25)) OR max({x}) > "
             f"quantile_cont({x}, 0.75) + 1.5 * (quantile_cont({x}, 0.75) - quantile_cont({x}, 0.25)) "
             f"THEN quantile_cont({x}, 0.5) ELSE avg({x}) END FROM employee_records)")
    return f"coalesce({x}, {stats}) AS {c}"


ADAPTIVE_FILLED_NUMERIC_SQL = "SELECT record_id, extracted_at, " + ", ".join(
    _adaptive_fill(c) for c in NUMERIC) + " FROM employee_records"

ROWS_WITHOUT_MISSING_NUMERIC_SQL = "SELECT * FROM employee_records WHERE " + " AND ".join(
    f"NOT {_missing(c)}" for c in NUMERIC)

MODE_FILLED_CATEGORICAL_SQL = "SELECT record_id, extracted_at, " + ", ".join(
    f"coalesce({c}, {_mode(c)}) AS {c}" for c in CATEGORICAL) + " FROM employee_records"


def _clean_col(c: str) -> str:
    if c in NUMERIC:
        return f"coalesce({nn(c)}, (SELECT quantile_cont({nn(c)}, 0.5) FROM employee_records)) AS {c}"
    if c in CATEGORICAL:
        return f"coalesce({c}, {_mode(c)}) AS {c}"
    return c


CLEANED_TABLE_SQL = "SELECT " + ", ".join(_clean_col(c) for c in ALL_COLUMNS) + \
    " FROM employee_records"


def _monitor_col(c: str, batch: str) -> str:
    where = f"batch_id = '{batch}'"
    if c in NUMERIC or c in INT_CATEGORICAL:
        x = f"CAST({nn(c)} AS DOUBLE)"
        med = f"(SELECT quantile_cont({x}, 0.5) FROM employee_records WHERE {where})"
        return f"coalesce({x}, {med}) AS {c}"
    return f"coalesce({c}, {_mode(c, where=where)}, 'Unknown') AS {c}"


def monitoring_select(batch: str) -> str:
    """One batch projected to its features, filled by type on that batch's own statistics."""
    return "SELECT " + ", ".join(_monitor_col(c, batch) for c in NUMERIC + CATEGORICAL) + \
        f" FROM employee_records WHERE batch_id = '{batch}'"


BATCH_FEATURES_FILLED_BY_TYPE_SQL = monitoring_select("2026-07")

INCOME_MINMAX_SCALED_SQL = f"""
WITH s AS (SELECT count({nn('monthly_income')}) AS n, min({nn('monthly_income')}) AS lo,
                  max({nn('monthly_income')}) AS hi FROM employee_records)
SELECT record_id, extracted_at,
       CASE WHEN s.n = 0 THEN NULL WHEN s.lo = s.hi THEN 0.0
            ELSE ({nn('monthly_income')} - s.lo) / (s.hi - s.lo) END AS monthly_income
FROM employee_records, s
"""

AGE_ZSCORE_SQL = f"""
WITH s AS (SELECT count({nn('age')}) AS n, min({nn('age')}) AS lo, max({nn('age')}) AS hi,
                  avg({nn('age')}) AS mean, stddev_samp({nn('age')}) AS sd FROM employee_records)
SELECT record_id, extracted_at,
       CASE WHEN s.n < 2 THEN NULL WHEN s.lo = s.hi THEN 0.0
            ELSE ({nn('age')} - s.mean) / s.sd END AS age
FROM employee_records, s
"""

OVERTIME_FLAG_SQL = """
SELECT record_id, extracted_at,
       CASE WHEN lower(trim(over_time)) = 'yes' THEN 1 ELSE 0 END AS over_time
FROM employee_records
"""

AGE_BANDS_SQL = f"""
SELECT record_id, extracted_at, age,
       CASE WHEN {nn('age')} >= 18 AND {nn('age')} < 30 THEN 'under_30'
            WHEN {nn('age')} >= 30 AND {nn('age')} < 40 THEN '30s'
            WHEN {nn('age')} >= 40 AND {nn('age')} < 50 THEN '40s'
            WHEN {nn('age')} >= 50 AND {nn('age')} < 61 THEN '50_plus' END AS age_bin
FROM employee_records
"""

INCOME_WITHIN_IQR_FENCES_SQL = f"""
WITH q AS (SELECT quantile_cont({nn('monthly_income')}, 0.25) AS q1,
                  quantile_cont({nn('monthly_income')}, 0.75) AS q3 FROM employee_records)
SELECT e.* FROM employee_records e, q
WHERE e.monthly_income IS NOT NULL AND NOT isnan(e.monthly_income)
  AND e.monthly_income BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
"""

INCOME_WITHIN_ZSCORE_SQL = f"""
WITH s AS (SELECT count({nn('monthly_income')}) AS n, min({nn('monthly_income')}) AS lo,
                  max({nn('monthly_income')}) AS hi, avg({nn('monthly_income')}) AS mean,
                  stddev_samp({nn('monthly_income')}) AS sd FROM employee_records)
SELECT e.* FROM employee_records e, s
WHERE e.monthly_income IS NOT NULL AND NOT isnan(e.monthly_income) AND s.n >= 2
  AND (s.lo = s.hi OR abs(e.monthly_income - s.mean) <= 1.5 * s.sd)
"""


def _fences(c: str) -> str:
    x = nn(c)
    return (f"SELECT '{c}' AS column_name, q1 - 1.5 * (q3 - q1) AS lower_fence, "
            f"q3 + 1.5 * (q3 - q1) AS upper_fence, "
            f"coalesce(lo < q1 - 1.5 * (q3 - q1) OR hi > q3 + 1.5 * (q3 - q1), false) AS has_outliers "
            f"FROM (SELECT quantile_cont({x}, 0.25) AS q1, quantile_cont({x}, 0.75) AS q3, "
            f"min({x}) AS lo, max({x}) AS hi FROM employee_records)")


NUMERIC_IQR_OUTLIERS_SQL = " UNION ALL ".join(_fences(c) for c in NUMERIC)


def _zflags(c: str) -> str:
    x = nn(c)
    return (f"SELECT '{c}' AS column_name, mean, sd AS stddev, "
            f"coalesce(CASE WHEN sd IS NULL OR sd = 0 OR lo = hi THEN false "
            f"ELSE greatest(hi - mean, mean - lo) > 1.5 * sd END, false) AS has_outliers "
            f"FROM (SELECT avg({x}) AS mean, stddev_samp({x}) AS sd, min({x}) AS lo, max({x}) AS hi "
            f"FROM employee_records)")


NUMERIC_ZSCORE_OUTLIERS_SQL = " UNION ALL ".join(_zflags(c) for c in NUMERIC)

_NULL_CELLS = " + ".join(f"CAST({_missing(c)} AS BIGINT)" for c in ALL_COLUMNS)

QUALITY_REPORT_SQL = f"""
SELECT count(*)::BIGINT AS row_count, coalesce(sum({_NULL_CELLS}), 0)::BIGINT AS null_cells,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE floor(100.0 * sum({_NULL_CELLS}) / (count(*) * 38.0) * 100 + 0.5) / 100 END AS null_pct,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_records)))::BIGINT
           AS duplicate_rows
FROM employee_records
"""

QUALITY_BY_BATCH_SQL = f"""
WITH d AS (SELECT batch_id, count(*) AS distinct_rows
           FROM (SELECT DISTINCT * FROM employee_records) GROUP BY batch_id),
     s AS (SELECT batch_id, count(*) AS row_count, sum({_NULL_CELLS}) AS null_cells,
                  count(*) FILTER (WHERE attrition IS NULL) AS label_nulls
           FROM employee_records GROUP BY batch_id)
SELECT s.batch_id, s.row_count::BIGINT AS row_count, s.null_cells::BIGINT AS null_cells,
       floor(100.0 * s.null_cells / (s.row_count * 38.0) * 100 + 0.5) / 100 AS null_pct,
       (s.row_count - d.distinct_rows)::BIGINT AS duplicate_rows, s.label_nulls::BIGINT AS label_nulls
FROM s JOIN d ON s.batch_id = d.batch_id
"""

REPEATED_ROWS_SQL = """
SELECT record_id, extracted_at, batch_id, (count(*) - 1)::BIGINT AS extra_copies
FROM employee_records GROUP BY ALL HAVING count(*) > 1
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(ALL_COLUMNS))

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM employee_records"

NUMERIC_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({nn(c)}) AS min_value, max({nn(c)}) AS max_value "
    f"FROM employee_records" for c in NUMERIC)

DECLARED_RANGE_VIOLATIONS_SQL = """
SELECT s.column_name, s.min_value, s.max_value,
       count(*) FILTER (WHERE v.x < s.min_value)::BIGINT AS below,
       count(*) FILTER (WHERE v.x > s.max_value)::BIGINT AS above,
       (count(*) FILTER (WHERE v.x < s.min_value) + count(*) FILTER (WHERE v.x > s.max_value))::BIGINT
           AS violations
FROM column_specs s
LEFT JOIN (UNPIVOT (SELECT {cols} FROM employee_records) ON {names} INTO NAME column_name VALUE x) v
  ON v.column_name = s.column_name AND NOT isnan(v.x)
WHERE s.min_value IS NOT NULL OR s.max_value IS NOT NULL
GROUP BY s.column_name, s.min_value, s.max_value
""".format(cols=", ".join(NUMERIC), names=", ".join(NUMERIC))

TARGET_DOMAIN_MISMATCHES_SQL = """
WITH seen AS (SELECT attrition AS value, count(*) AS n FROM employee_records
              WHERE attrition IS NOT NULL GROUP BY attrition),
     allowed AS (SELECT unnest(allowed_values) AS value FROM column_specs
                 WHERE column_name = 'attrition')
SELECT 'attrition' AS column_name, coalesce(seen.value, allowed.value) AS value,
       CASE WHEN allowed.value IS NULL THEN 'unexpected' ELSE 'absent' END AS status,
       coalesce(seen.n, 0)::BIGINT AS row_count
FROM seen FULL OUTER JOIN allowed ON seen.value = allowed.value
WHERE allowed.value IS NULL OR seen.value IS NULL
"""

REQUIRED = ("age", "attrition", "business_travel", "department", "distance_from_home",
            "employee_number", "monthly_income", "over_time", "total_working_years")

DATASET_CONTRACT_RULES_SQL = (
    " UNION ALL ".join(f"SELECT 'column_present' AS rule, '{c}' AS column_name, 0::BIGINT AS violations"
                       for c in REQUIRED)
    + " UNION ALL SELECT 'non_empty', NULL, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END::BIGINT "
      "FROM employee_records"
    + " UNION ALL SELECT 'target_domain', 'attrition', count(*)::BIGINT FROM ("
    + TARGET_DOMAIN_MISMATCHES_SQL + ")"
    + " UNION ALL SELECT 'range', column_name, violations FROM ("
    + DECLARED_RANGE_VIOLATIONS_SQL + ")")
DATASET_CONTRACT_RULES_SQL = ("SELECT rule, column_name, violations, violations = 0 AS passed FROM ("
                              + DATASET_CONTRACT_RULES_SQL + ")")


def _profile(c: str) -> str:
    x = nn(c)
    numeric = c in NUMERIC or c in INT_CATEGORICAL
    if c in NUMERIC:
        mode_text = f"CAST(CAST(({_mode(x)}) AS DOUBLE) AS VARCHAR)"
    else:
        mode_text = f"CAST({_mode(c)} AS VARCHAR)"
    stats = (f"min({x})::DOUBLE AS min_value, max({x})::DOUBLE AS max_value, avg({x})::DOUBLE AS mean, "
             f"quantile_cont({x}, 0.5)::DOUBLE AS median, stddev_samp({x})::DOUBLE AS stddev"
             if numeric else
             "NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, "
             "NULL::DOUBLE AS median, NULL::DOUBLE AS stddev")
    return (f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)})::BIGINT AS null_count, "
            f"count(DISTINCT {x})::BIGINT AS distinct_count, {mode_text} AS mode, {stats} "
            f"FROM employee_records")


FEATURE_PROFILE_SQL = " UNION ALL ".join(_profile(c) for c in NUMERIC + CATEGORICAL)
