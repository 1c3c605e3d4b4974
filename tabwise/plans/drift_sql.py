"""Reference SQL (DuckDB dialect) for the drift jobs.

The statistics are written from their textbook definitions over a table of
value counts per side; p-values use the same series as the library
(Kolmogorov's series, the finite chi-square sums with ``lgamma``, and the
Chebyshev fit of ``erfc``, which DuckDB lacks).
"""

from __future__ import annotations

from tabwise.functions.distributions import ERFC_COEFFICIENTS
from tabwise.plans.hr_sql import CATEGORICAL, INT_CATEGORICAL, NUMERIC, monitoring_select, nn

FEATURES = NUMERIC + CATEGORICAL
NUMERIC_TYPED = NUMERIC + INT_CATEGORICAL


def _value(c: str) -> tuple[str, str]:
    if c in NUMERIC_TYPED:
        return f"CAST({nn(c)} AS DOUBLE)", "NULL::VARCHAR"
    return "NULL::DOUBLE", f"CAST({c} AS VARCHAR)"


def _erfc(x: str) -> str:
    poly = str(ERFC_COEFFICIENTS[-1])
    for coef in reversed(ERFC_COEFFICIENTS[:-1]):
        poly = f"({coef} + t * {poly})"
    return (f"(SELECT CASE WHEN {x} >= 0 THEN v ELSE 2 - v END FROM "
            f"(SELECT t * exp(-abs({x}) * abs({x}) + {poly}) AS v FROM "
            f"(SELECT 1.0 / (1.0 + 0.5 * abs({x})) AS t)))")


def _ks_p(d: str, n: str, m: str) -> str:
    lam = f"({d} * sqrt({n} * {m} / ({n} + {m})))"
    series = (f"(SELECT 2 * sum(CASE WHEN k % 2 = 1 THEN 1.0 ELSE -1.0 END * exp(-2.0 * k * k * {lam} * {lam})) "
              f"FROM range(1, 101) r(k))")
    return f"(CASE WHEN {lam} < 0.2 THEN 1.0 ELSE least(greatest({series}, 0.0), 1.0) END)"


def _chi2_p(x: str, dof: str) -> str:
    even = (f"(SELECT sum(exp(-{x} / 2 + i * ln({x} / 2) - lgamma(i + 1))) "
            f"FROM range(0, {dof} // 2) r(i))")
    odd_terms = (f"(SELECT coalesce(sum(exp(0.5 * ln(2 * {x} / pi()) - {x} / 2 + (j - 1) * ln({x}) "
                 f"- (lgamma(2 * j + 1) - j * ln(2) - lgamma(j + 1)))), 0) "
                 f"FROM range(1, ({dof} - 1) // 2 + 1) r(j))")
    odd = f"({_erfc(f'sqrt({x} / 2)')} + {odd_terms})"
    q = f"(CASE WHEN {dof} % 2 = 0 THEN {even} ELSE {odd} END)"
    return f"(CASE WHEN {x} <= 0 THEN 1.0 ELSE least(greatest({q}, 0.0), 1.0) END)"


def counts_ctes(ref_where: str, cur_where: str, cur_group: str, columns, groups_sql: str,
                ref_source: str = "employee_records", cur_source: str = "employee_records") -> str:
    """CTEs long, counts, summ, cdf, stats over (grp, column_name)."""
    parts = []
    for c in columns:
        num, txt = _value(c)
        parts.append(f"SELECT 0 AS side, g.grp, '{c}' AS column_name, {num} AS num, {txt} AS txt "
                     f"FROM {ref_source}, ({groups_sql}) g WHERE {ref_where}")
        parts.append(f"SELECT 1 AS side, {cur_group} AS grp, '{c}' AS column_name, {num} AS num, {txt} AS txt "
                     f"FROM {cur_source} WHERE {cur_where}")
    long = " UNION ALL ".join(parts)
    numeric_list = ", ".join(f"'{c}'" for c in columns if c in NUMERIC_TYPED) or "''"
    return f"""
long AS ({long}),
counts AS (SELECT grp, column_name, num, txt, count(*) FILTER (WHERE side = 0) AS n_ref,
                  count(*) FILTER (WHERE side = 1) AS n_cur
           FROM long WHERE num IS NOT NULL OR txt IS NOT NULL GROUP BY grp, column_name, num, txt),
summ AS (SELECT grp, column_name, sum(n_ref)::DOUBLE AS n, sum(n_cur)::DOUBLE AS m, count(*) AS k,
                min(num) AS vmin, max(num) AS vmax,
                column_name IN ({numeric_list}) AS is_num
         FROM counts GROUP BY grp, column_name),
cdf AS (SELECT c.*, sum(n_ref) OVER w AS cr, sum(n_cur) OVER w AS cc,
               lead(num) OVER (PARTITION BY grp, column_name ORDER BY num) AS nxt
        FROM counts c WHERE num IS NOT NULL
        WINDOW w AS (PARTITION BY grp, column_name ORDER BY num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
cdfs AS (SELECT cdf.grp, cdf.column_name, max(abs(cr / s.n - cc / s.m)) AS ks,
                sum(abs(cr / s.n - cc / s.m) * coalesce(nxt - num, 0)) AS area,
                sum(n_ref * num) / s.n AS ref_mean
         FROM cdf JOIN summ s ON s.grp = cdf.grp AND s.column_name = cdf.column_name
         GROUP BY cdf.grp, cdf.column_name, s.n),
sds AS (SELECT c.grp, c.column_name, sqrt(greatest(sum(c.n_ref * (c.num - d.ref_mean) ^ 2) / s.n, 0)) AS ref_sd
        FROM counts c JOIN cdfs d ON d.grp = c.grp AND d.column_name = c.column_name
        JOIN summ s ON s.grp = c.grp AND s.column_name = c.column_name
        WHERE c.num IS NOT NULL GROUP BY c.grp, c.column_name, s.n),
chi AS (SELECT c.grp, c.column_name,
               sum(CASE WHEN s.n * (n_ref + n_cur) > 0 THEN (n_ref - s.n * (n_ref + n_cur) / (s.n + s.m)) ^ 2
                        / (s.n * (n_ref + n_cur) / (s.n + s.m)) ELSE 0 END
                 + CASE WHEN s.m * (n_ref + n_cur) > 0 THEN (n_cur - s.m * (n_ref + n_cur) / (s.n + s.m)) ^ 2
                        / (s.m * (n_ref + n_cur) / (s.n + s.m)) ELSE 0 END) AS chi2,
               count(*) - 1 AS dof
        FROM counts c JOIN summ s ON s.grp = c.grp AND s.column_name = c.column_name
        GROUP BY c.grp, c.column_name),
prop AS (SELECT grp, column_name, arg_min(n_ref, (num, txt)) AS c_ref, arg_min(n_cur, (num, txt)) AS c_cur
         FROM counts GROUP BY grp, column_name),
cells AS (SELECT c.grp, c.column_name,
                 CASE WHEN s.is_num AND s.k > 5
                      THEN 'bin:' || least(floor((c.num - s.vmin) / (s.vmax - s.vmin) * 10), 9)::VARCHAR
                      ELSE 'v:' || coalesce(c.num::VARCHAR, c.txt) END AS cell,
                 sum(n_ref) / any_value(s.n) AS p, sum(n_cur) / any_value(s.m) AS q
          FROM counts c JOIN summ s ON s.grp = c.grp AND s.column_name = c.column_name
          GROUP BY c.grp, c.column_name, cell),
bins AS (SELECT grp, column_name,
                sqrt(greatest(0.5 * sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END)
                            + 0.5 * sum(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END), 0)) AS js,
                sum((greatest(q, 0.0001) - greatest(p, 0.0001)) * ln(greatest(q, 0.0001) / greatest(p, 0.0001))) AS psi
         FROM cells GROUP BY grp, column_name),
stats AS (SELECT s.*, d.ks, {_ks_p('d.ks', 's.n', 's.m')} AS ks_p,
                 CASE WHEN s.k = 1 THEN 0.0 ELSE chi.chi2 END AS chi2,
                 CASE WHEN s.k = 1 THEN 1.0 ELSE {_chi2_p('chi.chi2', 'chi.dof')} END AS chi2_p,
                 (prop.c_ref + prop.c_cur) / (s.n + s.m) AS pooled,
                 prop.c_ref / s.n AS p1, prop.c_cur / s.m AS p2,
                 d.area / greatest(sds.ref_sd, 0.001) AS wasserstein, bins.js, bins.psi
          FROM summ s
          LEFT JOIN cdfs d ON d.grp = s.grp AND d.column_name = s.column_name
          LEFT JOIN sds ON sds.grp = s.grp AND sds.column_name = s.column_name
          LEFT JOIN chi ON chi.grp = s.grp AND chi.column_name = s.column_name
          LEFT JOIN prop ON prop.grp = s.grp AND prop.column_name = s.column_name
          LEFT JOIN bins ON bins.grp = s.grp AND bins.column_name = s.column_name),
zed AS (SELECT *, CASE WHEN pooled <= 0 OR pooled >= 1 THEN 0.0
                       ELSE (p1 - p2) / sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)) END AS z
        FROM stats),
scored AS (SELECT *, CASE WHEN pooled <= 0 OR pooled >= 1 THEN 1.0 ELSE {_erfc('abs(z) / sqrt(2)')} END AS z_p
           FROM zed)
"""


def _two(columns) -> str:
    return counts_ctes("batch_id = '2026-05'", "batch_id = '2026-07'", "'all'", columns,
                       "SELECT 'all' AS grp")


KS_TEST_SQL = "WITH " + _two(NUMERIC) + """
SELECT column_name, n::BIGINT AS n_reference, m::BIGINT AS n_current,
       CASE WHEN n = 0 OR m = 0 THEN NULL ELSE ks END AS statistic,
       CASE WHEN n = 0 OR m = 0 THEN NULL ELSE ks_p END AS p_value FROM scored"""

CHI_SQUARE_TEST_SQL = "WITH " + _two(CATEGORICAL) + """
SELECT column_name, n::BIGINT AS n_reference, m::BIGINT AS n_current,
       CASE WHEN n = 0 OR m = 0 THEN NULL ELSE chi2 END AS statistic,
       CASE WHEN n = 0 OR m = 0 THEN NULL ELSE chi2_p END AS p_value FROM scored"""

PROPORTION_Z_TEST_SQL = "WITH " + _two(FEATURES) + """
SELECT column_name, n::BIGINT AS n_reference, m::BIGINT AS n_current,
       CASE WHEN n = 0 OR m = 0 THEN NULL ELSE z END AS statistic,
       CASE WHEN n = 0 OR m = 0 THEN NULL ELSE z_p END AS p_value FROM scored WHERE k <= 2"""

WASSERSTEIN_DISTANCE_SQL = "WITH " + _two(NUMERIC) + """
SELECT column_name, n::BIGINT AS n_reference, m::BIGINT AS n_current,
       CASE WHEN n = 0 OR m = 0 THEN NULL ELSE wasserstein END AS distance FROM scored"""

JENSEN_SHANNON_DISTANCE_SQL = "WITH " + _two(FEATURES) + """
SELECT column_name, n::BIGINT AS n_reference, m::BIGINT AS n_current,
       CASE WHEN n = 0 OR m = 0 THEN NULL ELSE js END AS distance FROM scored"""

STABILITY_INDEX_SQL = "WITH " + _two(FEATURES) + """
SELECT column_name, n::BIGINT AS n_reference, m::BIGINT AS n_current,
       CASE WHEN n = 0 OR m = 0 THEN NULL ELSE psi END AS psi FROM scored"""


def _choose(ref_rows: str) -> str:
    return f"""
chosen AS (SELECT *, CASE WHEN {ref_rows} <= 1000 THEN
                        CASE WHEN is_num AND k > 5 THEN 'ks' WHEN k > 2 THEN 'chisquare' ELSE 'z' END
                     ELSE CASE WHEN is_num AND k > 5 THEN 'wasserstein' ELSE 'jensenshannon' END END AS method
           FROM scored),
final AS (SELECT *, CASE WHEN n = 0 OR m = 0 THEN NULL
                         WHEN method = 'ks' THEN ks_p WHEN method = 'chisquare' THEN chi2_p
                         WHEN method = 'z' THEN z_p WHEN method = 'wasserstein' THEN wasserstein
                         ELSE js END AS score FROM chosen),
verdict AS (SELECT *, CASE WHEN score IS NULL OR (k = 1 AND n > 0 AND m > 0) THEN false
                           WHEN method IN ('ks', 'chisquare', 'z') THEN score <= 0.05
                           ELSE score >= 0.05 END AS drifted FROM final)"""


COLUMN_DRIFT_SQL = "WITH " + _two(FEATURES) + "," + _choose(
    "(SELECT count(*) FROM employee_records WHERE batch_id = '2026-05')") + """
SELECT column_name, method, score, 0.05 AS threshold, drifted FROM verdict"""

BATCH_DRIFT_SQL = "WITH " + counts_ctes(
    "batch_id = '2025-01'", "batch_id <> '2025-01'", "batch_id", FEATURES,
    "SELECT DISTINCT batch_id AS grp FROM employee_records WHERE batch_id <> '2025-01'") + "," + _choose(
    "(SELECT count(*) FROM employee_records WHERE batch_id = '2025-01')") + """
SELECT grp AS batch_id, column_name, method, score, 0.05 AS threshold, drifted,
       (count(*) FILTER (WHERE drifted) OVER (PARTITION BY grp)) / 33.0 AS drift_share
FROM verdict"""


def _prepared(batch: str) -> str:
    return f"({monitoring_select(batch)})"


MONITOR_DRIFT_SQL = "WITH " + counts_ctes(
    "TRUE", "TRUE", "'all'", FEATURES, "SELECT 'all' AS grp",
    ref_source=_prepared("2026-05"), cur_source=_prepared("2026-07")) + "," + _choose(
    "(SELECT count(*) FROM employee_records WHERE batch_id = '2026-05')") + """,
shares AS (SELECT count(*) FILTER (WHERE drifted) / 33.0 AS drift_share FROM verdict)
SELECT column_name, CASE WHEN is_num AND k > 5 THEN 'numeric' ELSE 'categorical' END AS kind,
       method, score, 0.05 AS threshold, drifted, shares.drift_share, shares.drift_share <= 0.15 AS passed
FROM verdict, shares"""
