"""Named queries over the account store (``account_cells``,
``account_puts``, ``account_requests``) and budget alerts
(``budget_alerts``, ``vm_instances``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import budgets as B, cells as C
from skein.session import use_utc
from skein.sources import read_table_file


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table_file(spark, data_dir, name)


def upserted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored cells after applying the pending puts."""
    return C.upsert_cells(_t(spark, data_dir, "account_cells"), _t(spark, data_dir, "account_puts"))


def account_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One account record per row key of the stored cells."""
    return C.cells_to_rows(_t(spark, data_dir, "account_cells"))


def account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested username looked up after applying the puts."""
    accounts = C.cells_to_rows(upserted_cells(spark, data_dir))
    found = C.lookup_accounts(_t(spark, data_dir, "account_requests"), accounts)
    return found.select("request_id", "username", "found", "fullname", "email", "dob")


def decode_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert decoded into project, cost and budget, or not accepted."""
    decoded = B.decode_budget_alerts(_t(spark, data_dir, "budget_alerts"))
    return decoded.select("message_id", "publish_time", "accepted", "project", "cost", "budget")


def over_budget_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running machines of projects some alert shows over budget."""
    decoded = B.decode_budget_alerts(_t(spark, data_dir, "budget_alerts"))
    found = B.over_budget_instances(decoded, _t(spark, data_dir, "vm_instances"))
    return found.select("instance_id", "project", "zone", "name")


def latest_project_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each project's latest accepted alert and whether it is over budget."""
    return B.latest_project_cost(B.decode_budget_alerts(_t(spark, data_dir, "budget_alerts")))


# --- reference SQL (DuckDB dialect) ---------------------------------------------------

#: Newest version of every cell over stored cells and puts (put wins ties, then greater value).
ACCOUNT_UPSERT_JOB_SQL = """
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, is_put DESC, value DESC) AS rn
  FROM (SELECT row_key, family, qualifier, value, version, 0 AS is_put FROM account_cells
        UNION ALL SELECT row_key, family, qualifier, value, version, 1 FROM account_puts))
WHERE rn = 1
"""

#: One account per row key from the newest d:fullname, d:email and d:dob cells.
_ACCOUNT_ROWS = """
SELECT username,
       CASE WHEN try(decode(fullname)) IS NOT NULL THEN decode(fullname) END AS fullname,
       CASE WHEN try(decode(email)) IS NOT NULL THEN decode(email) END AS email,
       CASE WHEN try(decode(dob)) IS NOT NULL THEN decode(dob) END AS dob
FROM (
  SELECT row_key AS username,
         arg_max(value, (version, value)) FILTER (WHERE family = 'd' AND qualifier = 'fullname') AS fullname,
         arg_max(value, (version, value)) FILTER (WHERE family = 'd' AND qualifier = 'email') AS email,
         arg_max(value, (version, value)) FILTER (WHERE family = 'd' AND qualifier = 'dob') AS dob
  FROM {cells} GROUP BY row_key)
"""

ACCOUNT_ROWS_SQL = _ACCOUNT_ROWS.format(cells="account_cells")

ACCOUNT_LOOKUP_JOB_SQL = f"""
SELECT r.request_id, r.username, a.username IS NOT NULL AS found, a.fullname, a.email, a.dob
FROM account_requests r LEFT JOIN ({_ACCOUNT_ROWS.format(cells="(" + ACCOUNT_UPSERT_JOB_SQL + ")")}) a ON r.username = a.username
"""

#: Decoded alerts; DuckDB's from_base64 is lenient, so the strict shape is checked first.
DECODE_BUDGET_ALERTS_SQL = r"""
SELECT message_id, publish_time, ok AS accepted,
       CASE WHEN ok THEN project END AS project, CASE WHEN ok THEN cost END AS cost, CASE WHEN ok THEN budget END AS budget
FROM (
  SELECT *, coalesce(project IS NOT NULL AND cost IS NOT NULL AND budget IS NOT NULL, false) AS ok FROM (
    SELECT message_id, publish_time,
      CASE WHEN obj AND json_type(j, '$.budgetDisplayName') = 'VARCHAR' THEN json_extract_string(j, '$.budgetDisplayName') END AS project,
      CASE WHEN obj AND json_type(j, '$.costAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.costAmount') AS DOUBLE) END AS cost,
      CASE WHEN obj AND json_exists(j, '$.budgetAmount')
           THEN CASE WHEN json_type(j, '$.budgetAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.budgetAmount') AS DOUBLE) END
           WHEN obj AND json_type(j, '$.budgetAmmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.budgetAmmount') AS DOUBLE) END AS budget
    FROM (
      SELECT *, coalesce(CASE WHEN j IS NOT NULL AND trim(j) <> '' AND json_valid(j) THEN json_type(j) = 'OBJECT' END, false) AS obj FROM (
        SELECT message_id, timezone('UTC', publish_time) AS publish_time,
          CASE WHEN regexp_full_match(data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
               THEN try(decode(from_base64(data))) END AS j
        FROM budget_alerts))))
"""

OVER_BUDGET_INSTANCES_SQL = f"""
SELECT instance_id, project, zone, name FROM vm_instances
WHERE status = 'RUNNING' AND project IN (SELECT project FROM ({DECODE_BUDGET_ALERTS_SQL}) WHERE accepted AND cost > budget)
"""

LATEST_PROJECT_COST_SQL = f"""
SELECT project, arg_max(publish_time, (publish_time, message_id)) AS publish_time,
       arg_max(cost, (publish_time, message_id)) AS cost, arg_max(budget, (publish_time, message_id)) AS budget,
       arg_max(cost > budget, (publish_time, message_id)) AS over_budget, count(DISTINCT message_id) AS alerts
FROM ({DECODE_BUDGET_ALERTS_SQL}) WHERE accepted GROUP BY project
"""

#: Each change of every cell's value, and the version of the next change.
ACCOUNT_HISTORY_JOB_SQL = """
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, version ORDER BY is_put DESC, value DESC) AS rn
    FROM (SELECT row_key, family, qualifier, value, version, 0 AS is_put FROM account_cells
          UNION ALL SELECT row_key, family, qualifier, value, version, 1 FROM account_puts)) WHERE rn = 1),
c AS (SELECT *, lag(value) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS before,
             row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS n FROM v)
SELECT row_key, family, qualifier, value, version AS valid_from,
       lead(version) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS valid_to
FROM c WHERE n = 1 OR value IS DISTINCT FROM before
"""
