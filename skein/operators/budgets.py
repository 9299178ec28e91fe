"""Budget notifications: decode base64 JSON alerts and pick the running
machines of projects that went over budget."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions import jsonkinds as J
from skein.operators.common import DEFAULT_BROADCAST_BYTES, lookup_join

#: Standard base64 with padding, and nothing else.
BASE64_SHAPE = r"\A(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

#: Status of a machine that is running.
RUNNING = "RUNNING"


def decode_budget_alerts(alerts: DataFrame, data: str = "data") -> DataFrame:
    """Add ``accepted``, ``project``, ``cost`` and ``budget``.

    ``data`` is decoded as padded base64, then UTF-8, then a JSON object.
    ``budget`` is ``budgetAmount``, or the misspelt ``budgetAmmount`` when the
    former is absent.  Rows failing any step, or whose project is not a
    string or whose amounts are not JSON numbers, are not accepted.
    """
    numeric_kinds = (*J.INTEGER_KINDS, "DOUBLE", "FLOAT")

    def numeric(kind_col: str):
        return F.col(kind_col).isin(*numeric_kinds) | F.col(kind_col).startswith("DECIMAL")

    # Each stage is its own projection, so the decode and the JSON parse run
    # once per row instead of once per use inside conditional expressions.
    raw = F.when(F.col(data).rlike(BASE64_SHAPE), F.try_to_binary(F.col(data), F.lit("base64")))
    staged = (
        alerts.withColumn("_text", raw.cast("string"))
        .withColumn("_v", J.parse(F.when(F.is_valid_utf8("_text"), F.col("_text"))))
        .withColumn(
            "_budget",
            F.coalesce(
                F.variant_get("_v", "$.budgetAmount", "variant"), F.variant_get("_v", "$.budgetAmmount", "variant")
            ),
        )
        .withColumn("_is_obj", J.as_object(F.col("_v")).isNotNull())
        .withColumn("_pk", J.kind(F.col("_v"), "$.budgetDisplayName"))
        .withColumn("_ck", J.kind(F.col("_v"), "$.costAmount"))
        .withColumn("_bk", F.schema_of_variant("_budget"))
    )
    project = F.when(F.col("_is_obj") & (F.col("_pk") == "STRING"), F.variant_get("_v", "$.budgetDisplayName", "string"))
    cost = F.when(numeric("_ck"), F.try_variant_get("_v", "$.costAmount", "double"))
    budget = F.when(numeric("_bk"), F.try_variant_get("_budget", "$", "double"))
    accepted = F.coalesce(project.isNotNull() & cost.isNotNull() & budget.isNotNull(), F.lit(False))
    decoded = F.struct(
        accepted.alias("accepted"),
        F.when(accepted, project).alias("project"),
        F.when(accepted, cost).alias("cost"),
        F.when(accepted, budget).alias("budget"),
    )
    return staged.select(*alerts.columns, F.inline(F.array(decoded)))


def over_budget_projects(decoded: DataFrame) -> DataFrame:
    """Distinct projects with an accepted alert whose cost is strictly above budget."""
    return decoded.where(F.col("accepted") & (F.col("cost") > F.col("budget"))).select("project").distinct()


def over_budget_instances(
    decoded: DataFrame,
    instances: DataFrame,
    max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Running instances of over-budget projects, each once (a semi join)."""
    running = instances.where(F.col("status") == RUNNING)
    return lookup_join(running, over_budget_projects(decoded), "project", "left_semi", max_broadcast_bytes)


def latest_project_cost(decoded: DataFrame) -> DataFrame:
    """Per project: its latest accepted alert (ties to the greatest message id),
    whether that alert is over budget, and the distinct alerts accepted."""
    ok = decoded.where("accepted")
    latest = F.max(F.struct("publish_time", "message_id", "cost", "budget"))
    return (
        ok.groupBy("project")
        .agg(latest.alias("l"), F.count_distinct("message_id").alias("alerts"))
        .select(
            "project",
            F.col("l.publish_time").alias("publish_time"),
            F.col("l.cost").alias("cost"),
            F.col("l.budget").alias("budget"),
            (F.col("l.cost") > F.col("l.budget")).alias("over_budget"),
            "alerts",
        )
    )
