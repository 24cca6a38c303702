"""Join operations plans to workshops and summarize them by category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, when

from quipuflow.functions.display import MISSING_TEXT
from quipuflow.operators.joins import lookup_join
from quipuflow.operators.statistics import summarize_groups
from quipuflow.sources.workbooks import named_cell
from quipuflow.staging import materialize, materialize_summary

PLAN_SHEET = "Plan de Operaciones"
WORKSHOP_SCHEMA = "workshop_id string, workshop_name string, district string, bays int, hourly_rate double, opened_on date"


def join_workshops(plan_rows: DataFrame, workshops: DataFrame) -> DataFrame:
    """Left join plan rows to all matching workshop directory records on `workshop_id`.

    The join is null-safe: a row with a null `workshop_id` matches the records with a null ID.
    """
    plan_items = plan_rows.select(
        "file_id",
        "row_no",
        named_cell("ITEM")["cell_text"].alias("item"),
        named_cell("WORKSHOP_ID")["cell_text"].alias("workshop_id"),
    )
    lookup = workshops.selectExpr(
        "workshop_id",
        "file_id AS directory_id",
        "record_no",
        "workshop_name",
        "district",
    )
    return lookup_join(plan_items, materialize_summary(lookup), ["workshop_id"], "left")


def summarize_categories(plan_rows: DataFrame, skip_missing: bool = True) -> DataFrame:
    """Count plan rows per category and compute the mean and median unit value from numeric cells."""
    unit_value = named_cell("UNIT_VALUE")
    values = plan_rows.select(
        coalesce(named_cell("CATEGORY")["cell_text"], lit(MISSING_TEXT)).alias(
            "category"
        ),
        when(
            unit_value["cell_type"] == "number", unit_value["cell_text"].cast("double")
        ).alias("unit_value"),
    )
    return summarize_groups(
        materialize(values), ["category"], "unit_value", skip_missing
    )
