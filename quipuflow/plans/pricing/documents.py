"""Render priced contracts as client-facing text."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    transform,
    zip_with,
)

from quipuflow.functions.aggregates import build_struct
from quipuflow.functions.display import (
    format_local_date,
    local_number,
    percentage,
    pesos,
)
from quipuflow.plans.pricing.quotes import compute_month_terms

MONTHS_SHOWN = 12

_QUOTE_TEMPLATE = """\
COTIZACIÓN DE MANTENCIÓN N.º %s
%sComienza el %s
Emitida el %s

RESUMEN
%s

CONDICIONES
%s

PRIMEROS PAGOS
Mes | Vence | CLP por km | Km | Pago
%s
"""


def _format_summary_fields() -> dict[str, Column]:
    return {
        "Tarifa base por km": local_number(col("base_rate")),
        "Tarifa ajustada por km": local_number(col("adjusted_rate")),
        "Primer pago": pesos(col("first_payment")),
        "Total del contrato": pesos(col("contract_total")),
    }


def _get_parameter_fields() -> dict[str, Column]:
    return {
        "Ejes": col("axles"),
        "Zona": col("zone_name"),
        "Operación": col("operation_type"),
        "Km entre servicios": col("typed.interval_km"),
        "Costo del ciclo": col("typed.cycle_cost"),
        "Km al mes": col("typed.monthly_km"),
        "Meses de plazo": col("typed.term_months"),
        "Alza mensual del dólar (%)": col("typed.usd_pct"),
        "Alza mensual de la UF (%)": col("typed.uf_pct"),
        "Ponderación del dólar (%)": percentage(col("usd_weight_pct")),
        "Ponderación de la UF (%)": percentage(100 - col("usd_weight_pct")),
        "Factor de ajuste": local_number(col("factor_total")),
    }


def _build_instalment(month_no: Column) -> Column:
    terms = compute_month_terms(month_no)
    return build_struct(
        month_no=month_no,
        **{name: terms[name] for name in ("due_date", "month_rate", "payment")},
    )


def _format_instalment_line(instalment: Column) -> Column:
    due_date = format_local_date(instalment["due_date"])
    rate = local_number(instalment["month_rate"])
    return concat_ws(
        " | ",
        instalment["month_no"],
        due_date,
        rate,
        "monthly_km",
        pesos(instalment["payment"]),
    )


def _format_labelled_lines(labels: list[str], values_col: str) -> Column:
    lines = zip_with(
        lit(labels), values_col, lambda label, value: concat_ws(": ", label, value)
    )
    return array_join(lines, "\n")


def format_display_summary(contracts: DataFrame) -> DataFrame:
    """Format each contract's start date and four summary figures as localized strings."""
    column_names = (
        "base_rate_text",
        "adjusted_rate_text",
        "first_payment_text",
        "contract_total_text",
    )
    return contracts.select(
        "quote_id",
        "client",
        format_local_date(col("start_date")).alias("start_text"),
        *(
            text.alias(name)
            for name, text in zip(
                column_names, _format_summary_fields().values(), strict=True
            )
        ),
    )


def render_documents(contracts: DataFrame, issued_at: datetime) -> DataFrame:
    """Render a printable quote per contract with its summary figures, raw input parameters and first instalments."""
    summary_fields = _format_summary_fields()
    parameter_fields = _get_parameter_fields()
    months = expr(f"sequence(1, least(term_months, {MONTHS_SHOWN}))")
    sections = {
        "headline": array(*summary_fields.values()),
        "parameter_values": array(*parameter_fields.values()),
        "month_lines": transform(
            transform(months, _build_instalment), _format_instalment_line
        ),
    }
    text = format_string(
        _QUOTE_TEMPLATE,
        "quote_id",
        coalesce(concat(lit("Cliente: "), "client", lit("\n")), lit("")),
        format_local_date(col("start_date")),
        lit(f"{issued_at:%d-%m-%Y %H:%M}"),
        _format_labelled_lines(list(summary_fields), "headline"),
        _format_labelled_lines(list(parameter_fields), "parameter_values"),
        array_join("month_lines", "\n"),
    )
    return contracts.withColumns(sections).select(
        "quote_id", *sections, text.alias("document_text")
    )
