from datetime import date, datetime

import pytest

from quipuflow.plans.pricing import documents, jobs, monitoring, queries, quotes
from quipuflow.sources.tables import QUOTE_REQUESTS, RATE_FACTORS
from tests.support import approx, create_dataframe, collect_tuples, write_rows

RATE_FACTOR_ROWS = [
    (2, "axles", "6x2", 1.02),
    (2, "zone_name", "Zona 02 Centro", 1.02),
    (2, "operation_type", "Larga distancia", 1.0),
]
STANDARD_REQUEST = {
    "requested_at": datetime(2025, 9, 7, 0, 30, 0, 123456),
    "client": "Flotas de Prueba",
    "start_date": date(2026, 2, 1),
    "interval_km": "30000",
    "cycle_cost": "3.600.000",
    "usd_pct": "0,5",
    "uf_pct": "0,2",
    "usd_weight_pct": 80.0,
    "monthly_km": "10000",
    "term_months": "36",
    "axles": "6x2",
    "zone_name": "Zona 02 Centro",
    "operation_type": "Larga distancia",
}


def make_request_rows(*overrides: dict) -> list[tuple]:
    """Build one row per dict of overrides applied to the standard request. The client is fictitious."""
    return [
        (quote_id, *(STANDARD_REQUEST | override).values())
        for quote_id, override in enumerate(overrides)
    ]


def run_assessment(spark, *overrides: dict):
    requests_df = create_dataframe(
        spark, QUOTE_REQUESTS.schema, make_request_rows(*overrides) * 2
    )
    return quotes.assess_requests(
        requests_df,
        create_dataframe(
            spark, RATE_FACTORS.schema, RATE_FACTOR_ROWS + [(1, "axles", "4x2", 1.0)]
        ),
    )


def test_standard_request_matches_known_prices(spark, scale):
    contract = run_assessment(spark, {})
    prices = contract.select(
        "base_rate", "adjusted_rate", "first_payment", "contract_total"
    )
    assert collect_tuples(prices) == approx(
        [(30.0, 31.212, 313493.328, 12203564.733904937)], 1e-12
    )
    schedule = collect_tuples(
        quotes.build_monthly_schedule(contract).select(
            "month_no", "month_rate", "payment", "blend_index"
        )
    )
    assert schedule[11] == approx(
        (12, 32.90354692095416, 329035.4692095416, 1.0541954030806793), 1e-12
    )
    assert schedule[35:] == approx(
        [(36, 36.58858020594749, 365885.80205947487, 1.1722600347926275)], 1e-12
    )


def test_contract_totals_match_summed_payments_at_extreme_rates(spark):
    rates = ["0", "0,0000000001", "-99,9", "6", "1e-320"]
    contracts = run_assessment(
        spark,
        *({"usd_pct": rate, "uf_pct": "0", "term_months": "1200"} for rate in rates)
    )
    payment_totals = (
        quotes.build_monthly_schedule(contracts).groupBy("quote_id").sum("payment")
    )
    assert collect_tuples(contracts.select("quote_id", "contract_total")) == approx(
        collect_tuples(payment_totals), 1e-12
    )


def test_reports_first_failed_validation_rule(spark):
    cases = [
        (
            {
                "term_months": "1200,9",
                "usd_weight_pct": 0.0,
                "monthly_km": "2147483647,5",
            },
            None,
        ),
        ({"cycle_cost": " \t", "uf_pct": "x"}, "missing:cycle_cost"),
        (
            {"usd_pct": "0,125", "monthly_km": None, "interval_km": "0"},
            "not_numeric:usd_pct",
        ),
        ({"term_months": "0,5", "usd_pct": "-100"}, "not_positive"),
        ({"interval_km": "-1e30"}, "not_positive"),
        ({"uf_pct": "-100", "axles": None}, "rate_too_low"),
        ({"axles": "4x2", "zone_name": None}, "unknown:axles"),
        ({"zone_name": "6x2"}, "unknown:zone_name"),
        (
            {"operation_type": "larga distancia", "start_date": None},
            "unknown:operation_type",
        ),
        ({"start_date": None, "usd_weight_pct": None}, "missing:start_date"),
        ({"usd_weight_pct": float("nan")}, "out_of_range"),
        ({"interval_km": "2147483648"}, "out_of_range"),
        ({"term_months": "1e30"}, "out_of_range"),
    ]
    assessed_df = run_assessment(spark, *(override for override, _ in cases))
    outcomes = collect_tuples(
        assessed_df.selectExpr("quote_id", "error", "contract_total IS NULL")
    )
    assert outcomes == [
        (quote_id, error, error is not None)
        for quote_id, (_, error) in enumerate(cases)
    ]


def test_rendered_documents_include_all_values(spark):
    contracts = run_assessment(
        spark,
        {"client": "100% Carga"},
        {"term_months": " 2", "usd_weight_pct": 62.5, "client": None},
    )
    full_doc, short_doc = collect_tuples(
        documents.render_documents(contracts, datetime(2026, 1, 15, 9, 5))
    )
    _, headline, parameters, schedule_lines, text = full_doc
    assert headline == ["30,00", "31,21", "CLP 313.493", "CLP 12.203.565"]
    assert parameters[:6] == [
        "6x2",
        "Zona 02 Centro",
        "Larga distancia",
        "30000",
        "3.600.000",
        "10000",
    ]
    assert parameters[6:] == ["36", "0,5", "0,2", "80", "20", "1,04"]
    assert schedule_lines[11:] == ["12 | 01-01-2027 | 32,90 | 10000 | CLP 329.035"]
    expected_parts = [
        "100% Carga",
        "01-02-2026",
        "15-01-2026 09:05",
        *headline,
        *parameters,
        *schedule_lines,
    ]
    assert all(part in text for part in expected_parts)
    assert (short_doc[2][6], short_doc[2][9:11], len(short_doc[3])) == (
        " 2",
        ["62.5", "37.5"],
        2,
    )
    assert "Cliente" not in short_doc[4] and "null" not in short_doc[4]


def test_every_contract_has_a_stored_document(spark, small_dir):
    summary_df = queries.quote_display_summary(spark, small_dir).drop(
        "client", "start_text"
    )
    documents_df = queries.quote_documents(spark, small_dir).select(
        "quote_id", "headline"
    )
    assert [
        (quote_id, *headline) for quote_id, headline in collect_tuples(documents_df)
    ] == collect_tuples(summary_df)


def test_audit_log_round_trips_raw_input_text(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "\\",
        '\\"',
    ]
    texts += ["\tñ ", "null", "#", "a\x00b"]
    assessed_df = run_assessment(
        spark, *({"interval_km": text, "operation_type": text} for text in texts)
    )
    audit_log_df = monitoring.log_outcomes(assessed_df, str(tmp_path / "log"))
    expected = [
        (quote_id, STANDARD_REQUEST["requested_at"], text, text)
        for quote_id, text in enumerate(texts)
    ]
    assert (
        collect_tuples(
            audit_log_df.select(
                "quote_id", "requested_at", "interval_km", "operation_type"
            )
        )
        == expected
    )


def test_rerun_writes_no_duplicates_and_preserves_existing_log_files(spark, tmp_path):
    factors_path = write_rows(tmp_path, RATE_FACTORS, RATE_FACTOR_ROWS)
    output_dir = tmp_path / "out"
    initial_requests_path = write_rows(
        tmp_path, QUOTE_REQUESTS, make_request_rows({}, {"axles": ""})
    )
    jobs.price_portfolio(spark, initial_requests_path, factors_path, str(output_dir))
    initial_log_files = {
        path: path.read_bytes() for path in output_dir.glob("audit_log/*.csv")
    }
    rerun_requests_path = write_rows(
        tmp_path, QUOTE_REQUESTS, make_request_rows({}, {"axles": ""}, {}) * 2
    )
    outputs = jobs.price_portfolio(
        spark, rerun_requests_path, factors_path, str(output_dir)
    )
    counts = {name: table.count() for name, table in outputs.items()}
    assert counts == {"contracts": 2, "schedule": 72, "rejected": 1, "audit_log": 3}
    assert initial_log_files and all(
        path.read_bytes() == content for path, content in initial_log_files.items()
    )


@pytest.mark.parametrize("factors", [RATE_FACTOR_ROWS, []])
def test_factor_comparison_is_empty_without_previous_version(spark, factors):
    requests_df = create_dataframe(spark, QUOTE_REQUESTS.schema, make_request_rows({}))
    assert monitoring.compare_factor_versions(
        requests_df, create_dataframe(spark, RATE_FACTORS.schema, factors)
    ).isEmpty()
