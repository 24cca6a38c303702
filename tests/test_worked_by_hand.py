"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from quipuflow.cli import QUERIES
from quipuflow.sources import tables
from tests.support import approx, collect_tuples, write_rows
from tests.test_pricing import RATE_FACTOR_ROWS, make_request_rows

# All sign combinations for three factors, so the factors are uncorrelated.
SIGN_COMBINATIONS = list(product([-1.0, 1.0], repeat=3))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(
        query_name: str, *order_by: str, **rows_by_table: list[tuple]
    ) -> list[tuple]:
        for table, rows in rows_by_table.items():
            write_rows(tmp_path, getattr(tables, table.upper()), rows)
        return collect_tuples(QUERIES[query_name](spark, str(tmp_path)), *order_by)

    return run_query


def make_quote_tables(*overrides: dict) -> dict[str, list[tuple]]:
    """Build duplicated quote requests and neutral rate factors.

    Each request defaults to one month of 100 km without indexation, at a per-km rate of a quarter of the cycle cost.
    """
    defaults = {
        "interval_km": "1",
        "cycle_cost": "40",
        "usd_pct": "0",
        "uf_pct": "0",
        "monthly_km": "100",
        "term_months": "1",
    }
    neutral_factors = [(*factor[:3], 1.0) for factor in RATE_FACTOR_ROWS]
    return {
        "quote_requests": make_request_rows(
            *(defaults | override for override in overrides)
        )
        * 2,
        "rate_factors": neutral_factors,
    }


def date_from_offset(days: int) -> date:
    return date(2026, 1, 1) + timedelta(days)


def make_return_rows(firm_id: int, *daily_returns: tuple) -> list[tuple]:
    """Build asset return rows from daily (`ri`, `mkt`, `smb`, `hml`) tuples, duplicating each row."""
    return [
        (firm_id, date_from_offset(offset), None, *values)
        for offset, values in enumerate(daily_returns)
    ] * 2


def test_quote_alarms(run):
    # The rates 10, 11, 12, 13 and 17 have Q1 = 11 and Q3 = 13, so the upper IQR fence is 16.
    overrides = [{"cycle_cost": str(4 * rate)} for rate in (10, 11, 12, 13, 17)]
    overrides[0] |= {"usd_pct": "10", "usd_weight_pct": 50.0}
    overrides[1] |= {"uf_pct": "-5"}
    expected = [
        (0, 10.0, 1050.0, True, False, False),
        (4, 17.0, 1700.0, False, False, True),
    ]
    assert run("quote_alarms", **make_quote_tables(*overrides)) == approx(expected)


def test_quote_error_digest(run):
    early = datetime(2026, 1, 1, 8)
    late = datetime(2026, 1, 1, 23, 59)
    next_day = datetime(2026, 1, 2)
    zero_km_requests = [
        {"requested_at": timestamp, "monthly_km": "0"}
        for timestamp in (late, early, next_day)
    ]
    other_requests = [{"requested_at": early}, {"requested_at": early, "axles": "9x9"}]
    assert run(
        "quote_error_digest",
        "request_day",
        "error",
        **make_quote_tables(*zero_km_requests, *other_requests)
    ) == [
        (date_from_offset(0), "not_positive", 2, early, late, 0.5, 2),
        (date_from_offset(0), "unknown:axles", 1, early, early, 0.25, 1),
        (date_from_offset(1), "not_positive", 1, next_day, next_day, 1.0, 2),
    ]


def test_portfolio_monthly_payments(run):
    # The first quote is due on 31 January, 3 March and 31 March at a doubling rate; the second once, on 1 March.
    doubling_request = {
        "start_date": date(2026, 1, 31),
        "term_months": "3",
        "usd_pct": "100",
        "usd_weight_pct": 100.0,
    }
    monthly_payments = run(
        "portfolio_monthly_payments",
        **make_quote_tables(
            doubling_request, {"start_date": date(2026, 3, 1), "monthly_km": "200"}
        )
    )
    expected = [
        (date(2026, 1, 1), 1, 1, 100, 2000.0, 20.0),
        (date(2026, 3, 1), 3, 2, 400, 14000.0, 35.0),
    ]
    assert [(month, *metrics) for month, _, _, *metrics in monthly_payments] == approx(
        expected
    )


def test_segment_counts_by_zone(run):
    zones = ["Sur", " Sur\t", "Sur", None, None, None]
    rows = [(i, "c", None, zone, str(i), None, None) for i, zone in enumerate(zones)]
    assert run(
        "segment_counts_by_zone", "zone_name", "segment_no", customer_purchases=rows
    ) == [
        ("DESCONOCIDO", "BAJO", 1, 0, 0),
        ("DESCONOCIDO", "MEDIO", 2, 1, 1 / 3),
        ("DESCONOCIDO", "ALTO", 3, 2, 2 / 3),
        ("Sur", "BAJO", 1, 2, 2 / 3),
        ("Sur", "MEDIO", 2, 1, 1 / 3),
        ("Sur", "ALTO", 3, 0, 0),
    ]


def test_supplier_top_anomalies(run):
    # Thirty identical awards form one cluster. Each of the other three is an outlier in a different feature.
    features = [(100.0, 3, 30)] * 30 + [(100.0, 90, 30), (1e9, 3, 30), (100.0, 3, 900)]
    rows = [
        (tender_id, "A", None, *values, "grande", None)
        for tender_id, values in enumerate(features)
    ]
    ranked_anomalies = [(1, 31, 1e9), (2, 30, 100.0), (3, 32, 100.0)]
    assert run("supplier_top_anomalies", "amount_rank", tenders=rows) == [
        ("A", *anomaly, 3, 1e9 + 200, 3 / 33) for anomaly in ranked_anomalies
    ]


def test_direct_award_suppliers(run):
    four_of_five_direct = [("A", 1.0, 1, "Trato Directo")] * 4 + [("A", 1.0, 1, None)]
    single_bidder_awards = [
        ("B", amount, 1, "Por Trato Directo")
        for amount in (10.0, 5.0, -3.0, math.inf, None)
    ]
    awards = [
        *four_of_five_direct,
        *single_bidder_awards,
        ("B", 1.0, 2, "trato directo"),
        (None, 1.0, 1, "Trato Directo"),
    ]
    rows = [
        (i, supplier, None, amount, bidders, 1, None, modality)
        for i, (supplier, amount, bidders, modality) in enumerate(awards)
    ]
    assert run("direct_award_suppliers", tenders=rows) == [("B", 6, 5, 5 / 6, 5, 16.0)]


def test_pooled_factor_regression(run):
    # The total sum of squares of ri is 8 * (4 + 9 + 1) = 112. The RSS is 80 with one factor and 8 with three.
    returns = [
        (1 + 2 * mkt + 3 * smb + mkt * smb * hml, mkt, smb, hml)
        for mkt, smb, hml in SIGN_COMBINATIONS
    ]
    std_err_1f = math.sqrt(80 / 6 / 8)
    std_err_3f = math.sqrt(8 / 4 / 8)
    actual = run(
        "pooled_factor_regression",
        "model_name",
        "term",
        asset_returns=make_return_rows(1, *returns[:3])
        + make_return_rows(2, *returns[3:]),
    )
    expected = [
        ("1F", term, coef, std_err_1f, coef / std_err_1f, 8, 32 / 112)
        for term, coef in (("const", 1.0), ("mkt", 2.0))
    ]
    loadings = ("const", 1.0), ("hml", 0.0), ("mkt", 2.0), ("smb", 3.0)
    assert actual == approx(
        expected
        + [
            ("3F", term, coef, std_err_3f, coef / std_err_3f, 8, 104 / 112)
            for term, coef in loadings
        ]
    )


def test_factor_model_selection(run):
    # On eight training days, 1F fits ri = 2 * mkt and 3F fits ri = 2 * mkt + smb. Two more days form the test set.
    training = [(2 * mkt + smb, mkt, smb, hml) for mkt, smb, hml in SIGN_COMBINATIONS]
    persistent_smb_rows = make_return_rows(
        1, *training, (4.0, 1.0, 2.0, 0.0), (-2.0, 0.0, -1.0, 0.0)
    )
    transient_smb_rows = make_return_rows(
        2, *training, (2.0, 1.0, 2.0, 0.0), (1.0, 0.0, -1.0, 0.0)
    )
    expected = [
        (1, 8, 2, 4.0, 2.0, 0.5, 0.5, "3F", date_from_offset(8), 400.0),
        (2, 8, 2, 0.5, 0.5, 4.0, 2.0, "1F", date_from_offset(8), 200.0),
    ]
    assert run(
        "factor_model_selection",
        asset_returns=persistent_smb_rows
        + transient_smb_rows
        + make_return_rows(3, *training[1:]),
    ) == approx(expected)


def test_asset_sharpe_table(run):
    rows = make_return_rows(
        1, (1.0, 0.1, None, None), (5.0, 0.1, None, None), (9.0, None, None, None)
    )
    assert run("asset_sharpe_table", "series_name", asset_returns=rows) == [
        (1, "mkt", 2, 0.1, 0, None),
        (1, "ri", 2, 3, 2, 1.5),
    ]


def test_asset_factor_matrices(run):
    rows = make_return_rows(
        1, (1.0, 2.0, 1.0, 0.3), (2.0, 0.0, 3.0, 0.3), (3.0, -2.0, 2.0, 0.3)
    ) + make_return_rows(2, (1.0,) * 4)
    cells = {
        (a, b): stats
        for _, a, b, *stats in run("asset_factor_matrices", asset_returns=rows)
    }
    pairs = ("mkt", "mkt"), ("ri", "mkt"), ("smb", "ri"), ("mkt", "smb"), ("hml", "hml")
    assert len(cells) == 16 and all(cells[a, b] == cells[b, a] for a, b in cells)
    assert [cells[pair] for pair in pairs] == approx(
        [[3, 4.0, 1.0], [3, -2.0, -1.0], [3, 0.5, 0.5], [3, -1.0, -0.5], [3, 0, None]]
    )


def test_asset_return_histograms(run):
    rows = make_return_rows(
        1, *((ri, 2.0, None, None) for ri in (0.0, 1.9, 2.0, 30.0, math.nan))
    )
    bins = run("asset_return_histograms", "series_name", "bin_no", asset_returns=rows)
    non_empty_bins = [
        ("mkt", 8, 1.5 + 7 / 15, 1.5 + 8 / 15, 5),
        ("ri", 1, 0, 2, 2),
        ("ri", 2, 2, 4, 1),
        ("ri", 15, 28, 30, 1),
    ]
    assert len(bins) == 30 and [row[1:] for row in bins if row[-1]] == approx(
        non_empty_bins
    )


def test_sector_return_summary(run):
    firms = [
        (firm_id, sector, *[None] * 5)
        for firm_id, sector in [(1, "Banca"), (2, "Banca"), (3, None), (5, "Pesca")]
    ]
    returns_by_firm = {1: (1.0, 2.0, None), 2: (4.0, 9.0), 3: (math.nan,), 4: (7.0,)}
    rows = [
        row
        for firm_id, returns in returns_by_firm.items()
        for row in make_return_rows(
            firm_id, *((ri, None, None, None) for ri in returns)
        )
    ]
    assert run(
        "sector_return_summary", "is_listed", "sector", firms=firms, asset_returns=rows
    ) == [
        (False, "DESCONOCIDO", 1, 1, 1, 7.0, 7.0),
        (True, "Banca", 2, 5, 4, 4.0, 3.0),
        (True, "DESCONOCIDO", 1, 1, 0, None, None),
    ]


def test_episode_summary(run):
    # Two betting runs score 2 and 0. The trading run buys at 10, pays a 0.05 fee, and ends with a share worth 13.
    bets = [(1, 1, 1), (1, 0, 0), (1, 5, 5), (2, 1, -1)]
    log_rows = [
        (run_id, step, "bet", choice, None, None, outcome, None)
        for step, (run_id, choice, outcome) in enumerate(bets)
    ]
    log_rows += [
        (3, step, "trade", signal, None, price, None, None)
        for step, (signal, price) in enumerate([(2, 10), (1, 12), (0, 13)])
    ]
    expected = [
        ("bet", 2, 1.0, 1.0, 0.0, 2.0),
        ("trade", 1, 102.95, 0.0, 102.95, 102.95),
    ]
    assert run("episode_summary", decision_log=log_rows * 2) == approx(expected)


def test_bet_matching_backtest(run, scale):
    # Over 60 up outcomes, the probability of betting up goes from 50% to 98% in 13 steps, then stays at 99% for 47.
    # The three down outcomes then have loss probabilities of 99%, 95% and 91%.
    outcomes_by_run = {1: [1, 1, 0], 2: [1] * 60 + [-1] * 3}
    log_rows = [
        (run_id, 7 * step, "bet", -1, None, None, outcome, None)
        for run_id in outcomes_by_run
        for step, outcome in enumerate(outcomes_by_run[run_id])
    ]
    expected = [
        (1, 3, 1, 1.5, 1.46, 0.54),
        (2, 63, 3, 31.5, 13 * 0.74 + 47 * 0.99 + 0.01 + 0.05 + 0.09, 0.87),
    ]
    assert run(
        "bet_matching_backtest", decision_log=log_rows[::-1] + log_rows
    ) == approx(expected)


def test_price_sequence_windows(run):
    prices = [4.0] * 5 + [None] + [4.0] * 5 + [2.0, 6.0]
    rows = [
        (1, date_from_offset(offset), price, *[None] * 4)
        for offset, price in enumerate(prices)
    ] * 2 + [(2, date_from_offset(20), 1.0, *[None] * 4)]
    assert run("price_sequence_windows", "end_date", asset_returns=rows) == [
        (1, date_from_offset(0), date_from_offset(10), [4] * 10, [5] * 10),
        (1, date_from_offset(1), date_from_offset(11), [4] * 9 + [2], [10] * 9 + [0]),
        (
            1,
            date_from_offset(2),
            date_from_offset(12),
            [4] * 8 + [2, 6],
            [5] * 8 + [0, 10],
        ),
    ]


def test_tender_row_chunks(run):
    rows = [(1000, "", date_from_offset(0), 2.5e7, 3, None, "a | b", None)] + [
        (3 * i, *[None] * 7) for i in range(40)
    ]
    first_chunk, last_chunk = run("tender_row_chunks", tenders=rows)
    assert first_chunk[:3] == (1, 1, 40) and first_chunk[3].splitlines()[2].startswith(
        "tender_id=3 | supplier_code=NA"
    )
    assert last_chunk[:3] == (2, 41, 41) and last_chunk[3] == (
        "Rows 41-41:\ntender_id=1000 | supplier_code= | awarded_on=2026-01-01 | amount=25000000 | bidders=3 | "
        "process_days=NA | supplier_size=a | b | modality=NA"
    )
