"""Test both approximation jobs against exact results on nulls, duplicates and unnormalized keys."""

import math
import random
from collections import defaultdict

from perilworks.plans.totals import approx_portfolio_location_counts
from perilworks.plans.validation import approx_loss_drift_quantiles
from tests.support import sheet, collect_sorted_tuples


def test_approx_location_counts_are_within_tolerance(spark, make_tables):
    rng = random.Random(11)
    portfolios_by_account = {1: ["A"], 2: ["A", "A", "B"], 3: ["b"], 4: []}
    accounts = [
        {
            "db_name": db,
            "accgrpid": account_id,
            "portfolios": [{"portname": name} for name in names],
        }
        for db in ("first", "second")
        for account_id, names in portfolios_by_account.items()
    ]
    location_numbers = [
        template.format(n) for template in ("L{}", "l{} ", "L{}\t") for n in range(400)
    ]
    locations = [
        {
            "db_name": rng.choice(["first", "second"]),
            "accgrpid": rng.choice([*portfolios_by_account, 99, None]),
            "locnum": rng.choice(location_numbers if n % 10 else [None, "", " "]),
        }
        for n in range(4000)
    ]
    locations_by_scope = defaultdict(list)
    for row in locations:
        names, db = set(portfolios_by_account.get(row["accgrpid"], [])), row["db_name"]
        if names and row["locnum"] is not None:
            portfolio_scopes = [("PORTFOLIO", db, name) for name in names]
            for scope in [
                *portfolio_scopes,
                ("DATABASE", db, None),
                ("ALL", None, None),
            ]:
                locations_by_scope[scope].append(row["locnum"].rstrip(" ").upper())

    tables = make_tables(edm_accounts=accounts, edm_locations=locations)
    estimates = {
        row[:3]: row
        for row in approx_portfolio_location_counts(spark, tables).collect()
    }
    assert estimates.keys() == locations_by_scope.keys()
    for scope, location_keys in locations_by_scope.items():
        distinct_count = len(set(location_keys))
        assert estimates[scope].location_rows == len(location_keys)
        assert abs(estimates[scope].approx_locations - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_empty_input_returns_zero_overall_location_count(spark, make_tables):
    counts_df = approx_portfolio_location_counts(spark, make_tables())
    assert collect_sorted_tuples(counts_df) == [("ALL", None, None, 0, 0)]


def test_approx_drift_percentiles_are_within_tolerance(spark, make_tables):
    rng = random.Random(12)
    losses, drifts_by_peril = [], defaultdict(list)
    for event_id in [None, *range(6000)]:
        peril = rng.choice(["WS", "ws", None])
        prod_loss = rng.choice([None, 10.0, 10.0, 10.0])
        test_loss = rng.choice(
            [None, prod_loss, rng.lognormvariate(0, 3), -rng.random()]
        )
        # The first record is a stale fetch, superseded by the third.
        for analysis_id, loss, record_peril in (
            (2, 1e9, "EQ"),
            (1, prod_loss, peril),
            (2, test_loss, "EQ"),
        ):
            key = {
                "analysis_id": analysis_id,
                "perspective": "GR",
                "event_id": event_id,
            }
            values = {
                "loss_table": "ELT",
                "position_value": loss,
                "peril": record_peril,
            }
            losses.append(key | values | {"row_id": len(losses)})
        if None not in (prod_loss, test_loss) and prod_loss != test_loss:
            drifts_by_peril[peril] += [abs(test_loss - prod_loss)] * 2

    pair = {"production_app_analysis_id": "1", "test_app_analysis_id": "2"}
    analyses = [{"analysis_id": n, "app_analysis_id": str(n)} for n in (1, 2)]
    duplicate_pair_rows = sheet("Analysis Pairs", pair, pair)
    tables = make_tables(
        sheet_rows=duplicate_pair_rows, analyses=analyses, losses=losses
    )
    estimates = {
        row.peril: row for row in approx_loss_drift_quantiles(spark, tables).collect()
    }
    assert estimates.keys() == drifts_by_peril.keys()
    for peril, row in estimates.items():
        exact_drifts = sorted(drifts_by_peril[peril])
        assert (row.drift_count, row.max_drift) == (len(exact_drifts), exact_drifts[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low, high = (
                math.floor((quantile + margin) * len(exact_drifts))
                for margin in (-0.005, 0.005)
            )
            assert exact_drifts[low] <= estimate <= exact_drifts[high]
