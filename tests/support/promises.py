"""Property checks for jobs with no exact expected output: sampling, sketches and models.

Each check takes a job's result and its input directory, and must be named after the job.
"""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support.tables import to_pandas, run_specification
from turnout.operators.injection import LABEL_VARIANTS, NULL_RATES
from turnout.sources.schemas import CLUB_TABLE_SCHEMAS, PRIMARY_KEYS

CHECKS = {}


def promise(check):
    CHECKS[check.__name__] = check
    return check


def table(folder, table_name):
    return to_pandas(pq.read_table(f"{folder}/{table_name}.parquet"))


def load_reference_df(folder, relation_name):
    return to_pandas(run_specification(folder, relation_name))


def assert_within_binomial_bounds(count, trials, rate):
    assert abs(count - trials * rate) <= 5 * math.sqrt(trials * rate * (1 - rate)) + 3


def assert_estimate_close(estimate, exact):
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def assert_columns_equal(result, expected, key, columns):
    actual_df, expected_df = (
        df.set_index(key).sort_index()[columns] for df in (result, expected)
    )
    pd.testing.assert_frame_equal(
        actual_df, expected_df, check_dtype=False, check_index_type=False
    )


@promise
def inject_nulls(result, folder):
    for table_name, (column, rate) in NULL_RATES.items():
        source_df = table(folder, table_name).rename(
            columns={PRIMARY_KEYS[table_name]: "record_id"}
        )
        source_df["original_value"] = [
            None if pd.isna(v) else str(v) for v in source_df[column]
        ]
        actual_df = result[result.table_name == table_name]
        assert_columns_equal(actual_df, source_df, "record_id", ["original_value"])
        assert (
            actual_df.degraded_value.isna()
            | (actual_df.degraded_value == actual_df.original_value)
        ).all()
        non_null_df = actual_df.dropna(subset="original_value").merge(
            source_df, on="record_id"
        )
        for subset_df in [
            non_null_df,
            *(group for _, group in non_null_df.groupby("product_id")),
        ]:
            assert_within_binomial_bounds(
                subset_df.degraded_value.isna().sum(), len(subset_df), rate
            )


@promise
def inject_label_variants(result, folder):
    lines_df = load_reference_df(folder, "labelled_lines").rename(
        columns={"category_label": "variant_label"}
    )
    assert_columns_equal(result, lines_df, "ticket_line_id", ["category"])
    unmapped_dfs = (df[df.category == "Unmapped"] for df in (result, lines_df))
    assert_columns_equal(*unmapped_dfs, "ticket_line_id", ["variant_label"])
    for category, variants in LABEL_VARIANTS.items():
        sampled_labels = result.variant_label[result.category == category]
        assert set(sampled_labels) <= set(variants)
        for variant in variants:
            assert_within_binomial_bounds(
                (sampled_labels == variant).sum(),
                len(sampled_labels),
                1 / len(variants),
            )


def _check_transfers(result, folder, product_type):
    """Validate each transfer's sender, recipient and lead time before kickoff.

    Return the eligible ticket lines and the transfers with an added ``match`` column.
    """
    lines_df = load_reference_df(folder, "clean_ticket_lines").dropna(
        subset="purchaser_fan_id"
    )
    lines_df = lines_df[lines_df.product_type == product_type]
    transfers_df = result.merge(lines_df, on="ticket_line_id", suffixes=("", "_sold"))
    assert (
        len(transfers_df) == len(result)
        and (transfers_df.from_fan_id == transfers_df.purchaser_fan_id).all()
    )
    non_holder_ids = set(table(folder, "fan").fan_id) - set(
        load_reference_df(folder, "holders").fan_id
    )
    assert set(transfers_df.to_fan_id) <= non_holder_ids
    assert (
        transfers_df.to_fan_id.nunique()
        >= min(len(transfers_df), len(non_holder_ids)) // 2
    )

    transfers_df["match"] = transfers_df.product_id.fillna(transfers_df.product_id_sold)
    timestamps_df = load_reference_df(folder, "time_texts")
    fixtures_df = load_reference_df(folder, "fixtures").merge(
        timestamps_df, left_on="product_date", right_on="raw"
    )
    kickoffs = dict(zip(fixtures_df.product_id, fixtures_df.moment))
    for match_id, transferred_at in zip(
        transfers_df.match, transfers_df.transferred_at
    ):
        assert pd.isna(transferred_at) == pd.isna(kickoffs[match_id])
        assert pd.isna(transferred_at) or (
            kickoffs[match_id] - transferred_at
        ).total_seconds() / 3600 in range(2, 73)
    return lines_df, transfers_df


@promise
def inject_transfers(result, folder):
    lines_df, transfers_df = _check_transfers(result, folder, "Match")
    assert result.ticket_line_id.is_unique and result.product_id.isna().all()
    assert (result.from_fan_id != result.to_fan_id).all()
    assert_within_binomial_bounds(len(result), len(lines_df), 0.11)
    for match_id, match_lines_df in lines_df.groupby("product_id"):
        assert_within_binomial_bounds(
            (transfers_df.match == match_id).sum(), len(match_lines_df), 0.11
        )


@promise
def inject_seat_shares(result, folder):
    seats_df, _ = _check_transfers(result, folder, "SeasonTicket")
    quota = len(seats_df) // 20
    match_ids = load_reference_df(folder, "fixtures").product_id
    samples = [
        set(result.ticket_line_id[result.product_id == match_id])
        for match_id in match_ids
    ]
    assert len(result) == quota * len(match_ids) and all(
        len(sample) == quota for sample in samples
    )
    for first, second in combinations(samples, 2):
        assert_within_binomial_bounds(len(first & second), quota, quota / len(seats_df))


@promise
def degrade_estate(result, folder):
    key = ["check_name", "dimension", "metric"]
    report_df = load_reference_df(folder, "defect_audit_report").rename(
        columns={"value": "value_before"}
    )
    assert_columns_equal(result, report_df, key, ["value_before"])
    metric_keys = list(
        zip(result.check_name.str[0], result.dimension.fillna(result.metric))
    )
    before = dict(zip(metric_keys, result.value_before))
    after = dict(zip(metric_keys, result.value_after))
    deltas = {
        metric_key: after[metric_key] - before[metric_key] for metric_key in after
    }

    null_checks = [
        ("A", "total_scans", "unattributable"),
        ("B", "total_lines", "unclassified"),
    ]
    null_checks.append(("E", "total_rows", "unattributable"))
    for (check, total, defects), (_, rate) in zip(null_checks, NULL_RATES.values()):
        assert deltas[check, total] == 0
        assert_within_binomial_bounds(
            deltas[check, defects], before[check, total] - before[check, defects], rate
        )
    dates_df = load_reference_df(folder, "scramble_timestamps")
    is_uncastable = dates_df.payment_at.isna() | dates_df.encoding.isin([1, 4, 6])
    assert after["D", "uncastable"] == is_uncastable.sum()
    num_matches = len(load_reference_df(folder, "fixtures"))
    num_seats = len(load_reference_df(folder, "season_holders"))
    assert (
        deltas.get(("F", "Parking"), 0)
        == deltas.get(("F", "Voucher"), 0)
        == num_matches
    )
    assert deltas["G", "single_fixture_seat_shares"] == num_matches * (num_seats // 20)


@promise
def sampled_defect_audit(result, folder):
    audits = {
        "access_scan": "audit_scan_identifiers",
        "ticket_line": "audit_line_status",
        "ticket_transaction": "audit_payment_dates",
        "cashless_transaction": "audit_cashless_references",
    }
    assert sorted(result.table_name) == sorted(audits)
    for table_name, sampled_rows, sampled_defects, estimate in result.itertuples(
        index=False
    ):
        _, total_rows, total_defects, _ = load_reference_df(
            folder, audits[table_name]
        ).iloc[0]
        assert_within_binomial_bounds(sampled_rows, total_rows, 0.1)
        assert_within_binomial_bounds(sampled_defects, total_defects, 0.1)
        defect_pct = 100 * sampled_defects / sampled_rows if sampled_rows else math.nan
        assert estimate == pytest.approx(defect_pct, abs=0.0051, nan_ok=True)


@promise
def identifier_loss_sensitivity(result, folder):
    fixtures_df = load_reference_df(folder, "fixtures")
    resolved_df = load_reference_df(folder, "resolve_scans")
    holder_ids = load_reference_df(folder, "holders").fan_id
    in_window = resolved_df.product_id.isin(
        fixtures_df.product_id[fixtures_df.recency <= 4]
    )
    holder_scans_df = resolved_df[
        in_window & resolved_df.attendee_fan_id.isin(holder_ids)
    ]
    scan_counts = holder_scans_df.groupby("attendee_fan_id").scan_id.nunique()
    sorted_df = result.sort_values("loss_per_mille")
    assert list(sorted_df.loss_per_mille) == [0, 62, 124, 248]
    assert (
        sorted_df.falsely_lapsed.iloc[0] == 0
        and sorted_df.falsely_lapsed.is_monotonic_increasing
    )
    for per_mille, segment_size, falsely_lapsed, expectation in sorted_df.itertuples(
        index=False
    ):
        assert segment_size == len(holder_ids) - len(scan_counts) + falsely_lapsed
        assert expectation == pytest.approx(
            sum((per_mille / 1000) ** count for count in scan_counts)
        )
        assert abs(falsely_lapsed - expectation) <= 5 * math.sqrt(expectation) + 3


@promise
def campaign_control_sample(result, folder):
    lapsed_df = load_reference_df(folder, "compare_segments").query(
        "in_resolved_segment == 1"
    )
    audience_df = lapsed_df.merge(table(folder, "fan"), how="left")
    result, audience_df = (
        df.fillna({"email": "(null)"}) for df in (result, audience_df)
    )
    assert_columns_equal(result, audience_df, "fan_id", ["email", "in_naive_segment"])
    for _, stratum in result.sort_values("fan_id").groupby("in_naive_segment"):
        num_controls = len(stratum) // 10
        assert (
            (stratum.arm == "control").sum()
            == num_controls
            == (stratum.arm != "contact").sum()
        )
        lower_half_controls = (stratum.arm.iloc[: len(stratum) // 2] == "control").sum()
        assert_within_binomial_bounds(lower_half_controls, num_controls, 0.5)


@promise
def approx_column_profile(result, folder):
    assert len(result) == sum(map(len, CLUB_TABLE_SCHEMAS.values()))
    for table_name, profile_df in result.groupby("table_name"):
        source = pq.read_table(f"{folder}/{table_name}.parquet")
        for _, column, row_count, null_count, estimate in profile_df.itertuples(
            index=False
        ):
            values = [
                value for value in source[column].to_pylist() if value is not None
            ]
            assert (row_count, row_count - null_count) == (len(source), len(values))
            assert_estimate_close(estimate, len(set(map(repr, values))))


@promise
def approx_rolling_reach(result, folder):
    fixtures_df = load_reference_df(folder, "fixtures")
    assert_columns_equal(result, fixtures_df, "product_id", ["fixture_number"])
    attendance_df = load_reference_df(folder, "fan_attendance").merge(fixtures_df)
    for _, fixture_number, *estimates in result.itertuples(index=False):
        for estimate, window_start in zip(
            estimates, (fixture_number, fixture_number - 3, 1)
        ):
            fan_ids = attendance_df.fan_id[
                attendance_df.fixture_number.between(window_start, fixture_number)
            ]
            assert_estimate_close(estimate, fan_ids.nunique())


@promise
def approx_spend_quantiles(result, folder):
    events_df = table(folder, "cashless_transaction").dropna(subset="value_cents")
    purchases_df = events_df[
        (events_df.status == "V") & (events_df.action == "withdraw")
    ]
    group_keys = [
        "product_id",
        purchases_df.order_reference.notna().rename("has_reference"),
    ]
    groups_df = (
        purchases_df.groupby(group_keys, dropna=False)
        .value_cents.agg(list)
        .reset_index(name="sales")
    )
    joined_df = result.merge(groups_df)
    assert len(joined_df) == len(result) == len(groups_df)
    for row in joined_df.itertuples():
        sales = np.array(row.sales)
        assert row.purchases == len(sales)
        for value, quantile in (
            (row.p50_cents, 0.5),
            (row.p90_cents, 0.9),
            (row.p99_cents, 0.99),
        ):
            assert value in sales
            assert (sales < value).sum() <= (quantile + 0.002) * row.purchases + 1
            assert (sales <= value).sum() >= (quantile - 0.002) * row.purchases - 1


@promise
def approx_frequent_identifiers(result, folder):
    counts = table(folder, "access_scan").ticket_identifier.value_counts()
    known_barcodes = set(table(folder, "ticket_line").ticket_identifier)
    total_count = counts.sum()
    assert set(counts.index[counts >= total_count / 1000]) <= set(
        result.ticket_identifier
    )
    for barcode, estimate, is_known in result.itertuples(index=False):
        assert counts[barcode] >= total_count / 2000 >= abs(estimate - counts[barcode])
        assert is_known == (barcode in known_barcodes)


def _roc_auc(scores, is_positive):
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    concordant_pairs = (
        scores.rank()[is_positive].sum() - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * negatives)


def _assert_holder_attendance(result, folder):
    holders_df = load_reference_df(folder, "holder_absence_streaks")
    assert_columns_equal(result, holders_df, "fan_id", ["fixtures_attended"])


@promise
def renewal_risk_model(result, folder):
    _assert_holder_attendance(result, folder)
    outcomes_df = table(folder, "renewal_outcome")
    assert result.risk.between(0, 1).all()
    assert (result.is_decided == result.fan_id.isin(outcomes_df.fan_id)).all()
    labelled_df = result.merge(outcomes_df)
    is_churned = labelled_df.renewed != 1
    if min(is_churned.sum(), (~is_churned).sum()) >= 50:
        baseline_auc = _roc_auc(-labelled_df.fixtures_attended, is_churned)
        assert _roc_auc(labelled_df.risk, is_churned) >= baseline_auc - 0.03
        assert labelled_df.risk.mean() == pytest.approx(is_churned.mean(), abs=0.05)


@promise
def holder_attendance_forecast(result, folder):
    season_df = load_reference_df(folder, "holder_fixtures").sort_values(
        "fixture_number"
    )
    prior_attendance = season_df.groupby(
        "fan_id"
    ).came.cumsum() - season_df.came.astype(int)
    season_df["by_rate"] = (prior_attendance + 1) / (season_df.fixture_number + 1)
    window_df = season_df[season_df.recency <= 4].rename(columns={"came": "attended"})
    assert_columns_equal(result, window_df, ["fan_id", "product_id"], ["attended"])
    assert result.p_attend.between(0, 1).all()
    if result.fan_id.nunique() >= 200:
        baseline_brier_score = ((window_df.by_rate - window_df.attended) ** 2).mean()
        assert (
            (result.p_attend - result.attended) ** 2
        ).mean() <= baseline_brier_score + 0.01


@promise
def holder_attendance_mixture(result, folder):
    _assert_holder_attendance(result, folder)
    if result.empty:
        return
    trials = len(load_reference_df(folder, "fixtures"))
    attendance = result.fixtures_attended.to_numpy(int)
    counts = np.arange(trials + 1)

    def component_likelihoods(low_weight, low_rate, high_rate):
        components = ((low_weight, low_rate), (1 - low_weight, high_rate))
        return [
            weight * rate**counts * (1 - rate) ** (trials - counts)
            for weight, rate in components
        ]

    def mean_log_likelihood(*params):
        frequencies = np.bincount(attendance, minlength=trials + 1) / len(attendance)
        return np.log(sum(component_likelihoods(*params))) @ frequencies

    (params,) = (
        result[["drifting_share", "drifting_rate", "committed_rate"]]
        .drop_duplicates()
        .values
    )
    drifting, committed = component_likelihoods(*params)
    assert params[1] <= params[2]
    posterior = drifting / (drifting + committed)
    assert result.p_drifting.to_numpy() == pytest.approx(posterior[attendance])
    grid = [
        axis[..., np.newaxis]
        for axis in np.meshgrid(*[np.linspace(0.005, 0.995, 70)] * 3)
    ]
    assert mean_log_likelihood(*params) >= mean_log_likelihood(*grid).max() - 0.001


@promise
def category_classifier(result, folder):
    lines_df = load_reference_df(folder, "labelled_lines").rename(
        columns={"category": "rule_category"}
    )
    lines_df["is_checked"] = lines_df.category_canonical.notna()
    assert_columns_equal(
        result, lines_df, "ticket_line_id", ["rule_category", "is_checked"]
    )
    assert set(result.predicted_category) <= set(lines_df.category_canonical.dropna())
    checked_df = result.merge(lines_df)[lambda df: df.is_checked]
    if len(checked_df) >= 1000:
        one_hot = pd.get_dummies(checked_df.category_canonical, dtype=int)
        leave_one_out_counts = (
            one_hot.groupby(checked_df.label, dropna=False).transform("sum") - one_hot
        )
        baseline = leave_one_out_counts.where(
            leave_one_out_counts.sum(axis=1) > 0, one_hot.sum() - one_hot
        ).idxmax(axis=1)
        accuracy = (
            checked_df.predicted_category == checked_df.category_canonical
        ).mean()
        assert accuracy >= (baseline == checked_df.category_canonical).mean() - 0.015
