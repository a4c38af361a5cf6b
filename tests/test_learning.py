"""Tests for the machine learning jobs, evaluated on held-out data.

The messages with injected anomalies are synthetic.
"""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rosterflow.learning.account_matching import build_pair_features, fit_match_model
from rosterflow.learning.countries import (
    FEATURE_FIELDS,
    country_examples,
    fit_country_models,
    predict_countries,
)
from rosterflow.learning.holdout import filter_train_rows
from rosterflow.operators.records import parse_dump_lines
from rosterflow.plans.broker import detect_feed_anomalies
from rosterflow.plans.dumps import learn_missing_country
from rosterflow.plans.users import learn_account_matching
from rosterflow.sources.datasets import read_input
from tests.expected.dumps import valid_lines
from tests.expected.rules import distinct, get_string_at_path, topic_rows
from tests.support import (
    DataSet,
    assert_same_rows,
    at,
    job_rows,
    message,
    collect_rows,
    make_user_id,
)


def assign_split(row_id, label):
    return "unlabelled" if label is None else "train" if row_id % 5 else "test"


def assert_halves_baseline_error(rows, labels, predictions):
    by_split = {"train": [], "test": [], "unlabelled": []}
    for row, label, prediction in zip(rows, labels, predictions, strict=True):
        by_split[row["data_split"]].append((label, prediction))
    ((majority_label, _),) = Counter(
        label for label, _ in by_split["train"]
    ).most_common(1)
    test = by_split["test"]
    assert len(test) >= 50
    assert 2 * sum(label != pred for label, pred in test) <= sum(
        label != majority_label for label, _ in test
    )


def test_every_pair_of_stored_accounts_is_scored(spark, data):
    rows = job_rows(learn_account_matching, spark, data)
    stored_ids = {row["id"] for row in data["stored_users"]}
    expected = [
        {
            "pair_id": pair["pair_id"],
            "data_split": assign_split(pair["pair_id"], pair["same_person"]),
        }
        for pair in data["account_pairs"]
        if {pair["id_a"], pair["id_b"]} <= stored_ids
    ]
    assert_same_rows(rows, expected, ("score", "predicted"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )


def test_account_matching_beats_baseline_on_held_out_pairs(spark, sample_data):
    rows = job_rows(learn_account_matching, spark, sample_data)
    label_by_pair = {
        pair["pair_id"]: pair["same_person"] for pair in sample_data["account_pairs"]
    }
    labels = [label_by_pair[r["pair_id"]] for r in rows]
    predictions = [r["predicted"] for r in rows]
    assert_halves_baseline_error(rows, labels, predictions)


def test_scores_ignore_test_labels_and_order_within_pair(spark, sample_data, tmp_path):
    def perturb_pair(pair):
        is_test = assign_split(pair["pair_id"], pair["same_person"]) == "test"
        label = not pair["same_person"] if is_test else pair["same_person"]
        return pair | {"id_a": pair["id_b"], "id_b": pair["id_a"], "same_person": label}

    pairs = list(map(perturb_pair, sample_data["account_pairs"]))
    perturbed_data = DataSet.write(
        tmp_path, account_pairs=pairs, stored_users=sample_data["stored_users"]
    )
    original_scores, perturbed_scores = (
        {
            row["pair_id"]: row["score"]
            for row in job_rows(learn_account_matching, spark, data)
        }
        for data in (sample_data, perturbed_data)
    )
    assert original_scores == pytest.approx(perturbed_scores, abs=1e-5)


@pytest.mark.parametrize("verdict", [True, False, None])
def test_matching_handles_single_class_or_unlabelled_data(spark, odd_data, verdict):
    pairs = read_input(spark, odd_data.path, "account_pairs")
    pairs = pairs.withColumn("same_person", lit(verdict).cast("boolean"))
    features_df = build_pair_features(
        pairs, read_input(spark, odd_data.path, "stored_users")
    )
    rows = collect_rows(fit_match_model(features_df).score(features_df))
    assert rows and all(0 <= row["score"] <= 1 for row in rows)
    assert verdict is None or {row["predicted"] for row in rows} == {verdict}


def test_every_valid_record_gets_country_from_training_set(spark, data):
    rows = job_rows(learn_missing_country, spark, data)
    expected = []
    for line in valid_lines(data):
        country = get_string_at_path(line["record"], "location.country") or None
        split = assign_split(line["record_id"], country)
        expected.append(
            {"record_id": line["record_id"], "country": country, "data_split": split}
        )
    assert_same_rows(rows, expected, ("predicted_country",))
    train_countries = {row["country"] for row in rows if row["data_split"] == "train"}
    assert {row["predicted_country"] for row in rows} <= train_countries


def test_country_predictions_beat_baseline_on_held_out_records(spark, sample_data):
    rows = job_rows(learn_missing_country, spark, sample_data)
    labels = [r["country"] for r in rows]
    predictions = [r["predicted_country"] for r in rows]
    assert_halves_baseline_error(rows, labels, predictions)


def test_sharded_country_models_match_single_model(spark, sample_data):
    examples = country_examples(
        parse_dump_lines(read_input(spark, sample_data.path, "raw_users"))
    )
    num_countries = filter_train_rows(examples).select("country").distinct().count()
    models = list(
        fit_country_models(examples, countries_per_model=num_countries // 2 + 1)
    )
    assert len(models) == 2
    rows = collect_rows(predict_countries(examples, models).drop(*FEATURE_FIELDS))
    assert_same_rows(rows, job_rows(learn_missing_country, spark, sample_data))


def test_predicted_country_is_null_without_training_rows(spark, sample_data, tmp_path):
    held_out = [
        line | {"record_id": 5 * line["record_id"]} for line in sample_data["raw_users"]
    ]
    rows = collect_rows(
        learn_missing_country(spark, DataSet.write(tmp_path, raw_users=held_out).path)
    )
    assert {row["predicted_country"] for row in rows} == {None}


def test_anomaly_report_covers_every_hour_and_message(spark, data):
    rows = collect_rows(detect_feed_anomalies(spark, data.path))
    hours = sorted(row["hour_start"].timestamp() // 3_600 for row in rows)
    assert all(np.diff(hours) == 1)
    assert sum(row["messages"] for row in rows) == len(distinct(topic_rows(data)))


def test_injected_anomalies_are_flagged_with_few_false_positives(spark, tmp_path):
    rng = np.random.default_rng(1)
    injected = {38: "outage", 85: "surge", 130: "reject_spike", 205: "size_shift"}
    injected |= dict.fromkeys(range(240, 264), "outage")
    messages = []
    for hour in range(24 * 12):
        incident = injected.get(hour)
        rate = (110 - 60 * math.cos(hour * math.tau / 24)) * (
            0.6 if hour // 24 % 7 < 2 else 1
        )
        for _ in range(rng.poisson(rate * {"outage": 0, "surge": 2}.get(incident, 1))):
            padding = rng.integers(100, 200) * (2 if incident == "size_shift" else 1)
            is_malformed = rng.random() < (0.3 if incident == "reject_spike" else 0.04)
            value = (
                "{"
                if is_malformed
                else {"id": make_user_id(len(messages)), "address": "x" * padding}
            )
            messages.append(
                message(len(messages), value, 3_600 * hour + rng.uniform(0, 3_599))
            )

    rows = collect_rows(
        detect_feed_anomalies(
            spark, DataSet.write(tmp_path, user_messages=messages).path
        )
    )
    flagged = {row["hour_start"]: row["anomaly"] for row in rows if row["is_anomaly"]}
    assert (
        flagged.items()
        >= {at(3_600 * hour): kind for hour, kind in injected.items()}.items()
    )
    assert len(flagged) - len(injected) <= 0.01 * len(rows)


def test_short_and_long_outages_are_flagged_despite_outlier_timestamps(spark, tmp_path):
    rng = np.random.default_rng(2)
    outage_hours = {30, *range(72, 264)}
    hours = [
        h
        for h in range(-1, 312)
        if h not in outage_hours
        for _ in range(rng.poisson(60))
    ]
    outlier_hours = [-30 * 24, -at(0).timestamp() // 3_600, 10**6]

    def detect_anomalies(name: str, extra_hours: list[float]) -> dict:
        messages = [
            message(n, {"id": make_user_id(n)}, 3_600 * h)
            for n, h in enumerate(hours + extra_hours)
        ]
        data_dir = DataSet.write(tmp_path / name, user_messages=messages).path
        rows = collect_rows(detect_feed_anomalies(spark, data_dir))
        assert len(rows) == 313 + len(extra_hours)
        return {row["hour_start"]: row["anomaly"] for row in rows if row["is_anomaly"]}

    baseline = detect_anomalies("plain", [])
    assert (
        baseline.items()
        >= {at(3_600 * hour): "outage" for hour in outage_hours}.items()
    )
    assert len(baseline) <= len(outage_hours) + 2
    assert detect_anomalies("strays", outlier_hours) == baseline | {
        at(3_600 * hour): "stray_time" for hour in outlier_hours
    }
