"""Test trained models on held-out rows and injected outliers."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from motorlake.operators.rarity import (
    Bands,
    CategoricalFeature,
    fit_rarity,
    score_rarity,
)
from motorlake.plans import marts
from motorlake.plans.dimensions_sql import FACT_CLAIMS, FACT_SALES
from tests.support import (
    evaluate_column_function,
    create_df,
    run_sql,
    collect_sorted_tuples,
    write_extract,
)


def test_bands_include_their_lower_bound():
    assert Bands(3).labels == [
        "0",
        "1",
        "2 to under 4",
        "4 or more",
        "invalid",
        "missing",
    ]


def test_numeric_values_map_to_band_indices(spark):
    bands = Bands(10, first=250)
    edges = [250.0 * 2**step for step in range(10)]
    assert evaluate_column_function(spark, bands.classify, "double", edges) == list(
        range(1, 11)
    )
    assert evaluate_column_function(
        spark, bands.classify, "double", [edge - 0.01 for edge in edges]
    ) == list(range(10))
    assert evaluate_column_function(
        spark, bands.classify, "double", [0.0, math.inf, -0.01, None]
    ) == [0, 10, 11, 12]


def test_strings_map_to_category_indices(spark):
    assert evaluate_column_function(
        spark, CategoricalFeature(["a", "b"]).classify, "string", ["a", "b", "c", None]
    ) == [0, 1, 2, 3]


def test_outlier_score_is_negative_log_of_smoothed_probability(spark):
    features = {
        "kind": CategoricalFeature(["a", "b"]),
        "size": Bands(2, given=["kind"]),
    }
    rows = [("a", 0)] * 30 + [("b", 1)] * 20 + [("a", 1)]
    df = create_df(spark, "kind string, size int", [*rows, ("a", None), ("a", -1)])
    model = fit_rarity(df.filter("size >= 0"), features)
    scored = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(score_rarity(df, features, model))
    }

    kind_counts = Counter(kind for kind, _ in rows)
    for row, count in Counter(rows).items():
        probability = (
            (kind_counts[row[0]] + 0.5)
            / (len(rows) + 2 * 0.5)
            * (count + 0.5)
            / (kind_counts[row[0]] + 3 * 0.5)
        )
        assert scored[row][0] == pytest.approx(-math.log(probability))
    assert (
        scored["a", 0][0]
        < scored["a", None][0]
        == scored["a", -1][0]
        < scored["a", 1][0]
    )
    assert scored["a", 1][1] == "size is 1 while kind is a"
    with pytest.raises(ValueError, match="other traits"):
        score_rarity(df, {"kind": features["kind"]}, model)


@pytest.mark.parametrize("scale", [1, 10**9])
def test_bands_adapt_to_data_scale_and_larger_outliers_score_higher(spark, scale):
    features = {"amount": Bands(6)}
    outliers = [130_000, 13_000_000, 10**12]
    df = create_df(
        spark,
        "amount double",
        [(float(scale * value),) for value in [*range(1000, 3000), *outliers]],
    )
    scores = dict(
        collect_sorted_tuples(
            score_rarity(df, features, fit_rarity(df, features)),
            "amount",
            "outlier_score",
        )
    )
    ordered_scores = [scores[float(scale * value)] for value in (1500, *outliers)]
    assert all(
        lower + 1 < higher for lower, higher in zip(ordered_scores, ordered_scores[1:])
    )


def test_holdout_price_predictions_are_accurate_and_deterministic(spark, medium_data):
    predictions = collect_sorted_tuples(marts.listing_price_model(spark, medium_data))
    training_filter = "sold_date_key < 20240701 AND original_selling_price > 0 AND isfinite(original_selling_price)"
    listings_sql = f"SELECT sales_id, max(original_selling_price) FROM ({FACT_SALES}) GROUP BY sales_id"
    holdout_sql = f"{listings_sql} HAVING NOT max(({training_filter}) IS TRUE)"
    assert [row[:2] for row in predictions] == collect_sorted_tuples(
        run_sql(medium_data, holdout_sql)
    )
    assert all(0 < predicted < math.inf for _, _, predicted in predictions)
    assert (
        np.median(
            [
                abs(predicted / actual - 1)
                for _, actual, predicted in predictions
                if (actual or 0) > 0
            ]
        )
        <= 0.18
    )
    assert (
        collect_sorted_tuples(marts.listing_price_model(spark, medium_data))
        == predictions
    )


@pytest.mark.parametrize(
    ("past_sales", "expected"), [([], None), ([{}], pytest.approx(15000, rel=1e-5))]
)
def test_unknown_car_gets_prediction_when_training_data_exists(
    spark, tmp_path, past_sales, expected
):
    unsold_listing = {
        "sales_id": 2,
        "sold_on": "NULL",
        "car_id": 8,
        "owner": None,
        "original_selling_price": None,
    }
    data = write_extract(
        tmp_path, raw_sales=[*past_sales, unsold_listing], raw_cars=[{}]
    )
    assert collect_sorted_tuples(marts.listing_price_model(spark, data)) == [
        (2, None, expected)
    ]
