"""Model tests: out-of-sample accuracy, recovery of synthetic ground truth, and edge cases."""

import itertools
import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywash.jobs import learned_fills
from tallywash.models import linkage
from tallywash.models.anomalies import learned_order_anomalies, score_orders
from tallywash.models.categories import suggest_categories
from tallywash.models.demand import (
    learned_product_segments,
    price_elasticity,
    product_segments,
)
from tallywash.models.forecast import forecast_orders, learned_order_forecast
from tallywash.models.linkage import (
    BLOCKING_KEYS,
    best_partners,
    learned_identity_clusters,
    learned_record_linkage,
    link_records,
    linked_people,
)
from tallywash.models.salaries import predict_salaries
from tallywash.operators import blocking
from tallywash.plans.sales.audits import sales_price_slips
from tallywash.plans.sales.orders import to_sales
from tallywash.sources.store import Store
from tallywash.sources.tables import EMPLOYEES, SALES_ORDERS
from tests.building import employee, make_df, order, values, write


def test_salary_predictions_beat_constant_baseline(spark, medium_dir, output):
    report = learned_fills.run_salaries(spark, EMPLOYEES.path(medium_dir), output)
    labelled = Store(spark, output).read("employees").where("salary > 0").toPandas()
    model_error = (labelled.salary - labelled.predicted_salary).abs().median()
    baseline_error = (labelled.salary - labelled.salary.median()).abs().median()
    assert model_error <= 0.5 * baseline_error
    assert report["median_error"] == pytest.approx(model_error, rel=0.02)
    assert report["median_error_of_constant_guess"] == pytest.approx(
        baseline_error, rel=0.02
    )


def test_salary_prediction_has_no_target_leakage(spark):
    other_rows = [employee(i, age=20 + i, salary=900.0 + i) for i in range(1, 40)]

    def predict_with_salary(salary):
        employees_df = make_df(
            spark, EMPLOYEES, [employee(0, salary=salary), *other_rows]
        )
        return dict(
            values(predict_salaries(employees_df), "emp_id", "predicted_salary")
        )

    with_null = predict_with_salary(None)
    with_outlier = predict_with_salary(1e9)
    assert with_outlier[0] == pytest.approx(with_null[0], rel=1e-9)
    assert with_outlier != pytest.approx(with_null)


def test_edge_case_records_get_positive_salary_predictions(spark, odd_dir):
    for row in learned_fills.learned_salary_imputation(spark, odd_dir).collect():
        assert 0 < row.predicted_salary < math.inf
        assert row.filled_salary == (
            row.predicted_salary if row.salary is None else row.salary
        )


def test_titles_predict_categories(spark, medium_dir, output):
    report = learned_fills.run_categories(spark, SALES_ORDERS.path(medium_dir), output)
    products = Store(spark, output).read("products").toPandas()
    labelled = products.dropna(subset="known_category")
    assert (
        report["accuracy"]
        == (labelled.known_category == labelled.predicted_category).mean()
    )
    assert report["accuracy"] >= 0.85
    assert set(products.filled_category) == set(labelled.known_category)


@pytest.mark.parametrize(
    ("labels", "predictions"),
    [
        (
            {"a kite": "toys", "b kite": "toys", "c kite": "food", "!": None},
            "toys food food toys",
        ),
        ({"kite": "toys", "soup": "food"}, "food toys"),
        ({"kite": "toys", "soup": None}, "None toys"),
    ],
)
def test_category_prediction_has_no_target_leakage(spark, labels, predictions):
    df = spark.createDataFrame(
        list(labels.items()), "product string, known_category string"
    )
    actual = values(suggest_categories(df), "product", "predicted_category")
    assert " ".join(str(category) for _, category in actual) == predictions


def test_forecast_is_close_to_actuals(spark, medium_dir):
    rows = learned_order_forecast(spark, medium_dir).toPandas()
    assert set(rows.groupby("category").size()) == {3}
    error = (rows.forecast_orders - rows.actual_orders).abs().sum()
    assert error <= (0.1 * rows.actual_orders + 3 * np.sqrt(rows.actual_orders)).sum()


def test_forecast_extrapolates_trend_and_seasonality_without_lookahead(spark):
    rows = [
        order(order_date=f"{2022 + month // 12}-{month % 12 + 1:02d}-15")
        for month in range(33)
        for _ in range(round(50 * 2 ** (month / 12) * (3 if month % 12 == 10 else 1)))
    ]
    rows += [order(order_date="2024-10-01")] * 7 + [
        order(category="New", order_date="2024-09-30")
    ]
    forecast_df = forecast_orders(
        to_sales(make_df(spark, SALES_ORDERS, rows)), date(2024, 10, 1)
    )
    assert values(forecast_df.where("category = 'toys'").drop("category")) == [
        (date(2024, 10, 1), 7, pytest.approx(50 * 2 ** (33 / 12), rel=0.02)),
        (date(2024, 11, 1), 0, pytest.approx(150 * 2 ** (34 / 12), rel=0.02)),
        (date(2024, 12, 1), 0, pytest.approx(50 * 2 ** (35 / 12), rel=0.02)),
    ]
    new_category_forecasts = values(
        forecast_df.where("category = 'new'"), "forecast_orders"
    )
    assert all(1 < forecast < 2 for forecast in new_category_forecasts)


@pytest.mark.parametrize(
    "accident", [["2023-01-15"] * 400, ["1900-01-01"]], ids=["storm", "stray"]
)
def test_forecast_is_robust_to_outliers(spark, accident):
    dates = [f"{2021 + month // 12}-{month % 12 + 1:02d}-15" for month in range(36)]
    rows = [order(order_date=day) for day in dates * 20 + accident]
    forecast_df = forecast_orders(
        to_sales(make_df(spark, SALES_ORDERS, rows)), date(2024, 1, 1)
    )
    assert values(forecast_df, "forecast_orders") == pytest.approx([20, 20, 20])


def test_single_order_after_long_gap_does_not_override_history(spark):
    dates = [f"{2020 + month // 12}-{month % 12 + 1:02d}-15" for month in range(30)]
    rows = [order(order_date=day) for day in [*dates * 20, "2024-09-15"]]
    forecast_df = forecast_orders(
        to_sales(make_df(spark, SALES_ORDERS, rows)), date(2024, 10, 1)
    )
    assert values(forecast_df, "forecast_orders") == pytest.approx([20, 20, 20])


def test_edge_case_dates_give_finite_forecasts(spark, odd_dir):
    forecasts = values(learned_order_forecast(spark, odd_dir), "forecast_orders")
    assert forecasts and all(0 <= forecast < math.inf for forecast in forecasts)


def test_segments_are_compact_and_converged(spark, medium_dir):
    products = learned_product_segments(spark, medium_dir).toPandas()
    features = np.log(products[["orders", "avg_price", "avg_quantity"]].to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = products.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()


@pytest.mark.parametrize("prices", [[], [5], [1, 2, 3, 4, 1000] + [1] * 60])
def test_few_distinct_products_each_get_a_segment(spark, prices):
    rows = [order(product=f"p{i}", price=price) for i, price in enumerate(prices)]
    segments_df = product_segments(
        make_df(spark, SALES_ORDERS, [*rows, order(price=0)])
    )
    assert set(values(segments_df, "segment")) == set(range(len(set(prices))))


def test_elasticity_recovers_known_slope(spark):
    rows = [
        order(product=product, price=scale * price, quantity=144 // price**2)
        for product, scale in [("cheap", 1), ("dear", 1000)]
        for price in (1, 2, 3, 4)
    ]
    rows += [order(category="Fixed", quantity=quantity) for quantity in (1, 2)]
    assert values(price_elasticity(make_df(spark, SALES_ORDERS, rows))) == [
        ("fixed", 2, 1, None),
        ("toys", 8, 2, pytest.approx(-2)),
    ]


def test_only_injected_errors_are_flagged_as_anomalies(spark):
    rng = random.Random(1)
    normal = [
        order(
            0,
            product=name,
            price=base + rng.randrange(base // 5),
            quantity=rng.randint(1, 4),
        )
        for name, base in [("Kite", 100), ("Harp", 10_000)]
        for _ in range(500)
    ]
    anomalous = [
        order(1, price=10_500),
        order(2, price=110, quantity=900),
        order(3, price=110, region="Moon"),
        order(4, price=110, channel="Fax"),
        order(5, price=0),
    ]
    benign = [
        order(6, price=110, quantity=-2, region=" COAST"),
        order(7, price=None),
        {},
    ]
    scored_df = score_orders(make_df(spark, SALES_ORDERS, normal + anomalous + benign))
    assert scored_df.count() == len(normal + anomalous + benign)
    assert values(scored_df.where("is_anomaly"), "order_id", "reason") == list(
        enumerate(["price", "quantity", "region", "channel", "price"], 1)
    )


def test_prices_with_misplaced_decimal_point_are_anomalies(spark, medium_dir):
    decimal_errors = set(
        values(sales_price_slips(spark, medium_dir), "order_id", "price")
    )
    flagged_df = learned_order_anomalies(spark, medium_dir).where("is_anomaly")
    assert decimal_errors and decimal_errors <= set(
        values(flagged_df, "order_id", "price")
    )
    assert flagged_df.count() < 0.01 * SALES_ORDERS.load(spark, medium_dir).count()


def test_edge_case_orders_get_finite_scores(spark, as_if_large, odd_dir):
    scores = values(learned_order_anomalies(spark, odd_dir), "score")
    assert len(scores) == SALES_ORDERS.load(spark, odd_dir).count()
    assert all(0 <= score < math.inf for score in scores)


@pytest.fixture
def people():
    """Return synthetic employee records, each representing a distinct person."""
    rng = random.Random(2)

    def generate_word():
        return "".join(rng.choices("abcdefghiklmnop", k=6))

    return [
        employee(
            emp_id,
            name=f"{generate_word()} {generate_word()}",
            age=rng.randint(20, 60),
            salary=100.0 * rng.randint(300, 900),
            department=rng.choice(["Fleet", "Legal", "Stores"]),
            join_date=f"20{rng.randint(10, 24)}-0{rng.randint(1, 9)}-01",
        )
        for emp_id in range(2000)
    ]


def test_linkage_finds_injected_duplicates_without_id_or_date(spark, people):
    overrides = [
        {"emp_id": None},
        {"join_date": None},
        {"emp_id": None, "join_date": None},
        {},
    ]
    duplicates = [
        person
        | {"emp_id": 5000 + person["emp_id"], "name": "x" + person["name"]}
        | override
        for person, override in zip(people, overrides * 30, strict=False)
    ]
    namesakes = [
        employee(9000 + i, name=person["name"], age=person["age"], salary=1.0 + i)
        | {"gender": "male", "department": "Board", "join_date": f"200{i}-01-01"}
        for i, person in enumerate(people[-5:])
    ]
    pairs_df = link_records(make_df(spark, EMPLOYEES, people + duplicates + namesakes))
    matches_df = pairs_df.where("match_probability > 0.5")
    assert {frozenset(pair) for pair in values(matches_df, "name_a", "name_b")} == {
        frozenset([person["name"], person["name"][1:]]) for person in duplicates
    }


def test_chained_typos_resolve_transitively_to_one_identity(spark, people, tmp_path):
    duplicates = [
        person
        | {
            "emp_id": 10_000 * step + person["emp_id"],
            "name": "xy" * step + person["name"],
        }
        for person in people[:50]
        for step in (1, 2, 3)
    ]
    write(EMPLOYEES.path(str(tmp_path)), EMPLOYEES, [*people, *duplicates, {}])
    assert values(learned_identity_clusters(spark, str(tmp_path))) == sorted(
        (emp_id, emp_id % 10_000, 4 if emp_id % 10_000 < 50 else 1)
        for emp_id in (row["emp_id"] for row in people + duplicates)
    )


def test_edge_case_clusters_match_connected_components(spark, as_if_large, odd_dir):
    employees_df = EMPLOYEES.load(spark, odd_dir)
    pairs_df = link_records(employees_df)
    # Keep direct links between IDs sparse so that clusters depend on links via null-ID records.
    is_match = (
        (F.hash("name_a", "salary_b") % 20 == 0)
        | F.isnull("emp_id_a")
        | F.isnull("emp_id_b")
    )
    pairs_df = pairs_df.withColumn("match_probability", is_match.cast("double"))
    clusters = {
        emp_id: {emp_id}
        for emp_id in values(employees_df.dropna(subset="emp_id"), "emp_id")
    }
    ids = set(clusters)
    num_columns = len(employees_df.columns)
    for row in pairs_df.where(is_match).collect():
        nodes = (
            side if side[0] is None else side[0]
            for side in (row[:num_columns], row[num_columns:-2])
        )
        merged = set().union(*(clusters.get(node, {node}) for node in nodes))
        clusters |= dict.fromkeys(merged, merged)
    expected = [
        (emp_id, min(clusters[emp_id] & ids), len(clusters[emp_id] & ids))
        for emp_id in sorted(ids)
    ]
    assert values(linked_people(employees_df, pairs_df)) == expected
    direct_pairs_df = pairs_df.dropna(subset=["emp_id_a", "emp_id_b"])
    assert values(linked_people(employees_df, direct_pairs_df)) != expected


def test_candidate_pair_count_is_linear_in_large_block(spark):
    large_block = [employee(1, salary=float(i)) for i in range(500)]
    assert (
        link_records(make_df(spark, EMPLOYEES, large_block)).count()
        == len(large_block) - 1
    )


def test_large_blocks_prune_candidates_only_for_equal_or_closer_matches(
    spark, as_if_large
):
    rng = random.Random(3)
    choices = {
        "emp_id": [1, 2, 3, None],
        "name": ["ana roe", "ana lind", "ida roe", "ana b roe", None],
        "age": [30, 31, 32, None],
        "salary": [1.0, 2.0, 3.0, None],
        "join_date": ["2020-01-01", "2021-01-01", None],
    }
    # Use the gender column as a row number.
    people = [
        {name: rng.choice(pool) for name, pool in choices.items()} | {"gender": str(i)}
        for i in range(150)
    ]
    pairs_df = link_records(make_df(spark, EMPLOYEES, people))
    candidates = {
        frozenset(map(int, pair)) for pair in values(pairs_df, "gender_a", "gender_b")
    }

    def add_name_tokens(person):
        words = (person["name"] or "").split() or [None]
        return person | {"first_word": words[0], "last_word": words[-1]}

    def get_matching_fields(i, j):
        a = add_name_tokens(people[i])
        b = add_name_tokens(people[j])
        blocking_fields = set().union(*BLOCKING_KEYS)
        return {
            field
            for field in blocking_fields
            if a[field] is not None and a[field] == b[field]
        }

    agreements = {
        i: [get_matching_fields(*pair) for pair in candidates if i in pair]
        for i in range(len(people))
    }
    for i, j in itertools.permutations(agreements, 2):
        if any(set(key) <= get_matching_fields(i, j) for key in BLOCKING_KEYS):
            assert any(map(get_matching_fields(i, j).issubset, agreements[i]))


def test_large_block_pruning_preserves_best_matches_and_clusters(
    spark, people, monkeypatch
):
    rng = random.Random(4)
    large_block = [
        person
        | {"emp_id": 5000 + 3 * i + copy_index, "age": 40, "join_date": "2020-01-01"}
        | {"name": f"ana {person['name'][7:]}{'x' * rng.randrange(4)}"}
        | {name: None for name in ("emp_id", "gender", "salary") if rng.random() < 0.2}
        for i, person in enumerate(people[:60])
        for copy_index in range(3)
    ]
    employees_df = make_df(spark, EMPLOYEES, people + large_block)
    fit = linkage._fit
    models = []

    def run_linkage():
        pairs_df = link_records(employees_df)
        left_columns = [f"{name}_a" for name in linkage.FIELDS]
        best_matches = values(best_partners(pairs_df), *left_columns, "match_weight")
        return (
            pairs_df.count(),
            best_matches,
            values(linked_people(employees_df, pairs_df)),
        )

    monkeypatch.setattr(
        linkage, "_fit", lambda *args: models.append(fit(*args)) or models[0]
    )
    pruned_pair_count, *actual = run_linkage()
    monkeypatch.setattr(blocking, "SMALL_BLOCK", len(large_block))
    full_pair_count, *expected = run_linkage()
    assert actual == expected and pruned_pair_count < full_pair_count / 3
    assert any(id_count > 1 for *_, id_count in actual[1])


def test_edge_case_records_get_valid_match_probabilities(spark, as_if_large, odd_dir):
    probabilities = values(learned_record_linkage(spark, odd_dir), "match_probability")
    assert probabilities and all(0 <= probability <= 1 for probability in probabilities)
