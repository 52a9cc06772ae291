"""Test imported network and tree scoring against a row-by-row reference implementation."""

import math
import re

import pytest

from comeback.models import imported
from comeback.plans.modelling.scoring import (
    score_imported_networks,
    score_imported_trees,
)
from tests.shops import make_messy_tables, session, write
from tests.support import assert_same_rows, connect_duckdb

NETWORK = {
    "model": "net",
    "inputs": [
        {"feature": "pageviews", "center": 2.0, "spread": 4.0},
        {"feature": "latest_ecommerce_progress", "center": 1.0, "spread": 0.001},
        {"feature": "source", "level": ""},
        {"feature": "country", "level": ""},
    ],
    "layers": [
        {
            "activation": "relu",
            "bias": [0.1, -1],
            "weights": [[1, 0, 2, -1], [-1, 1, 0.5, 3]],
        },
        {"activation": "sigmoid", "bias": [0.2], "weights": [[1.5, -0.01]]},
    ],
}
NODES = [
    {
        "feature": "pageviews",
        "threshold": 2.0,
        "null_left": True,
        "left_node": 2,
        "right_node": 1,
    },
    {
        "feature": "source",
        "levels": ["", "a"],
        "null_left": False,
        "left_node": 3,
        "right_node": 4,
    },
    {
        "feature": "medium",
        "levels": [],
        "null_left": True,
        "left_node": 5,
        "right_node": 6,
    },
    *({"leaf": value} for value in (1.0, -2.0, 0.0, 0.25)),
]
TREES = [
    {"tree_id": 1, "model": "pair", "nodes": NODES},
    {
        "tree_id": 2,
        "model": "pair",
        "nodes": [NODES[0] | {"null_left": False}, *NODES[1:]],
    },
    {"tree_id": 3, "model": "stump", "nodes": [{"leaf": 0.0}]},
]


def table(data_dir, name):
    return connect_duckdb(data_dir).sql(f"FROM {name}").to_arrow_table().to_pylist()


def extract_features(visit):
    actions = [
        ((hit or {}).get("ecommerceaction") or {}).get("action_type")
        for hit in visit["hits"]
    ]
    codes = [
        int(action) for action in actions if re.fullmatch("[0-9]{1,9}", action or "")
    ]
    return {
        "latest_ecommerce_progress": max(codes, default=None),
        "bounces": visit["totals"]["bounces"] or 0,
        "time_on_site": visit["totals"]["timeonsite"] or 0,
        "pageviews": visit["totals"]["pageviews"],
        "channelgrouping": visit["channelgrouping"],
        "country": (visit["geonetwork"] or {}).get("country") or "",
        **(visit["trafficsource"] or {}),
        **(visit["device"] or {}),
    }


def sigmoid(x):
    return 1 / (1 + math.exp(-x))


def standardize_input(spec, value):
    if spec["level"] is not None:
        return float(value == spec["level"])
    return 0 if value is None else (value - spec["center"]) / spec["spread"]


def predict_network(records, features):
    values = [
        standardize_input(spec, features.get(spec["feature"]))
        for spec in records[0]["inputs"]
    ]
    activations = {"relu": lambda x: max(x, 0), "tanh": math.tanh, "sigmoid": sigmoid}
    for layer in records[0]["layers"]:
        units = zip(layer["bias"], layer["weights"], strict=True)
        pre_activations = [
            bias + sum(map(math.prod, zip(weights, values, strict=True)))
            for bias, weights in units
        ]
        values = list(map(activations[layer["activation"]], pre_activations))
    return values[0]


def predict_trees(records, features):
    log_odds = 0
    for record in records:
        node = record["nodes"][0]
        while node["leaf"] is None:
            value = features.get(node["feature"])
            if value is None:
                go_left = node["null_left"]
            elif isinstance(value, str):
                go_left = value in node["levels"]
            else:
                go_left = value < node["threshold"]
            node = record["nodes"][node["left_node" if go_left else "right_node"]]
        log_odds += node["leaf"]
    return sigmoid(log_odds)


def reference_predictions(data_dir, model_table, predict_fn):
    records = table(data_dir, model_table)
    max_probs = {}
    for visit in table(data_dir, "web_sessions"):
        visit_key = visit["fullvisitorid"], visit["visitid"]
        if (
            None not in visit_key
            and visit["hits"]
            and (visit["totals"] or {}).get("newvisits") == 1
        ):
            for model in {record["model"] for record in records}:
                prob = predict_fn(
                    [r for r in records if r["model"] == model], extract_features(visit)
                )
                max_probs[model, *visit_key] = max(
                    prob, max_probs.get((model, *visit_key), 0)
                )
    return [(*key, prob, int(prob > 0.5)) for key, prob in max_probs.items()]


@pytest.fixture(scope="module")
def odd_shop(tmp_path_factory):
    tables = {"imported_networks": [NETWORK], "imported_trees": TREES}
    return write(tmp_path_factory.mktemp("imported"), **make_messy_tables() | tables)


@pytest.mark.parametrize("shop", ["small_shop", "odd_shop", "empty_shop"])
def test_scores_match_row_by_row_reference(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    expected_network_scores = reference_predictions(
        data_dir, "imported_networks", predict_network
    )
    assert_same_rows(score_imported_networks(spark, data_dir), expected_network_scores)
    expected_tree_scores = reference_predictions(
        data_dir, "imported_trees", predict_trees
    )
    assert_same_rows(score_imported_trees(spark, data_dir), expected_tree_scores)


def test_models_exceeding_broadcast_limit_are_scored_in_batches(
    spark, odd_shop, monkeypatch
):
    monkeypatch.setattr(imported, "MAX_BROADCAST_BYTES", 0)
    expected = reference_predictions(odd_shop, "imported_trees", predict_trees)
    assert_same_rows(score_imported_trees(spark, odd_shop), expected)


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"inputs": [{"feature": "shoe_size"}]}, "unknown feature 'shoe_size'"),
        (
            {"inputs": [{"feature": "bounces", "center": 0, "spread": 0}]},
            "positive spread",
        ),
        ({"inputs": NETWORK["inputs"][1:]}, "sizes of a layer"),
        ({"layers": NETWORK["layers"][:1]}, "one sigmoid unit"),
        (
            {"layers": [NETWORK["layers"][0] | {"activation": "swish"}]},
            "unknown activation",
        ),
    ],
)
def test_rejects_invalid_network(spark, tmp_path, change, message):
    data_dir = write(
        tmp_path, web_sessions=[session("a")], imported_networks=[NETWORK | change]
    )
    with pytest.raises(
        imported.InvalidModelError, match=f"'net' is refused.*{message}"
    ):
        score_imported_networks(spark, data_dir)


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"feature": "shoe_size"}, "unknown feature 'shoe_size'"),
        ({"left_node": 70}, "missing child"),
        ({"left_node": -1}, "missing child"),
        ({"right_node": None}, "missing child"),
        ({"right_node": 0}, "reaches node 0 twice"),
        ({"threshold": None}, "incomplete split"),
    ],
)
def test_rejects_invalid_tree(spark, tmp_path, change, message):
    tree = TREES[0] | {"nodes": [NODES[0] | change, *NODES[1:]]}
    data_dir = write(tmp_path, web_sessions=[session("a")], imported_trees=[tree])
    with pytest.raises(
        imported.InvalidModelError, match=f"'pair' is refused: tree 1 .*{message}"
    ):
        score_imported_trees(spark, data_dir)
