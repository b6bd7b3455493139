"""Gradients aggregated across tasks match finite differences of the cell-level network loss."""

import numpy as np
import pyarrow as pa
from pytest import approx

from ratecraft.operators import networks
from ratecraft.operators.families import LogLink
from ratecraft.operators.networks import NetworkSettings
from ratecraft.operators.passes import sum_partials


def test_side_networks_deduplicate_inputs_and_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    n = 3_000
    input_features = ["area", "area", "area", "age"]
    cells = {
        "area": rng.integers(0, 3, n),
        "age": rng.integers(-4, 5, n) / 3,
        "offset": rng.normal(0, 0.1, n),
    }
    cells |= {
        "weight": np.ones(n),
        "total": rng.poisson(1, n) * 1.0,
        "least_loss": np.zeros(n),
    }
    held_out = rng.random(n) < 0.2
    inputs = np.column_stack([np.eye(3)[cells["area"]], cells["age"]])
    settings = NetworkSettings(hidden=(5,), absorb_main_effects=True, side_units=2)
    side_mask = networks._side_input_mask(input_features, settings)
    weights = [rng.normal(0, 0.3, shape) for shape in ((5, 5), (6, 1), (5, 4), (5, 1))]
    weights[2] *= side_mask

    def compute_losses(weights):
        eta = cells["offset"].copy()
        for w_hidden, w_output in (weights[:2], weights[2:]):
            eta += (
                np.maximum(inputs @ w_hidden[:-1] + w_hidden[-1], 0) @ w_output[:-1, 0]
                + w_output[-1]
            )
        return np.bincount(held_out, np.exp(eta) - cells["total"] * eta)

    evaluator = networks._BlockEvaluator(
        LogLink(1), ["area"], ["age"], input_features, settings
    )
    blocks = list(evaluator.pack([pa.record_batch(cells | {"held_out": held_out})]))
    assert [len(block["table"]) for block in blocks] == [3 + 9] * 2
    deviances, *gradients = sum_partials(
        evaluator.measure(("gradients", [(weights, True)]), block) for block in blocks
    )
    assert deviances[:2] == approx(2 * compute_losses(weights))
    for layer, gradient in enumerate(gradients):
        step = 1e-7 * rng.normal(size=gradient.shape) * (side_mask if layer == 2 else 1)
        w_plus, w_minus = (
            [w + sign * step if k == layer else w for k, w in enumerate(weights)]
            for sign in (1, -1)
        )
        assert (gradient * step).sum() == approx(
            (compute_losses(w_plus) - compute_losses(w_minus))[0] / 2, rel=1e-4
        )
