"""Train small neural networks on a GLM's residual structure and detect feature interactions from their weights.

Each network multiplies the GLM's prediction by exp(output), with the output initialised to 0
(Schelldorfer and Wüthrich, 2019). Two features can only interact through a first-layer unit that has
weights on both (Tsang et al., 2018). Training is full-batch over rating cells: each epoch is one pass
that aggregates the gradients for the whole ensemble.

A network also learns nonlinear main effects missing from the GLM, and the units that fit them inflate the
interaction strength of every feature they have weights on. One small side network per feature absorbs these
main effects. The side networks are trained first, so any further gain by the main network is due to interactions.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from ratecraft.functions.draws import DEFAULT_SEED
from ratecraft.operators.families import LogLink
from ratecraft.operators.glm import Glm
from ratecraft.operators.passes import Search, sum_partials, run_in_lockstep
from ratecraft.operators.resident import (
    Block,
    ResidentBlocks,
    column_blocks,
    downcast_integers,
)

# One weight matrix per layer, with the bias as its last row. The final two matrices belong to the side networks.
Weights = list[np.ndarray]

# Ramp up the sparsity penalty over this many epochs. Otherwise it would zero the first layer before anything is learned.
_WARM_UP_EPOCHS = 50
# The main network processes cells in chunks of this size so that its activations stay in the CPU cache.
_CELLS_PER_STEP = 1024


@dataclass(frozen=True)
class NetworkSettings:
    """Network and training hyperparameters.

    ``sparsity`` shrinks a unit's weights on unneeded features to 0. ``absorb_main_effects`` enables the side networks.
    """

    hidden: Sequence[int] = (32, 16)
    n_networks: int = 3
    max_epochs: int = 300
    patience: int = 30
    learning_rate: float = 0.02
    sparsity: float = 0.15
    absorb_main_effects: bool = False
    side_units: int = 12
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class TrainedNetwork:
    """The weights with the best held-out deviance, and each epoch's training and held-out deviance.

    Only the side networks were trained for the first ``side_epochs`` epochs. ``pair_gains`` is the increase in
    held-out deviance when a pair's interaction is ablated from the network and both main effects are retained.
    """

    input_features: Sequence[str]
    weights: Weights
    history: list[tuple[float, float]]
    side_epochs: int = 0
    pair_gains: dict[tuple[str, str], float] = field(default_factory=dict)

    @property
    def gains(self) -> tuple[float, float]:
        """The held-out deviance reduction from the side networks alone, and then from adding the main network."""
        held_out = [deviance for _, deviance in self.history] or [0.0]
        additive_deviance = min(held_out[: self.side_epochs + 1])
        return held_out[0] - additive_deviance, additive_deviance - min(held_out)

    @property
    def held_out_gain(self) -> float:
        """The relative reduction in held-out deviance compared with the GLM."""
        baseline, *trained = [held_out for _, held_out in self.history] or [0.0]
        return 1 - min(trained) / baseline if baseline > 0 and trained else 0.0

    def pair_strengths(self) -> dict[tuple[str, str], float]:
        """Return the interaction strength of each alphabetically ordered feature pair.

        The strength is the smaller of the two weight norms times the unit's influence, summed over first-layer units.
        """
        first_layer, *later_layers = (layer[:-1] for layer in self.weights[:-2])
        influence = np.ones(1)
        for layer in reversed(later_layers):
            influence = np.abs(layer) @ influence
        features = np.array(self.input_features)
        norms = {
            name: np.linalg.norm(first_layer[features == name], axis=0)
            for name in sorted(set(self.input_features))
        }
        return {
            (a, b): float(np.minimum(norms[a], norms[b]) @ influence)
            for a, b in combinations(norms, 2)
        }


def train_networks(
    cells: DataFrame, glm: Glm, settings: NetworkSettings = NetworkSettings()
) -> list[TrainedNetwork]:
    """Train an ensemble on the rating cells of ``glm``, which must also have a boolean ``held_out`` key column."""
    design = glm.design
    moments = cells.agg(
        count("*"), *(struct(avg(n), stddev_pop(n)) for n in design.numbers)
    ).first()
    input_features = [
        *(name for name, levels in design.levels.items() for _ in levels or [None]),
        *design.numbers,
    ]
    one_hot_indices = (
        (
            array_position(lit(list(levels) or [""]), col(name))
            - 1
            + input_features.index(name)
        ).alias(name)
        for name, levels in design.levels.items()
    )
    scaled = (
        ((col(n) - (mean or 0)) / (sd or 1)).alias(n)
        for n, (mean, sd) in zip(design.numbers, moments[1:])
    )
    offset = design.linear_predictor(glm.coefficients).alias("offset")
    encoded = cells.select(
        *one_hot_indices, *scaled, offset, "weight", "total", "least_loss", "held_out"
    )
    evaluator = _BlockEvaluator(
        glm.family, list(design.levels), list(design.numbers), input_features, settings
    )
    with ResidentBlocks(
        encoded, evaluator.measure, pack=evaluator.pack, part_bytes=evaluator.part_bytes
    ) as blocks:
        trainers = [
            _train(input_features, settings, member)
            for member in range(settings.n_networks)
        ]

        def evaluate(requests: list[tuple[Weights, bool]]) -> list[list[np.ndarray]]:
            results = blocks.add_up(("gradients", requests))
            stride = len(requests[0][0]) + 1
            return [
                results[member * stride : (member + 1) * stride]
                for member in range(len(requests))
            ]

        networks = run_in_lockstep(trainers, evaluate)
        pairs = list(combinations(sorted(design.features), 2))
        gains = blocks.add_up(
            ("pair gains", [(network.weights, True) for network in networks])
        )
    gains = gains or np.zeros((len(networks), len(pairs)))
    return [
        replace(network, pair_gains=dict(zip(pairs, row.tolist())))
        for network, row in zip(networks, gains)
    ]


@dataclass(frozen=True)
class _BlockEvaluator:
    """Executor-side computation on a block of cells that are either all training or all held out.

    A block's ``table`` holds the encoded inputs for each distinct value of each feature, and ``places`` holds each
    cell's row index into it, per feature. A side network uses only one feature, so it is evaluated on this lookup
    table rather than on every cell.
    """

    family: LogLink
    factors: Sequence[str]
    numbers: Sequence[str]
    input_features: Sequence[str]
    settings: NetworkSettings

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        for columns in column_blocks(batches):
            for held_out in np.unique(columns["held_out"]):
                mask = columns["held_out"] == held_out
                yield self._block(
                    {name: values[mask] for name, values in columns.items()}
                )

    def measure(
        self, request: tuple[str, list[tuple[Weights, bool]]], block: Block
    ) -> list[np.ndarray]:
        """Compute the requested gradients or pair gains for all networks on one block.

        Each network is passed as its weights and a flag for whether its main network has started training.
        """
        operation, networks = request
        row_indices = block["places"].astype(np.intp)
        inputs = np.zeros((row_indices.shape[1], len(self.input_features)))
        if any(main_active for _, main_active in networks):
            values = block["table"].sum(axis=1)
            input_indices = np.abs(block["table"]).argmax(axis=1)
            row_offsets = np.arange(0, inputs.size, inputs.shape[1])
            for rows in row_indices:
                inputs.ravel()[row_offsets + input_indices.take(rows)] += values.take(
                    rows
                )
        block = block | {"places": row_indices, "inputs": inputs}
        if operation == "pair gains":
            return [self._pair_gains(block, weights) for weights, _ in networks]
        return [
            partial
            for network in networks
            for partial in self._gradients(block, *network)
        ]

    def part_bytes(
        self, request: tuple[str, list[tuple[Weights, bool]]], n_tasks: int
    ) -> int:
        return n_tasks * sum(
            layer.nbytes for weights, _ in request[1] for layer in weights
        )

    def _block(self, cells: Block) -> Block:
        tables, row_indices, feature_indices = [], [], []
        for name in (*self.factors, *self.numbers):
            values, inverse = np.unique(cells[name], return_inverse=True)
            one_hot = np.eye(len(self.input_features))
            is_factor = name in self.factors
            tables.append(
                one_hot[values]
                if is_factor
                else np.outer(values, one_hot[self.input_features.index(name)])
            )
            row_indices.append(inverse + len(feature_indices))
            feature_indices += [self.input_features.index(name)] * len(values)
        return {name: cells[name] for name in ("offset", "weight", "total")} | {
            "table": np.vstack(tables),
            "wired": _side_input_mask(self.input_features, self.settings)[
                feature_indices
            ],
            "places": downcast_integers(np.array(row_indices)),
            "least_loss": cells["least_loss"].sum(),
            "held_out": cells["held_out"][0],
        }

    def _with_curves(
        self, block: Block, weights: Weights
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the side networks' hidden activations per table row, and each cell's offset plus their output."""
        w_hidden, w_out = weights[-2:]
        activations = (
            np.maximum(block["table"] @ w_hidden[:-1] + w_hidden[-1], 0)
            * block["wired"]
        )
        return activations, block["offset"] + w_out[-1] + (
            activations @ w_out[:-1, 0]
        ).take(block["places"]).sum(axis=0)

    def _gradients(
        self, block: Block, weights: Weights, main_active: bool
    ) -> list[np.ndarray]:
        """Return [training deviance, held-out deviance, training information], then each weight matrix's gradient."""
        (side_activations, eta), layers = (
            self._with_curves(block, weights),
            weights[:-2],
        )
        weight = block["weight"]
        total = block["total"]
        gradients = [np.zeros_like(layer) for layer in weights]
        for chunk in _chunk_slices(len(eta) * main_active):
            activations = _forward_pass(block["inputs"][chunk], layers)
            eta[chunk] += activations[-1][:, 0]
            if not block["held_out"]:
                score, *_ = self.family.derivatives(
                    weight[chunk], total[chunk], eta[chunk]
                )
                gradients[:-2] = sum_partials(
                    [
                        gradients[:-2],
                        _backward_pass(-score[:, None], layers, activations),
                    ]
                )
        deviance = 2 * (
            self.family.loss(weight, total, eta).sum() - block["least_loss"]
        )
        if block["held_out"]:
            return [np.array([0, deviance, 0]), *gradients]
        score, _, information = self.family.derivatives(weight, total, eta)
        error = -sum(
            np.bincount(rows, score, len(side_activations)) for rows in block["places"]
        )
        gradients[-2:] = _backward_pass(
            error[:, None], weights[-2:], [block["table"], side_activations, None]
        )
        # Each cell maps to one table row per feature, but must contribute to the output bias gradient only once.
        gradients[-1][-1] = -score.sum()
        return [np.array([deviance, 0, information.sum()]), *gradients]

    def _pair_gains(self, block: Block, weights: Weights) -> np.ndarray:
        """Return the increase in held-out deviance from ablating each pair's interaction.

        The interaction is the second difference of the output when the pair's features are set to neutral values.
        """
        features = list(self.input_features)
        names = sorted(set(self.input_features))
        neutral = np.array(
            [
                1 / features.count(name) if name in self.factors else 0
                for name in features
            ]
        )
        gains, (_, offset) = np.zeros(math.comb(len(names), 2)), self._with_curves(
            block, weights
        )

        def predict(chunk: slice, *excluded: str) -> np.ndarray:
            inputs = np.where(
                [feature in excluded for feature in features],
                neutral,
                block["inputs"][chunk],
            )
            return _forward_pass(inputs, weights[:-2])[-1][:, 0]

        for chunk in _chunk_slices(len(offset) * block["held_out"]):
            output, ablated = predict(chunk), {
                name: predict(chunk, name) for name in names
            }
            weight, total, eta = (
                block["weight"][chunk],
                block["total"][chunk],
                offset[chunk] + output,
            )
            interactions = (
                output - ablated[a] - ablated[b] + predict(chunk, a, b)
                for a, b in combinations(names, 2)
            )
            losses = np.array(
                [
                    self.family.loss(weight, total, eta - effect).sum()
                    for effect in interactions
                ]
            )
            gains += 2 * (losses - self.family.loss(weight, total, eta).sum())
        return gains


def _chunk_slices(n_cells: int) -> Iterator[slice]:
    return (
        slice(start, start + _CELLS_PER_STEP)
        for start in range(0, n_cells, _CELLS_PER_STEP)
    )


def _forward_pass(inputs: np.ndarray, layers: Weights) -> list[np.ndarray]:
    """Return the input activations of each layer, followed by the network's output."""
    activations = [inputs]
    for layer in layers[:-1]:
        activation = activations[-1] @ layer[:-1]
        activation += layer[-1]
        activation *= activation > 0
        activations.append(activation)
    return [*activations, activations[-1] @ layers[-1][:-1] + layers[-1][-1]]


def _backward_pass(
    error: np.ndarray, layers: Weights, activations: list[np.ndarray]
) -> Weights:
    gradients, ones = [], np.ones(len(error))
    for activation, layer in zip(activations[-2::-1], layers[::-1]):
        gradients.append(np.vstack([activation.T @ error, ones @ error]))
        if layer is not layers[0]:
            error = np.dot(error, layer[:-1].T)
            error *= activation > 0
    return gradients[::-1]


class _Adam:
    """Adam optimiser, which scales steps by running moments of the gradient (Kingma and Ba, 2015)."""

    def __init__(self, learning_rate: float, n_matrices: int):
        self.learning_rate = learning_rate
        self.n_steps = 0
        self.means = [0.0] * n_matrices
        self.squares = [0.0] * n_matrices

    def step(self, weights: Weights, gradients: Weights) -> Weights:
        self.n_steps += 1
        self.means = [
            0.9 * mean + 0.1 * gradient for mean, gradient in zip(self.means, gradients)
        ]
        self.squares = [
            0.999 * square + 0.001 * gradient**2
            for square, gradient in zip(self.squares, gradients)
        ]
        step_size = (
            self.learning_rate
            * np.sqrt(1 - 0.999**self.n_steps)
            / (1 - 0.9**self.n_steps)
        )
        return [
            w - step_size * m / (np.sqrt(s) + 1e-6)
            for w, m, s in zip(weights, self.means, self.squares)
        ]


def _initial_weights(
    inputs_per_feature: np.ndarray,
    hidden_sizes: Sequence[int],
    side_mask: np.ndarray,
    rng: np.random.Generator,
) -> Weights:
    """Initialise the hidden layers randomly and the output layers to zero."""
    sizes = [len(inputs_per_feature), *hidden_sizes]
    layers = [
        rng.uniform(-1, 1, (n_in + 1, n_out)) / np.sqrt(n_in)
        for n_in, n_out in pairwise(sizes)
    ]
    # Start every feature with the same weight norm so that high cardinality alone does not raise its rank.
    layers[0][:-1] *= np.sqrt(6 / inputs_per_feature)
    side_layer = rng.uniform(-1, 1, side_mask.shape) * side_mask
    return [
        *layers,
        np.zeros((sizes[-1] + 1, 1)),
        side_layer,
        np.zeros((side_layer.shape[1] + 1, 1)),
    ]


def _side_input_mask(
    input_features: Sequence[str], settings: NetworkSettings
) -> np.ndarray:
    """Return a mask that connects each side unit only to its own feature's inputs and the bias."""
    unit_features = np.repeat(
        sorted(set(input_features)), settings.side_units * settings.absorb_main_effects
    )
    return np.vstack(
        [
            np.equal.outer(input_features, unit_features),
            np.ones(len(unit_features), bool),
        ]
    )


def _train(
    input_features: Sequence[str], settings: NetworkSettings, member: int
) -> Search:
    """Train one network with Adam, stopping early once held-out deviance has not improved for ``patience`` epochs.

    The side networks are pretrained alone, with the same stopping rule, for at most a third of the epochs.
    """
    same_feature = np.equal.outer(input_features, input_features)
    side_mask = _side_input_mask(input_features, settings)
    n_inputs = same_feature.sum(axis=1, keepdims=True)
    weights = _initial_weights(
        n_inputs,
        settings.hidden,
        side_mask,
        np.random.default_rng([settings.seed, member]),
    )
    main_optimiser = _Adam(settings.learning_rate, len(weights) - 2)
    side_optimiser = _Adam(settings.learning_rate, 2)
    side_epochs = settings.max_epochs // 3 * settings.absorb_main_effects
    history = []
    best_weights = weights
    best_deviance = math.inf
    min_deviance = math.inf
    last_improved_epoch = 0
    for epoch in range(settings.max_epochs + 1):
        # Skip the main network until it starts training, since its output is 0 until then.
        main_active = epoch >= side_epochs
        results = yield weights, main_active
        if not results:
            break
        (deviance, held_out_deviance, information), *gradients = results
        history.append((float(deviance), float(held_out_deviance)))
        # Never select the untrained main network: its output weights are zero, so it cannot rank interactions.
        if epoch > side_epochs and held_out_deviance < best_deviance:
            best_weights = weights
            best_deviance = held_out_deviance
        if held_out_deviance < min_deviance - 1e-6:
            min_deviance = held_out_deviance
            last_improved_epoch = epoch
        if epoch < side_epochs and epoch - last_improved_epoch >= settings.patience:
            side_epochs = epoch
        if epoch - max(last_improved_epoch, side_epochs) >= settings.patience:
            break
        if epoch >= side_epochs and not main_active:
            _, *gradients = yield weights, True
        # Divide by the score's standard deviation so that gradient noise is independent of portfolio size.
        *gradients, side_hidden_grad, side_output_grad = (
            gradient / np.sqrt(max(information, 1.0)) for gradient in gradients
        )
        layers, side_layers = weights[:-2], weights[-2:]
        if epoch >= side_epochs:
            first_layer = layers[0][:-1]
            penalty = settings.sparsity * min(
                1.0, (epoch - side_epochs) / _WARM_UP_EPOCHS
            )
            # Smooth the group lasso penalty at 0, where a kink would amplify floating-point error in the sums.
            gradients[0][:-1] += (
                penalty
                * first_layer
                / np.sqrt(same_feature @ first_layer**2 / n_inputs + 1e-4)
            )
            layers = main_optimiser.step(layers, gradients)
        if settings.absorb_main_effects:
            side_layers = side_optimiser.step(
                side_layers, [side_hidden_grad * side_mask, side_output_grad]
            )
        weights = [*layers, *side_layers]
    return TrainedNetwork(input_features, best_weights, history, side_epochs)
