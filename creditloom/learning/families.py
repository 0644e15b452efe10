"""Default hyperparameters and search grids for the five model families."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product
from typing import ClassVar, NamedTuple

from pyspark.ml import Estimator

# Effectively unlimited, while node numbers at this depth still fit in 32 bits.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class LogisticSettings:
    """Minimises `c` times the summed log-loss plus half the sum of squared weights."""

    family: ClassVar[str] = "logistic"
    c: float = 1.0
    penalize_intercept: bool = False


@dataclass(frozen=True)
class ForestSettings:
    """Random forest using Gini impurity, bootstrap samples and sqrt(n_slots) slots per split."""

    family: ClassVar[str] = "forest"
    n_trees: int = 100
    max_depth: int = MAX_TREE_DEPTH

    def __post_init__(self):
        if self.max_depth > MAX_TREE_DEPTH:
            raise ValueError(f"A forest can be at most {MAX_TREE_DEPTH} levels deep")


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosted trees, fitted sequentially to the gradient of the log-loss.

    With `second_order`, splits weight rows by the Hessian of the loss; otherwise they use least
    squares. With `max_leaves`, trees grow leaf-wise, splitting the highest-gain leaf first.
    """

    family: str
    n_trees: int = 100
    max_depth: int = MAX_TREE_DEPTH
    rate: float = 0.1
    second_order: bool = True
    leaf_penalty: float = 0.0
    min_child_hessian: float = 0.0
    min_child_rows: int = 1
    max_leaves: int | None = None


@dataclass(frozen=True)
class MllibSettings:
    """An MLlib estimator with a custom family name; see `creditloom.learning.mllib`."""

    family: str
    estimator: Estimator


Settings = LogisticSettings | ForestSettings | BoostingSettings | MllibSettings


def settings_to_dict(settings: Settings) -> dict[str, object]:
    """Convert settings to a dict of plain values, representing unlimited depth as None."""
    if isinstance(settings, MllibSettings):
        parameters = settings.estimator.extractParamMap().items()
        return {parameter.name: str(value) for parameter, value in parameters}
    values = asdict(settings)
    values.pop("family", None)
    return (
        values | {"max_depth": None}
        if values.get("max_depth") == MAX_TREE_DEPTH
        else values
    )


class ModelFamily(NamedTuple):
    """A model's default settings and hyperparameter grid. Candidates are numbered from 1."""

    untuned: Settings
    grid: tuple[Settings, ...] = ()

    @property
    def name(self) -> str:
        return self.untuned.family


def family(defaults: Settings, **param_grid: Sequence) -> ModelFamily:
    """Build a family from the Cartesian product of `param_grid`; the first key varies slowest."""
    combinations = product(*param_grid.values()) if param_grid else ()
    return ModelFamily(
        defaults,
        tuple(replace(defaults, **dict(zip(param_grid, c))) for c in combinations),
    )


LOGISTIC = family(
    LogisticSettings(), c=(0.1, 1.0, 10.0), penalize_intercept=(False, True)
)
FOREST = family(
    ForestSettings(), max_depth=(10, 20, MAX_TREE_DEPTH), n_trees=(100, 200)
)
GRADIENT = family(
    BoostingSettings("gradient", max_depth=3, second_order=False),
    max_depth=(3, 5),
    n_trees=(100, 200),
)
DEPTHWISE = family(
    BoostingSettings(
        "depthwise", max_depth=6, rate=0.3, leaf_penalty=1.0, min_child_hessian=1.0
    ),
    max_depth=(3, 6),
    n_trees=(100, 200),
)
LEAFWISE = family(
    BoostingSettings(
        "leafwise", max_leaves=31, min_child_rows=20, min_child_hessian=1e-3
    ),
    max_depth=(3, 6),
    n_trees=(100, 200),
)

# Registry order breaks ties between families.
REGISTRY = {
    entry.name: entry for entry in (LOGISTIC, FOREST, GRADIENT, DEPTHWISE, LEAFWISE)
}
