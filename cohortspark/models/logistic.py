"""L2-regularized logistic regression, solved exactly by Newton's method.

With one-hot encoding, rare categories make the problem so ill-conditioned that first-order solvers
need hundreds of passes over the data. Newton's method needs under ten, and the gradient and Hessian
that it uses are plain sums over blocks.

A column's indicators are mutually exclusive, so their Hessian submatrix is diagonal. The highest-cardinality ("wide")
column is stored in diagonal form and eliminated first, which makes time and memory linear in its cardinality.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp

from cohortspark.models.blocks import Block, Sums
from cohortspark.models.encoding import Encoder, Features
from cohortspark.models.fitted import Layer, Model, sigmoid
from cohortspark.models.learner import balance_classes
from cohortspark.models.training import SummingLearner, TrainingSets

# Relative differences in the objective below this are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-13


class NewtonState(NamedTuple):
    """Solver state: the best coefficients so far (intercept last), their objective, and the next step to try.

    `wide` is a mask selecting the coefficients of the highest-cardinality column.
    """

    wide: np.ndarray
    coefficients: np.ndarray
    objective: float
    step: np.ndarray
    iterations: int = 0
    finished: bool = False


@dataclass(frozen=True)
class LogisticRegression(SummingLearner[NewtonState]):
    """Minimizes the weighted sum of log losses plus `l2` / 2 times the squared coefficients, excluding the intercept.

    If `balanced` is set, the learner reweights both classes to equal total weight.
    """

    l2: float = 1.0
    balanced: bool = False
    max_iterations: int = 1_000
    tolerance: float = 1e-6

    def training_sets(self, examples: DataFrame, features: Features) -> TrainingSets:
        sets = TrainingSets.prepare(examples, features)
        return (
            replace(sets, examples=balance_classes(sets.examples))
            if self.balanced
            else sets
        )

    def start(self, encoder: Encoder) -> NewtonState:
        groups = np.append(encoder.groups, -1)
        wide = groups == np.bincount(groups[groups >= 0], minlength=1).argmax()
        return NewtonState(wide, np.zeros(len(wide)), np.inf, np.zeros(len(wide)))

    def summarise(self, state: NewtonState, block: Block) -> Sums:
        coef = state.coefficients + state.step
        wide = state.wide[:-1]
        negatives, positives = block.by_class(block.cases * block.weight)
        logits = block.x.times(coef[:-1, None])[:, 0] + coef[-1]
        p_pos, p_neg = sigmoid(logits), sigmoid(-logits)
        residual = negatives * p_pos - positives * p_neg
        curvature = (negatives + positives) * p_pos * p_neg

        # Both arrays hold Hessian rows restricted to the narrow (non-wide) coefficients, plus a last gradient column.
        narrow_rows = wide_rows = 0
        narrow_x = block.x.without(wide)
        wide_indices = (
            block.x.places[:, block.x.groups[wide][0]]
            if wide.any()
            else np.zeros(len(narrow_x), int)
        )
        for chunk in narrow_x.slabs():
            x = np.column_stack([narrow_x.dense(chunk), np.ones(len(chunk))])
            terms = np.vstack([x.T * curvature[chunk], residual[chunk]])
            narrow_rows += (terms @ x).T
            wide_rows += np.array(
                [np.bincount(wide_indices[chunk], term, len(coef)) for term in terms]
            ).T[state.wide]
        loss = negatives @ np.logaddexp(0, logits) + positives @ np.logaddexp(
            0, -logits
        )
        return {"loss": loss, "narrow": narrow_rows, "wide": wide_rows}

    def advance(self, state: NewtonState, sums: Sums) -> NewtonState:
        coef = state.coefficients + state.step
        iterations = state.iterations + 1
        penalty = np.append(np.full(len(coef) - 1, self.l2), 0.0)
        objective = sums["loss"] + penalty @ coef**2 / 2
        reached_max_iterations = iterations >= self.max_iterations
        if objective > state.objective * (1 + _ROUNDING_TOLERANCE):
            return state._replace(
                step=state.step / 2,
                iterations=iterations,
                finished=reached_max_iterations,
            )
        step = _newton_step(sums, state.wide, penalty, coef)
        step_norm = np.abs(step).max()
        # On very large cohorts, floating-point error in the sums keeps the step from falling below the tolerance.
        stalled = (
            objective >= state.objective * (1 - _ROUNDING_TOLERANCE)
            and step_norm >= np.abs(state.step).max()
        )
        finished = reached_max_iterations or stalled or step_norm < self.tolerance
        return NewtonState(state.wide, coef, objective, step, iterations, finished)

    def model(self, state: NewtonState, encoder: Encoder) -> Model:
        solution = state.coefficients + state.step
        return Model(
            encoder,
            [Layer(solution[None, :-1], solution[-1:])],
            iterations=state.iterations,
        )


def _newton_step(
    sums: Sums, wide: np.ndarray, penalty: np.ndarray, coef: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step using the Schur complement of the wide column's diagonal submatrix."""
    cross = sums["wide"][:, :-1]
    wide_grad = sums["wide"][:, -1] + (penalty * coef)[wide]
    hessian = sums["narrow"][:, :-1] + np.diag(penalty[~wide])
    grad = sums["narrow"][:, -1] + (penalty * coef)[~wide]
    # An indicator equals its square, so its diagonal entry equals its cross term with the intercept.
    diagonal = cross[:, -1] + penalty[wide]
    scaled_cross = cross.T / diagonal
    step = np.empty(len(coef))
    step[~wide] = -np.linalg.solve(
        hessian - scaled_cross @ cross, grad - scaled_cross @ wide_grad
    )
    step[wide] = -(wide_grad + cross @ step[~wide]) / diagonal
    return step


def coefficient_table(models_df: DataFrame) -> DataFrame:
    """Return the coefficient and odds ratio for each `fit` and `feature` in a table of logistic models."""
    indicators = (
        "transform(category_inputs, input -> input.name || '=' || input.category)"
    )
    names = f"concat(array('intercept'), numeric_inputs.name, {indicators})"
    values = "concat(layers[0].bias, layers[0].weights[0])"
    terms_df = models_df.selectExpr(
        "fit", f"inline(arrays_zip({names}, {values})) AS (feature, coefficient)"
    )
    return terms_df.withColumn("odds_ratio", exp("coefficient"))
