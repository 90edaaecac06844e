"""Naive single-machine reference implementations of the library's computations."""

import math
from fractions import Fraction
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from cohortspark.domain import MARKERS, OUTCOME


def read_cases(folder: str, table_name: str = "cohort_cases") -> pd.DataFrame:
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pandas(
        integer_object_nulls=True
    )


def labelled_cases(folder: str) -> pd.DataFrame:
    cases = read_cases(folder)
    cases = cases[cases[OUTCOME].isin([0, 1])]
    return cases.assign(
        label=cases[OUTCOME].astype(int), pattern=combinations(cases)
    ).reset_index(drop=True)


def combinations(cases: pd.DataFrame) -> list[str]:
    return [repr(values) for values in zip(*(cases[name] for name in MARKERS))]


def holdout_class_sizes(
    negatives: int, positives: int, holdout_fraction: Fraction
) -> list[int]:
    """Allocate holdout rows to the two classes using the largest-remainder method."""
    holdout_size = math.ceil(holdout_fraction * (negatives + positives))
    quotas = [
        Fraction(holdout_size * size, negatives + positives)
        for size in (negatives, positives)
    ]
    sizes = [math.floor(quota) for quota in quotas]
    if sum(sizes) < holdout_size:
        sizes[0 if quotas[0] % 1 >= quotas[1] % 1 else 1] += 1
    return sizes


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def log_loss(labels, scores) -> float:
    return float(
        -np.log(np.clip(np.where(labels == 1, scores, 1 - scores), 1e-7, 1)).mean()
    )


def f1_at(labels, scores, threshold: float) -> Fraction:
    predicted = np.asarray(scores) >= threshold
    return Fraction(
        2 * int(np.asarray(labels)[predicted].sum()),
        max(int(predicted.sum() + np.sum(labels)), 1),
    )


def best_threshold(labels, scores) -> float:
    return max(
        sorted(set(scores)), key=lambda threshold: f1_at(labels, scores, threshold)
    )


def impute_markers(train: pd.DataFrame, cases: pd.DataFrame) -> pd.DataFrame:
    modes = {
        name: min(train[name].mode()) for name in MARKERS if train[name].notna().any()
    }
    imputed = {
        name: [mode if value is None else value for value in cases[name]]
        for name, mode in modes.items()
    }
    return cases.assign(**imputed)


def rate_scores(train: pd.DataFrame, cases: pd.DataFrame) -> np.ndarray:
    """Score each case by the training mortality rate of its imputed marker combination (the best marker-only fit)."""
    rates = train["label"].groupby(combinations(impute_markers(train, train))).mean()
    return (
        rates.reindex(combinations(impute_markers(train, cases)))
        .fillna(train["label"].mean())
        .to_numpy()
    )


def build_design_matrix(
    train: pd.DataFrame, cases: pd.DataFrame, numeric_cols: tuple[str, ...] = ()
) -> pd.DataFrame:
    """Return the intercept and feature columns for `cases`, with preprocessing fitted on `train`."""
    columns = {"intercept": np.ones(len(cases))}
    for name in numeric_cols:
        train_values, values = (df[name].to_numpy(dtype=float) for df in (train, cases))
        median = np.median(train_values[np.isfinite(train_values)])
        train_values, values = (
            np.where(np.isfinite(column), column, median)
            for column in (train_values, values)
        )
        columns[name] = (values - train_values.mean()) / train_values.std()
    imputed = impute_markers(train, cases)
    for name in MARKERS:
        for value in sorted(train[name].dropna().unique()):
            columns[f"{name}={value}"] = (imputed[name] == value).to_numpy(dtype=float)
    return pd.DataFrame(columns)


def combination_scores(
    train: pd.DataFrame, cases: pd.DataFrame, numeric_cols: tuple[str, ...]
) -> np.ndarray:
    """Score with an unweighted logistic regression on numeric features and one-hot imputed marker combinations."""
    categories = sorted(set(combinations(impute_markers(train, train))))

    def encode(df: pd.DataFrame) -> np.ndarray:
        indicators = pd.get_dummies(pd.Series(combinations(impute_markers(train, df))))
        base_features = build_design_matrix(train, df, numeric_cols)[
            ["intercept", *numeric_cols]
        ]
        return np.hstack(
            [base_features, indicators.reindex(columns=categories, fill_value=False)]
        )

    return 1 / (
        1
        + np.exp(
            -encode(cases)
            @ solve_penalised_logistic(encode(train), train["label"].to_numpy(), 1.0)
        )
    )


def fit_balanced_logistic(
    train: pd.DataFrame, numeric_cols: tuple[str, ...] = ()
) -> pd.Series:
    x = build_design_matrix(train, train, numeric_cols)
    y = train["label"].to_numpy()
    return pd.Series(
        solve_penalised_logistic(x.to_numpy(), y, len(y) / (2 * np.bincount(y)[y])),
        x.columns,
    )


def solve_penalised_logistic(
    x: np.ndarray, y: np.ndarray, sample_weight: np.ndarray | float
) -> np.ndarray:
    """Fit L2-penalised logistic regression on unaggregated rows. Raise unless the gradient converges to zero."""
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        prob = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (sample_weight * (prob - y)) + penalty @ beta
        if np.abs(gradient).max() < 1e-8:
            return beta
        beta -= np.linalg.solve(
            x.T @ (x * (sample_weight * prob * (1 - prob))[:, None]) + penalty, gradient
        )
    raise AssertionError("no optimum found")


def logistic_scores(
    train: pd.DataFrame, cases: pd.DataFrame, numeric_cols: tuple[str, ...] = ()
) -> np.ndarray:
    return 1 / (
        1
        + np.exp(
            -build_design_matrix(train, cases, numeric_cols).to_numpy()
            @ fit_balanced_logistic(train, numeric_cols).to_numpy()
        )
    )


def assert_metrics_match_counts(df: pd.DataFrame) -> None:
    assert (df.tn + df.fp + df.fn + df.tp == df.n).all()
    np.testing.assert_allclose(df.accuracy, (df.tp + df.tn) / df.n)
    np.testing.assert_allclose(df.precision, (df.tp / (df.tp + df.fp)).fillna(0))
    np.testing.assert_allclose(df.recall, (df.tp / (df.tp + df.fn)).fillna(0))
    np.testing.assert_allclose(
        df.f1, (2 * df.tp / (2 * df.tp + df.fp + df.fn)).fillna(0)
    )
