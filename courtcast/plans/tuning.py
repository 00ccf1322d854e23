"""Expanding-window cross-validation jobs for feature selection and ridge penalty tuning."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from courtcast.ml.folds import N_FOLDS, assign_fold_roles
from courtcast.ml.ridge import DEFAULT_ALPHA
from courtcast.ml.selection import N_FEATURES, select_forward_approx
from courtcast.ml.studies import Folded, feature_report, fold_last_games, fold_matchups
from courtcast.ml.validation import HeldOutSet
from courtcast.operators.form import with_row_index
from courtcast.schema import ROW_KEY, TABLE_ORDER
from courtcast.session import run_concurrently
from courtcast.sources.folders import resolve_output_folder
from courtcast.sources.store import Table
from courtcast.sources.tables import read_team_games, create_small_df

ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)


def time_series_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign rows to expanding-window train and test folds in date order."""
    keys = read_team_games(spark, data_dir).select(*TABLE_ORDER)
    indexed, n_rows = run_concurrently(
        spark, lambda: with_row_index(keys), keys.distinct().count
    )
    return assign_fold_roles(indexed.select(*ROW_KEY, "row_index"), n_rows, n_folds)


def cv_accuracy(
    spark: SparkSession, data_dir: str, features: Sequence[str] | None = None
) -> DataFrame:
    """Cross-validate a feature set, by default all measures with no missing values."""
    folded = fold_last_games(read_team_games(spark, data_dir), features)
    folds = folded.folds
    correct_counts = [
        int(counts[0])
        for counts in _count_correct_by_fold(folded, [range(len(folds.bounds))])
    ]
    rows = []
    for fold, (train_size, n_correct) in enumerate(
        zip(folds.train_rows, correct_counts)
    ):
        test_size = folds.tested_rows // len(correct_counts)
        mean_accuracy = sum(correct_counts) / folds.tested_rows
        rows.append(
            (
                fold,
                train_size,
                test_size,
                n_correct,
                n_correct / test_size,
                mean_accuracy,
            )
        )
    schema = (
        "fold int, train_rows bigint, test_rows bigint, hits bigint, accuracy double, "
        "mean_accuracy double"
    )
    return create_small_df(spark, rows, schema)


def single_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank individual features by cross-validated accuracy in predicting the next result."""
    folded = fold_last_games(read_team_games(spark, data_dir))
    feature_names = list(folded.folds.bounds)
    correct_counts = _count_correct_by_fold(
        folded, [[idx] for idx in range(len(feature_names))]
    )
    ranking = _rank_candidates(
        spark, folded, "feature string", feature_names, correct_counts
    )
    return ranking.select("feature", "hits", "accuracy", "place")


def ridge_alpha_sweep(
    spark: SparkSession, data_dir: str, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Rank ridge penalties by cross-validated accuracy, preferring the smaller alpha on ties."""
    folded = fold_last_games(read_team_games(spark, data_dir))
    alphas = sorted(map(float, alphas))
    correct_counts = _count_correct_by_fold(
        folded, [range(len(folded.folds.bounds))] * len(alphas), np.array(alphas)
    )
    return _rank_candidates(spark, folded, "alpha double", alphas, correct_counts)


def forward_select(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Run greedy forward selection on last-game features, reporting accuracy after each step."""
    report_table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/last_game_selection"
    )
    return _run_feature_selection(
        fold_last_games(read_team_games(spark, data_dir)), n_features, report_table
    )


def forward_select_matchups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Run greedy forward selection on last-game features, both teams' form and the next venue."""
    report_table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/matchup_selection"
    )
    return _run_feature_selection(
        fold_matchups(read_team_games(spark, data_dir)), n_features, report_table
    )


def approx_forward_select(
    spark: SparkSession, data_dir: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Run approximate forward selection, which needs only a few passes over a large table."""
    folded = fold_last_games(read_team_games(spark, data_dir))
    selection = select_forward_approx(folded.examples, folded.folds, n_features)
    rows = [
        (step, name, selection.hits[-1] / folded.folds.tested_rows)
        for step, name in enumerate(selection.chosen(), start=1)
    ]
    return create_small_df(
        spark, rows, "pick_no int, feature string, set_accuracy double"
    )


def _count_correct_by_fold(
    folded: Folded,
    subsets: Sequence[Sequence[int]],
    alpha: float | np.ndarray = DEFAULT_ALPHA,
) -> list[np.ndarray]:
    """Count correct predictions per fold and candidate.

    Returns an empty list if there are no candidates or no test rows.
    """
    if not subsets or not folded.folds.tested_rows:
        return []
    return HeldOutSet(folded.examples, [folded.folds]).count_hits(
        folded.folds.trials(subsets, alpha)
    )


def _rank_candidates(
    spark: SparkSession,
    folded: Folded,
    column: str,
    candidates: Sequence,
    hits: list[np.ndarray],
) -> DataFrame:
    """Rank candidates by total correct predictions across folds, keeping input order on ties."""
    totals = sum(hits).tolist() if hits else []
    ranked = sorted(zip(candidates, totals), key=lambda pair: -pair[1])
    rows = [
        (rank, candidate, n_correct, n_correct / folded.folds.tested_rows)
        for rank, (candidate, n_correct) in enumerate(ranked, start=1)
    ]
    return create_small_df(
        spark, rows, f"place int, {column}, hits bigint, accuracy double"
    )


def _run_feature_selection(
    folded: Folded, n_features: int, report_table: Table
) -> DataFrame:
    """Select features, write the report in column order, and return them in selection order."""
    spark = report_table.spark
    selection = folded.select(n_features)
    report_table.replace(feature_report(folded.examples, {None: selection}))
    rows = [
        (step, name, n_correct, n_correct / folded.folds.tested_rows)
        for step, (name, n_correct) in enumerate(
            zip(selection.in_pick_order(), selection.hits), start=1
        )
    ]
    return create_small_df(
        spark, rows, "round_no int, feature string, hits bigint, accuracy double"
    )
