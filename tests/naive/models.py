"""Reference implementations of the modelling jobs in pandas, refitting each model from scratch."""

import numpy as np
import pandas as pd

SORT_COLUMNS = ["game_date", "game_id", "home", "team"]


def to_records(df):
    return df.astype(object).where(df.notna(), None).to_dict("records")


def load_labelled_games(data_dir):
    """Return deduplicated games in date order with label ``actual``, and numeric feature names."""
    games = pd.read_parquet(f"{data_dir}/team_games.parquet").drop_duplicates(
        ["game_id", "team"]
    )
    games = games.sort_values(SORT_COLUMNS, ignore_index=True)
    numeric_columns = [
        c for c in games.select_dtypes("number") if c not in ("game_id", "season")
    ]
    next_game = (
        games.astype({"won": float}).groupby("team")[["won", "season"]].shift(-1)
    )
    labels = next_game["won"].fillna(2).astype(int)
    return (
        games.assign(actual=labels, label_season=next_game["season"]),
        numeric_columns,
    )


def scale_features(df, columns, reference_df):
    """Min-max scale the ``columns`` that have no nulls in ``reference_df``, using its ranges.

    Return the scaled DataFrame and the names of the scaled columns.
    """
    features = [name for name in columns if reference_df[name].notna().all()]
    minimums = reference_df[features].min()
    ranges = reference_df[features].max() - reference_df[features].min()
    scaled = (df[features] - minimums) / ranges.where(ranges > 0, np.inf)
    return pd.concat([df.drop(columns=features), scaled], axis=1), features


def load_scaled_games(data_dir):
    games, numeric_columns = load_labelled_games(data_dir)
    return scale_features(
        games.assign(at_home=games["home"] == 1), numeric_columns, games
    )


def fit(x, y, labels, alpha=1.0):
    """Fit a one-vs-rest ridge model per label. The last coefficient is the intercept."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([alpha] * x.shape[1] + [0.0])
    targets = np.where(np.asarray(y)[:, None] == labels, 1.0, -1.0)
    return np.linalg.solve(design.T @ design + penalty, design.T @ targets)


def score(x, coefficients):
    return np.asarray(x, dtype=float) @ coefficients[:-1] + coefficients[-1]


def classify(x_train, y_train, x_test, alpha=1.0):
    labels = np.unique(y_train)
    scores = score(x_test, fit(x_train, y_train, labels, alpha))
    return labels[np.argmax(scores >= scores.max(axis=1, keepdims=True) - 1e-9, axis=1)]


def with_win_score(train, test, features):
    if train.empty:
        return test.assign(win_score=np.nan, predicted=None)
    scores = score(test[features], fit(train[features], train["actual"], [1]))[:, 0]
    predictions = [None if np.isnan(value) else int(value > 0) for value in scores]
    return test.assign(win_score=scores, predicted=np.array(predictions, dtype=object))


def count_correct_by_fold(df, features, alpha=1.0):
    x = df[features].to_numpy(float)
    y = df["actual"].to_numpy()
    fold_size = len(df) // 4
    fold_starts = [len(df) - k * fold_size for k in (3, 2, 1)]
    predictions = [
        classify(x[:s], y[:s], x[s : s + fold_size], alpha) for s in fold_starts
    ]
    return [
        int((y_pred == y[s : s + fold_size]).sum())
        for s, y_pred in zip(fold_starts, predictions)
    ]


def forward_selection_steps(df, features, max_features=30):
    """Return ``(step, feature, correct count, accuracy)`` for each forward selection step."""
    steps = []
    for step in range(1, min(max_features, len(features)) + 1):
        selected = [feature for _, feature, _, _ in steps]
        correct_counts = {
            f: sum(count_correct_by_fold(df, [*selected, f]))
            for f in features
            if f not in selected
        }
        best = max(correct_counts, key=correct_counts.get)
        steps.append(
            (
                step,
                best,
                correct_counts[best],
                correct_counts[best] / (len(df) // 4 * 3),
            )
        )
    return steps


def selected_feature_names(df, features, max_features):
    return [
        feature
        for _, feature, _, _ in forward_selection_steps(df, features, max_features)
    ]


def season_splits(df, start=2, step=1):
    for season in sorted(set(df["season"]))[start::step]:
        yield season, df[df["season"] < season], df[df["season"] == season]


def walk_forward(df, features, start=2, step=1):
    return pd.concat(
        test.assign(
            predicted=classify(train[features], train["actual"], test[features])
        )
        for _, train, test in season_splits(df, start, step)
    )


def with_rolling_means(games, columns):
    grouped = games.assign(period=games["season"]).groupby(["team", "period"])[columns]
    return games.join(
        grouped.transform(lambda values: values.rolling(10).mean()).add_suffix("_10")
    )


def build_matchups(games, features, leak_free=False):
    """Return the matchups in date order and their candidate feature names."""
    df = with_rolling_means(games, [*features, "season"])
    df = df if leak_free else df[df["season_10"].notna()]
    next_game = df.groupby("team")[["game_id", "game_date", "home", "team_opp"]].shift(
        -1
    )
    df = df.join(next_game.add_suffix("_next")).dropna(
        subset=["season_10", "game_id_next"]
    )
    rolling_columns = [f"{name}_10" for name in [*features, "season"]]
    join_keys = ["game_id_next", "game_date_next"]
    opponents = df[[*rolling_columns, *join_keys]].assign(
        team=df["team_opp_next"], team_y=df["team"]
    )
    matchups = df.merge(opponents, on=[*join_keys, "team"]).sort_values(
        [*SORT_COLUMNS, "team_y"]
    )
    return matchups, [
        *features,
        *(f"{f}_x" for f in rolling_columns),
        "home_next",
        *(f"{f}_y" for f in rolling_columns),
    ]


def rank_candidates(df, correct_counts):
    ranked = sorted(correct_counts, key=lambda candidate: -correct_counts[candidate])
    return [
        (i, c, correct_counts[c], correct_counts[c] / (len(df) // 4 * 3))
        for i, c in enumerate(ranked, start=1)
    ]


def ridge_fit(data_dir):
    games, features = load_scaled_games(data_dir)
    labels = sorted(set(games["actual"]))
    for label in labels[1:] if len(labels) == 2 else labels:
        weights = fit(games[features], games["actual"], [label])[:, 0]
        yield from ((label, *term) for term in zip([*features, "intercept"], weights))


def ridge_predict(data_dir):
    games, features = load_scaled_games(data_dir)
    [(_, train, test)] = season_splits(games, start=-1)
    predictions = classify(train[features], train["actual"], test[features])
    return to_records(
        with_win_score(train, test, features).assign(predicted=predictions)
    )


def next_game_forecast(data_dir):
    games, features = load_scaled_games(data_dir)
    return to_records(
        with_win_score(
            games[games["actual"] < 2], games[games["actual"] == 2], features
        )
    )


def forecast_upcoming_games(data_dir):
    games, features = load_scaled_games(data_dir)
    rolling_columns = [f"{name}_10" for name in features]
    histories = {
        team: (list(group["game_date"]), group[rolling_columns].to_numpy())
        for team, group in with_rolling_means(games, features)
        .dropna(subset=rolling_columns)
        .groupby("team")
    }

    def get_features_before(team, cutoff_date):
        game_dates, rolling_means = histories.get(team, ([], []))
        n_prior = (
            sum(game_date < cutoff_date for game_date in game_dates)
            if cutoff_date
            else 0
        )
        return (
            rolling_means[n_prior - 1]
            if n_prior
            else np.full(len(rolling_columns), np.nan)
        )

    def build_feature_matrix(home_teams, away_teams, game_dates):
        return np.array(
            [
                [*get_features_before(h, d), *get_features_before(a, d)]
                for h, a, d in zip(home_teams, away_teams, game_dates)
            ]
        )

    home_games = games[games["at_home"]]
    x = build_feature_matrix(
        home_games["team"], home_games["team_opp"], home_games["game_date"]
    )
    valid_mask = ~np.isnan(x).any(axis=1)
    coefficients = fit(x[valid_mask], home_games["won"][valid_mask], [1])
    upcoming = pd.read_parquet(f"{data_dir}/upcoming_games.parquet").drop_duplicates()
    x = build_feature_matrix(
        upcoming["team_home"], upcoming["team_away"], upcoming["game_date"]
    )
    for game, [win_score] in zip(upcoming.itertuples(), score(x, coefficients)):
        winner = game.team_home if win_score > 0 else game.team_away
        yield (
            (game.game_id, None, None)
            if np.isnan(win_score)
            else (game.game_id, win_score, winner)
        )


def cv_accuracy(data_dir):
    games, features = load_scaled_games(data_dir)
    correct_counts = count_correct_by_fold(games, features)
    fold_size = len(games) // 4
    mean_accuracy = sum(correct_counts) / 3 / fold_size
    return [
        (
            i,
            len(games) - (3 - i) * fold_size,
            fold_size,
            n,
            n / fold_size,
            mean_accuracy,
        )
        for i, n in enumerate(correct_counts)
    ]


def single_feature_scores(data_dir):
    games, features = load_scaled_games(data_dir)
    ranked = rank_candidates(
        games, {name: sum(count_correct_by_fold(games, [name])) for name in features}
    )
    return [(*rest, rank) for rank, *rest in ranked]


def ridge_alpha_sweep(data_dir):
    games, features = load_scaled_games(data_dir)
    alphas = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
    return rank_candidates(
        games,
        {alpha: sum(count_correct_by_fold(games, features, alpha)) for alpha in alphas},
    )


def forward_select(data_dir, n_features=30):
    return forward_selection_steps(*load_scaled_games(data_dir), n_features)


def forward_select_matchups(data_dir, n_features=30):
    return forward_selection_steps(
        *build_matchups(*load_scaled_games(data_dir)), n_features
    )


def season_backtest(data_dir):
    return to_records(walk_forward(*load_scaled_games(data_dir)))


def backtest_accuracy(data_dir):
    predictions = walk_forward(*load_scaled_games(data_dir), step=2)
    for scope, group in [*predictions.groupby("season"), ("all", predictions)]:
        is_correct = (group["actual"] == group["predicted"])[group["actual"] != 2]
        yield str(scope), len(is_correct), int(is_correct.sum()), (
            is_correct.mean() if len(is_correct) else None
        )


def backtest_calibration(data_dir):
    games, features = load_scaled_games(data_dir)
    scored = pd.concat(
        with_win_score(train, test, features) for _, train, test in season_splits(games)
    )
    scored = scored[scored["actual"] != 2]
    for score_bin, group in scored.groupby(np.floor(scored["win_score"] / 0.1)):
        yield int(score_bin), len(group), (group["win_score"].mean() + 1) / 2, group[
            "actual"
        ].mean()


def backtest_weights(data_dir):
    games, features = load_scaled_games(data_dir)
    for season, train, _ in season_splits(games):
        weights = fit(train[features], train["actual"], [1])[:, 0]
        yield from ((season, *term) for term in zip([*features, "intercept"], weights))


def backtest_leak_free(data_dir):
    games, numeric_columns = load_labelled_games(data_dir)
    for season, history, test in season_splits(games):
        unscaled_train = history[history["label_season"] < season]
        (train, features), (test, _) = scale_features(
            unscaled_train, numeric_columns, unscaled_train
        ), scale_features(test, numeric_columns, unscaled_train)
        yield from to_records(with_win_score(train, test[test["actual"] < 2], features))


def last_game_model(data_dir, n_features=30):
    games, features = load_scaled_games(data_dir)
    predictions = walk_forward(
        games, selected_feature_names(games, features, n_features)
    )
    return to_records(predictions[predictions["actual"] != 2])


def matchup_model(data_dir, n_features=30):
    matchups, candidates = build_matchups(*load_scaled_games(data_dir))
    return to_records(
        walk_forward(matchups, selected_feature_names(matchups, candidates, n_features))
    )


def matchup_model_leak_free(data_dir, n_features=30):
    matchups, candidates = build_matchups(
        *load_labelled_games(data_dir), leak_free=True
    )
    for season, history, test in season_splits(matchups):
        unscaled_train = history[history["label_season"] < season]
        (train, features), (test, _) = scale_features(
            unscaled_train, candidates, unscaled_train
        ), scale_features(test, candidates, unscaled_train)
        yield from to_records(
            with_win_score(
                train, test, selected_feature_names(train, features, n_features)
            )
        )


def stream_ridge_refit(data_dir):
    games, _ = load_labelled_games(data_dir)
    x = games[["pts", "pts_opp", "trb", "ast", "tov", "ts_pct", "home"]]
    x = (x - x.min()) / (x.max() - x.min()).replace(0, np.inf)
    valid_mask = x.notna().all(axis=1) & (games["actual"] < 2)
    weights = (
        fit(x[valid_mask], games["actual"][valid_mask], [1])[:, 0]
        if valid_mask.any()
        else []
    )
    return list(zip([*x, "intercept"], weights))


def stream_score_games(data_dir):
    games, features = load_scaled_games(data_dir)
    train = games[(games["actual"] < 2) & (games["season"] < games["season"].max())]
    return to_records(with_win_score(train, games, features))
