"""Map each job to the independent reference implementation it is tested against."""

from courtcast.plans import (
    archive,
    archive_sql,
    backtests,
    backtests_sql,
    cells,
    cells_sql,
    crawl,
    crawl_sql,
    exports,
    exports_sql,
    forecasts,
    form,
    form_sql,
    pages,
    tuning,
    tuning_sql,
)
from courtcast.streaming import games as game_streams
from courtcast.streaming import games_sql
from courtcast.streaming import models as model_streams
from tests.naive import crawl as naive_crawl
from tests.naive import exports as naive_exports
from tests.naive import models as naive_models
from tests.naive import pages as naive_pages


def name_of(job):
    return job.__name__


SQL_REFERENCE_CASES = {
    crawl.season_seeds: crawl_sql.SEASON_SEEDS_SQL,
    crawl.page_store_census: crawl_sql.PAGE_STORE_CENSUS_SQL,
    cells.coerce_stat_cells: cells_sql.COERCE_STAT_CELLS_SQL,
    cells.team_totals: cells_sql.TEAM_TOTALS_SQL,
    cells.player_maxima: cells_sql.PLAYER_MAXIMA_SQL,
    cells.conform_stats: cells_sql.CONFORM_STATS_SQL,
    cells.team_summary_wide: cells_sql.TEAM_SUMMARY_WIDE_SQL,
    cells.mirror_line_scores: cells_sql.MIRROR_LINE_SCORES_SQL,
    cells.assemble_team_games: cells_sql.ASSEMBLE_TEAM_GAMES_SQL,
    cells.reconcile_totals: cells_sql.RECONCILE_TOTALS_SQL,
    cells.stat_schema_drift: cells_sql.STAT_SCHEMA_DRIFT_SQL,
    exports.write_games_csv: exports_sql.WRITE_GAMES_CSV_SQL,
    archive.order_games: archive_sql.ORDER_GAMES_SQL,
    archive.next_result_labels: archive_sql.NEXT_RESULT_LABELS_SQL,
    archive.team_history: archive_sql.TEAM_HISTORY_SQL,
    archive.label_balance: archive_sql.LABEL_BALANCE_SQL,
    archive.null_counts: archive_sql.NULL_COUNTS_SQL,
    archive.feature_columns: archive_sql.FEATURE_COLUMNS_SQL,
    archive.home_win_rate: archive_sql.HOME_WIN_RATE_SQL,
    archive.minmax_scale: archive_sql.MINMAX_SCALE_SQL,
    archive.prepare_training_table: archive_sql.PREPARE_TRAINING_TABLE_SQL,
    archive.validate_team_games: archive_sql.VALIDATE_TEAM_GAMES_SQL,
    form.rolling_form: form_sql.ROLLING_FORM_SQL,
    form.next_fixture: form_sql.NEXT_FIXTURE_SQL,
    form.next_matchups: form_sql.NEXT_MATCHUPS_SQL,
    form.matchups_leak_free: form_sql.MATCHUPS_LEAK_FREE_SQL,
    form.matchup_feature_table: form_sql.MATCHUP_FEATURE_TABLE_SQL,
    form.matchup_attrition: form_sql.MATCHUP_ATTRITION_SQL,
    form.upcoming_matchups: form_sql.UPCOMING_MATCHUPS_SQL,
    form.refresh_rolling_form: form_sql.REFRESH_ROLLING_FORM_SQL,
    form.entity_rolling_means: form_sql.ENTITY_ROLLING_MEANS_SQL,
    tuning.time_series_folds: tuning_sql.TIME_SERIES_FOLDS_SQL,
    backtests.backtest_seasons: backtests_sql.BACKTEST_SEASONS_SQL,
    backtests.matchup_vs_home_baseline: backtests_sql.MATCHUP_VS_HOME_BASELINE_SQL,
    game_streams.stream_team_form: games_sql.CURRENT_TEAM_FORM_SQL,
    game_streams.stream_next_result: games_sql.NEXT_RESULTS_SQL,
    game_streams.stream_home_win_rate: games_sql.SEASON_WIN_RATES_SQL,
}

# Refitting about 200 candidates from raw rows at each step is slow, so select fewer features.
_FEW_FEATURES_OPTIONS = {"n_features": 4}

NAIVE_REFERENCE_CASES = {
    crawl.collect_pages: (naive_crawl.collect_pages, {}),
    crawl.store_pages: (naive_crawl.store_pages, {}),
    crawl.schedule_frontier: (naive_crawl.schedule_frontier, {}),
    crawl.game_frontier: (naive_crawl.game_frontier, {}),
    crawl.extract_fragments: (naive_crawl.extract_fragments, {}),
    crawl.extract_links: (naive_crawl.extract_links, {}),
    crawl.fetch_retry_queue: (naive_crawl.fetch_retry_queue, {}),
    crawl.crawl_coverage: (naive_crawl.crawl_coverage, {}),
    crawl.nav_links_any_site: (naive_crawl.nav_links_any_site, {}),
    pages.parse_games: (naive_pages.parse_games, {}),
    pages.page_rejects: (naive_pages.page_rejects, {}),
    pages.strip_header_rows: (naive_pages.strip_header_rows, {}),
    pages.page_season_dates: (naive_pages.page_season_dates, {}),
    pages.extract_table_cells: (naive_pages.extract_table_cells, {}),
    pages.page_line_scores: (naive_pages.page_line_scores, {}),
    pages.page_player_stats: (naive_pages.page_player_stats, {}),
    pages.infer_stat_list: (naive_pages.infer_stat_list, {}),
    exports.read_games_csv: (naive_exports.read_games_csv, {}),
    exports.merge_game_exports: (naive_exports.merge_game_exports, {}),
    exports.discover_export_stats: (naive_exports.discover_export_stats, {}),
    forecasts.ridge_fit: (naive_models.ridge_fit, {}),
    forecasts.ridge_predict: (naive_models.ridge_predict, {}),
    forecasts.next_game_forecast: (naive_models.next_game_forecast, {}),
    forecasts.forecast_upcoming_games: (naive_models.forecast_upcoming_games, {}),
    tuning.cv_accuracy: (naive_models.cv_accuracy, {}),
    tuning.single_feature_scores: (naive_models.single_feature_scores, {}),
    tuning.ridge_alpha_sweep: (naive_models.ridge_alpha_sweep, {}),
    tuning.forward_select: (naive_models.forward_select, {}),
    tuning.forward_select_matchups: (
        naive_models.forward_select_matchups,
        _FEW_FEATURES_OPTIONS,
    ),
    backtests.season_backtest: (naive_models.season_backtest, {}),
    backtests.backtest_accuracy: (naive_models.backtest_accuracy, {}),
    backtests.backtest_calibration: (naive_models.backtest_calibration, {}),
    backtests.backtest_weights: (naive_models.backtest_weights, {}),
    backtests.backtest_leak_free: (naive_models.backtest_leak_free, {}),
    backtests.last_game_model: (naive_models.last_game_model, {}),
    backtests.matchup_model: (naive_models.matchup_model, _FEW_FEATURES_OPTIONS),
    backtests.matchup_model_leak_free: (
        naive_models.matchup_model_leak_free,
        _FEW_FEATURES_OPTIONS,
    ),
    model_streams.stream_ridge_refit: (naive_models.stream_ridge_refit, {}),
    model_streams.stream_score_games: (naive_models.stream_score_games, {}),
}
