"""Ridge classifiers, feature selection and backtests over distributed examples."""
