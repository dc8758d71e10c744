"""The six classifiers. Each trains all its folds and hyperparameter settings in shared passes over the data."""
