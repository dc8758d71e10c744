"""Model selection and evaluation: grid search, nested cross-validation, learning curves and saved runs."""
