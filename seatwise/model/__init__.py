"""The churn model: splitting, scaling, training, evaluation and diagnostics."""
