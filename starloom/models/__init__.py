"""Rating predictors and recommenders: fitting, saving, scoring and evaluation."""
