"""Models trained on advert data. Each predictive job also stores its holdout metrics."""
