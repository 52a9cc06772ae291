"""Return-purchase classifiers: training, persistence, scoring and model selection."""
