"""DataFrame-to-DataFrame operators: cleaning, demand rollups, panels,
forecasting models, accuracy metrics, forecast deliveries and causal estimates."""
