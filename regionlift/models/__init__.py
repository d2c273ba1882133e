"""Statistical models. Spark aggregates the traffic first, and each model is fitted only on the counts it needs."""
