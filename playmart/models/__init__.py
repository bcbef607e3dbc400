"""Models built on listening activity: affinities, recommendations, segments and forecasts."""
