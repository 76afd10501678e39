"""Price statistics for the dashboard: trends, area aggregates and peer comparisons."""
