"""Risk metrics, return statistics and factor models for daily stock returns."""
