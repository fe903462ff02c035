"""Models trained on historical claims: denial risk and category, payment delay, provider segments and forecasts."""
