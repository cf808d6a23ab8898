"""Models trained on meter readings: segments, peers, forecasts, limits and fault scores."""
