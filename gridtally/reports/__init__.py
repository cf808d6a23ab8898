"""Batch reports on feeds, readings, consumption, factors and topology."""
