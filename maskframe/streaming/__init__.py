"""Structured Streaming jobs: current labels, daily label counts and newest logit maps
kept up to date from feeds, with checkpointed state and replay-safe table commits."""
