"""Scoring predictions against ground-truth label masks: Dice per key and pixel BCE."""
