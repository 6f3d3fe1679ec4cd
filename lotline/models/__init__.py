"""Pluggable models: text encoders and answer generators."""
