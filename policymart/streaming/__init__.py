"""Incremental jobs for incoming feeds. Each run processes new data, checkpoints and stops."""
