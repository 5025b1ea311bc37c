"""Structured Streaming jobs that resume from checkpoints without double-counting messages."""
