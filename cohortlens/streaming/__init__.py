"""Streaming jobs that update their outputs as files arrive and resume from checkpoints."""
