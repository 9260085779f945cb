"""Incremental jobs: checkpointed file streams, micro-batch upserts, delivery."""
