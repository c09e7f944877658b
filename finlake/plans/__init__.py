"""Multi-step jobs: loads, question answering and read-only SQL."""
