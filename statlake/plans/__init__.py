"""Multi-step jobs: the layer refresh, its runner, incremental landing and merges."""
