"""Plan and run training sweeps, then analyse and export their results."""
