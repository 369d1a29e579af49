"""Load planning: table discovery, load strategy, read partitioning and forecasting."""
