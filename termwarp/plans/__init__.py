"""Query plan helpers shared by the operators: checkpointing, tiling, skew-safe joins and ranking."""
