"""Plan-level building blocks: storage of intermediate results, bounded
broadcasts, skew-safe top-k, gapless numbering and interval joins."""
