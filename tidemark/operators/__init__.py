"""DataFrame operators: ordinals, scans, the ordered model fold, scoring."""
