"""Shot log analytics, from individual shots to season standings and ratings."""
