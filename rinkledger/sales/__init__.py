"""Analytics and table maintenance for video game sales records."""
