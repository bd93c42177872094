"""Column functions: money, null-safe arithmetic, casts and calendars."""
