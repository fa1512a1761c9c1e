"""Column expressions: calendars, feature transforms and distances."""
