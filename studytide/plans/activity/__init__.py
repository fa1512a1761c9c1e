"""Social and academic activity per hierarchy node and period, and the reports built on it."""
