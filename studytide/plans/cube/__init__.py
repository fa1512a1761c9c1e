"""Engagement cube configuration, models, labels, daily refresh and lookups."""
