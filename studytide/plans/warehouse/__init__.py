"""Validate the replicated source tables and load them into a multi-tenant warehouse."""
