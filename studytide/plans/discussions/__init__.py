"""Threads, replies and comment counters, computed from the raw wall posts."""
