"""Streaming jobs that incrementally update tables from articles, submissions and scores."""
