"""Structured Streaming components whose results are independent of arrival order and micro-batch boundaries."""
