"""Readers for message-bus records and the micro-batch offset log."""
