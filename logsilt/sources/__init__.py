"""Readers for logs, brokers, schema tables and object listings."""
