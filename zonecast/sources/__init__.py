"""Readers that parse landed tables, feed responses and files into typed rows."""
