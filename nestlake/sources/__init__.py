"""Readers for the Raw zone: archived API responses, landed documents, the seed file."""
