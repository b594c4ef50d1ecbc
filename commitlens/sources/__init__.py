"""Readers of the commit tables and decoders of paged service responses."""
