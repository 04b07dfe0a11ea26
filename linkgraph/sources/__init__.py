"""Readers: XML dump records (files or chunks) and stored line-text graphs and states."""
