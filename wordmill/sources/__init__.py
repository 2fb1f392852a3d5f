"""Readers for text folders, rule files, stored counts and library tables."""
