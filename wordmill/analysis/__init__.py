"""Corpus statistics built on word counts, implemented as DataFrame transformations."""
