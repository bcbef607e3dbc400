"""Fuzzy matching of plays to songs, and entity resolution for artist ids."""
