"""Readers and writers: raw tables, the brochure file store and stage tables."""
