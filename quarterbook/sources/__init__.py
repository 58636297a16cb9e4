"""Readers and writers for landing zone files, archives, filings, stored tables, exports and databases."""
