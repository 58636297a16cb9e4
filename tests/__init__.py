"""Library test suite. Tests that use sample tables read them from ``TEST_DATA_DIR``."""
