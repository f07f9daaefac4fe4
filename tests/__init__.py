"""Test suite. TEST_DATA_DIR must point to the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
