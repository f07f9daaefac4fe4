"""Tests for the corpus operators. All texts built by these tests are synthetic."""
