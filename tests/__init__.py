"""Tests for the library. All people, handles and files in the test data are fictional."""
