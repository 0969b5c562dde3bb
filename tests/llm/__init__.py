"""Tests for the corpus operators. All texts, URLs and archives built by these tests are synthetic."""
