"""Tests for the corpus operators. All texts, pages, addresses and chat turns are synthetic."""
