"""Tests for the text operators. All texts, chat turns, insults and addresses are synthetic."""
