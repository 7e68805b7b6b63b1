"""Tests for the training data preparation operators. All text in these tests is synthetic."""
