"""Operators that turn raw documents into training data, each usable on any DataFrame."""
