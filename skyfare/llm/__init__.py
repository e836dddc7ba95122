"""Operators that clean, label, search and pack text for language-model training."""
