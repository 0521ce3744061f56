"""Text preprocessing operators for language model training data.

Nothing else in the library imports this subpackage. ``jobs`` applies each operator to its table.
"""
