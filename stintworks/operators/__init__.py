"""Generic DataFrame operators with no racing-specific logic.

All operators are exact and tolerate heavy key skew: none requires a whole group to fit in one task.
Temporary columns are prefixed with an underscore and dropped from the result.
"""
