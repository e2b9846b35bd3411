"""Operators that turn collected text into training data for language models.

Nothing else in the library imports this subpackage.  ``jobs`` holds one ready
job per operator over a folder of tables; the other modules hold the operators
themselves, each on any DataFrame of the right shape.
"""
