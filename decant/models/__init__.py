"""Models trained on the data to validate, and potentially replace, the fixed prices and risk rules.

Fitted models are stored as small tables and applied as plain column expressions.
"""
