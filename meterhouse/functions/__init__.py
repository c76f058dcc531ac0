"""Column expressions shared by the operators.

They use only built-in functions and are independent of the session time zone.
"""
