"""DataFrame -> DataFrame operators, grouped by domain.

Operators never collect rows to the driver and never use Python UDFs; clocks,
days and thresholds are arguments.
"""
