"""``DataFrame -> DataFrame`` transformations.

Operators that count requests expect a ``copies`` column only where documented. It holds the number of
log lines that a row represents, so that a repeat marker is parsed once and counted with that weight.
"""
