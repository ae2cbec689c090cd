"""Table-agnostic DataFrame operators.

They assume that data may be heavily skewed towards a single key, sheet or period: window functions only
run over partitions of bounded size, and everything else is aggregated before it is shuffled.
"""
