"""Models trained on the full dataset, without sampling.

Trips are first aggregated into weighted groups or moments, so training iterates over the aggregates
rather than individual trips. Any argument named ``trips`` expects the output of
:func:`farehouse.operators.rules.prepare_valid_trips`.
"""
