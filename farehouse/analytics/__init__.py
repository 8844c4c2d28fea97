"""Reports on revenue, demand and routes.

``trips`` arguments expect the output of :func:`farehouse.operators.rules.prepare_valid_trips`.
"""
