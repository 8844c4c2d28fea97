"""Graph analytics with locations as nodes and the routes of valid trips as edges.

Each analysis scans the trips once and aggregates them to one row per route, so even the busiest
location has only one row per neighbour. It then iterates over those rows with joins and windows.
The graph never has to fit in one process, and results are checkpointed to shared storage every few
iterations, so losing an executor requires recomputing only those iterations. Parameters named
``trips`` expect the output of :func:`farehouse.operators.rules.prepare_valid_trips`.
"""
