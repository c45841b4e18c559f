"""Operational monitoring on Spark: derive signals, anomalies and system states from observations.

The package is organised in layers:

- ``functions``: column expressions such as ratios, rules, states and colour bands.
- ``operators``: domain-agnostic DataFrame transformations, such as rolling windows and runs.
- ``sources``: readers for tables and CSV exports, and writers for reports and persisted tables.
- ``plans``: batch jobs for web services, emergency departments and other systems.
- ``streaming``: the same monitoring on streaming sources.
"""
