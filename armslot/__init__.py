"""armslot: Spark operators for repeated-measurement motion-capture data.

The library turns raw per-pitch capture deliveries (several versions of a
pitch's measures, session and athlete dimensions, energy measures and a
column-label dictionary) into a curated pitch grain and a session grain, and
answers the analysis questions asked of them: how two metrics relate, how one
metric is distributed, which rows match a table filter, and whether two metrics
move together within an athlete.  Every operator is a DataFrame to DataFrame
function that runs on Spark; batch and streaming jobs live in ``plans`` and
``streaming``.
"""

__version__ = "0.1.0"
