"""DataFrame-to-DataFrame transformations.

Operators do not write to storage. Those that depend on row order within a series profile their input first
(see ``spans``), so calling them triggers a small Spark job; in a stream they run inside ``foreachBatch``.
"""
