"""txlake: Spark jobs that turn inconsistent card-transaction exports into a checked star schema and reports.

Layers: ``functions`` (column expressions), ``sources`` (scans and table
storage), ``operators`` (DataFrame -> DataFrame steps), ``plans`` (jobs over
a folder of tables) and ``streaming`` (incremental silver from arriving files).
"""
