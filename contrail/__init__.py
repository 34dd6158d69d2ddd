"""contrail: aircraft position analytics on Apache Spark.

Snapshots of aircraft state vectors are flattened into a bronze table, validated, deduplicated and
typed into silver, and turned into gold products (latest position per aircraft, airport
congestion, anomaly feed, model features) plus data-quality reports. Every step is a
``DataFrame -> DataFrame`` function that Spark plans and distributes; sources and sinks are the
only places that do I/O, and the streaming module runs the same steps incrementally.
"""

__version__ = "0.1.0"
