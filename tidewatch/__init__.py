"""tidewatch: security-log analytics on Apache Spark.

Normalizes AWS, Azure, GCP and host logs into OCSF-shaped tables, keeps threat
indicators and matches them against network flows by address and CIDR range,
manages the resulting alerts, derives an EC2 inventory from configuration
history and builds investigation timelines, identity chains and graphs.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so the same code runs in batch and in Structured
Streaming, and Catalyst plans all of it.
"""

__version__ = "0.1.0"
