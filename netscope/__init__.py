"""netscope: network-telemetry analytics on Spark.

Capture text, flow-meter records and host telemetry become typed tables and
traffic reports through DataFrame operations and Structured Streaming.  Every
public function takes and returns DataFrames; paths are always arguments.
"""

__version__ = "0.1.0"
