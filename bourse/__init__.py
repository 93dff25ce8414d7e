"""bourse: a Spark-native market and macro data store.

Landed daily price bars, company profile payloads and yearly economic
indicator pages are loaded into a bronze layer, cleaned into silver, modelled
as a gold star schema, and analysed by composable DataFrame functions.

Subpackages:
    sources    declared schemas, landed-table readers, lake layout and table I/O
    functions  column expressions (calendar keys, JSON fields, display labels)
    operators  DataFrame -> DataFrame transforms for each layer and report
    plans      multi-step jobs that write layers, plus size-checked joins
    streaming  Structured Streaming versions of the bronze and silver loads
"""

__all__ = ["jobs"]
