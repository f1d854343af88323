"""Sources and sinks: raw feeds, the layered table store and the JSON document form."""
