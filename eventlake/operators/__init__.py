"""Rules, aggregations and maintenance operators over record and lake DataFrames."""
