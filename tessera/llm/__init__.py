"""Training-data operators: cleaning, de-duplicating, scoring, sharding and packing text corpora."""
