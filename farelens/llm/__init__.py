"""Training-data preparation: language, toxicity and quality scores, near duplicates, benchmark overlap, packing, sharding and storage of text at scale."""
