"""Jobs that turn a text corpus into training data: deduplication, decontamination, quality
scoring, licence scans, source mixing, token counts, chat formatting and sharding."""
