"""DataFrame -> DataFrame transforms: windows, words, Kafka offsets and sketches."""
