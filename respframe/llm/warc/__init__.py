"""Read and write web archives (WARC 1.1), either uncompressed or with one gzip member per record."""
