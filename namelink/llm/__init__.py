"""Training-data operators over document tables: filters, near duplicates, packing, token files, sharding."""
