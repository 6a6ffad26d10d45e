"""Writing tables: file formats, exports and partitioned or bucketed layouts."""
