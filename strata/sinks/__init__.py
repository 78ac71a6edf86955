"""Writers: table writes, incremental loads, upserts and layout maintenance."""
