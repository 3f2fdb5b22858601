"""Reading the raw feeds and writing the lake's layers."""
