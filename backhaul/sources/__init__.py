"""Readers and writers for input tables, published outputs, file directories, databases and workbooks."""
