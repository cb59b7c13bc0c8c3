"""Jobs that store and route published messages."""
