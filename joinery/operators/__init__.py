"""Reports, bulk operations and checks, each a function of a :class:`~joinery.sources.tables.Tables`."""
