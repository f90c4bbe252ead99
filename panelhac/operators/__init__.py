"""DataFrame -> DataFrame operators: preparation, lookup, clustering and reports."""
