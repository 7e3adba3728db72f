"""DataFrame -> DataFrame analyses, grouped by domain."""
