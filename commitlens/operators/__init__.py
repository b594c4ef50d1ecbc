"""DataFrame -> DataFrame transformations over the commit tables."""
