"""DataFrame transformations that process bars from vendor files into the marts."""
