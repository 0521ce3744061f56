"""DataFrame transformations that define the racing data model. This package performs no I/O."""
