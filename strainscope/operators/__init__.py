"""Analysis steps implemented as DataFrame transformations, independent of storage paths."""
