"""DataFrame transformations: the shop's business rules and the generic operators that keep them scalable."""
