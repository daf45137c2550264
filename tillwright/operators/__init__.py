"""DataFrame transformations. None of them publish output."""
