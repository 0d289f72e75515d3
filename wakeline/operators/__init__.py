"""DataFrame transformations that implement the business logic without publishing any output."""
