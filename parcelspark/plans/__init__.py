"""Business logic for the building register, implemented as DataFrame transformations."""
