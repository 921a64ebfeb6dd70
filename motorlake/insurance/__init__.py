"""Insurance business rules and reports, written as DataFrame transformations that are independent of storage."""
